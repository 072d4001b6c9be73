"""CSV ingest: columns bound by header name, decimal ids, GB18030 text kept exactly,
quarantine of keyless rows, and reruns that replace rather than duplicate."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cartsignal.config import DateWindow
from cartsignal.sources import ingest

# Made-up monthly logs for the test; the second lists its columns in another order.
FEB = """user_id,sku_id,time,model_id,type,cate,brand
1,10,2016-02-01 00:00:00,,1,8,5
1,10,2016-02-01 00:00:00,,1,8,5
2,,2016-02-03 10:00:00,,1,8,5
"""
MAR = """type,time,sku_id,user_id,model_id,brand,cate
6,2016-03-02 12:30:00,10.0,1.0,216.0,5,8
4,,11.0,2.0,,6,8
9,1970-01-01 00:00:00,12.0,3.0,,6,4
"""
USERS = "user_id,age,sex,user_lv_cd,user_reg_tm\n1,15岁以下,1,2,2015-01-01\n2,\"\",,1,\n3,26-35岁 ,2,3,2016-05-01\n4,,0,1,2014-02-02\n"


def _write(folder, name, text, encoding="utf-8"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding) as f:
        f.write(text)
    return path


def test_action_logs(spark):
    src = tempfile.mkdtemp(prefix="ingest-src-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="ingest-out-", dir="/tmp")
    paths = [_write(src, "2016-02.csv", FEB), _write(src, "2016-03.csv", MAR)]
    table_path, quarantine_path = os.path.join(out, "actions"), os.path.join(out, "quarantine")
    first = ingest.ingest_action_logs(spark, paths, table_path, quarantine_path)
    rows = sorted(tuple(r) for r in first.table.collect())
    assert len(rows) == 4
    click = [r for r in rows if r[4] == 6][0]
    assert click[:2] == (1, 10) and click[3] == 216 and click[5:7] == (8, 5)
    assert sum(1 for r in rows if r[4] == 9) == 1  # out-of-range type and broken clock are kept
    assert first.side.count() == 2
    assert {r.reason for r in first.side.collect()} == {"null_sku", "null_time"}
    again = ingest.ingest_action_logs(spark, paths, table_path, quarantine_path)
    assert again.table.count() == 4 and again.side.count() == 2


def test_users_keep_text_exactly(spark):
    src = tempfile.mkdtemp(prefix="ingest-users-", dir="/tmp")
    path = _write(src, "users.csv", USERS, encoding="gb18030")
    result = ingest.ingest_users(spark, path, os.path.join(src, "table"))
    ages = {r.user_id: r.age for r in result.table.collect()}
    assert ages == {1: "15岁以下", 2: "", 3: "26-35岁 ", 4: None}
    assert result.side.first()["invalid_age_rows"] == 3
    assert result.table.where(F.col("user_reg_tm").isNull()).count() == 1


# Made-up logs: a late February row in the March file, a time that isn't one, and no faulty row.
LATE = """user_id,sku_id,time,model_id,type,cate,brand
5,10,2016-02-01 09:00:00,,1,8,5
6,10,2016-03-01 09:00:00,,1,8,5
7,10,yesterday,,1,8,5
"""
CLEAN = """user_id,sku_id,time,model_id,type,cate,brand
8,10,2016-04-01 09:00:00,,1,8,5
"""


def test_months_loaded_one_by_one_keep_late_rows(spark):
    src = tempfile.mkdtemp(prefix="ingest-src-", dir="/tmp")
    table_path, quarantine_path = os.path.join(src, "actions"), os.path.join(src, "quarantine")
    clean = ingest.ingest_action_logs(spark, [_write(src, "04.csv", CLEAN)], table_path, quarantine_path)
    assert clean.table.count() == 1 and clean.side.count() == 0
    ingest.ingest_action_logs(spark, [_write(src, "02.csv", FEB)], table_path, quarantine_path)
    for _ in range(2):
        last = ingest.ingest_action_logs(spark, [_write(src, "03.csv", LATE)], table_path, quarantine_path)
        assert sorted(r.user_id for r in last.table.collect()) == [1, 1, 5, 6, 8]
        assert sorted(r.reason for r in last.side.collect()) == ["null_sku", "null_time"]


def test_corrected_file_leaves_no_row_that_it_lacks(spark):
    src = tempfile.mkdtemp(prefix="ingest-src-", dir="/tmp")
    table_path, quarantine_path = os.path.join(src, "actions"), os.path.join(src, "quarantine")
    april = _write(src, "04.csv", CLEAN)
    ingest.ingest_action_logs(spark, [_write(src, "03.csv", LATE), april], table_path, quarantine_path)
    header, one, *_ = LATE.splitlines()
    last = ingest.ingest_action_logs(spark, [_write(src, "03.csv", f"{header}\n{one}\n")], table_path, quarantine_path)
    assert sorted(r.user_id for r in last.table.collect()) == [5, 8] and last.side.count() == 0
    march = DateWindow(dt.date(2016, 2, 1), dt.date(2016, 3, 1))
    assert [r.user_id for r in ingest.read_ingested(spark, table_path, march).collect()] == [5]
    last = ingest.ingest_action_logs(spark, [_write(src, "03.csv", f"{header}\n")], table_path, quarantine_path)
    assert [r.user_id for r in last.table.collect()] == [8]


def test_whole_numbers_are_read_however_written(spark):
    texts = ["216", " 216.0 ", "216.7", "1e3", "-5", "-0.0", ".0", "1.5.0", "x.0", "", "99999999999.0", None]  # made up for the test
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, brand string")
    out = ingest.bind_by_name(df, ingest.ACTIONS_SCHEMA)
    assert [r.brand for r in out.collect()] == [216, 216, 216, 1000, -5, 0, 0, None, None, None, None, None]
