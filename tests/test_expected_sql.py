"""Every job that has expected-result SQL returns the same rows as that SQL, on the
regular tables and on the copy with nulls, repeats and duplicate keys."""

import os

import pytest

from cartsignal import jobs
from cartsignal.expected_sql import expected_names, expected_sql
from frames import assert_same_rows
from views import duck_views


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", expected_names())
def test_job_matches_expected_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    actual = getattr(jobs, name)(spark, path).toPandas()
    expected = duck_views(path).execute(expected_sql(name)).df()
    assert_same_rows(actual, expected)
