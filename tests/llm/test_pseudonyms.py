"""Pseudonyms keep their links and their formats. All values are made up for the test."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from cartsignal.llm.pseudonyms import VALID_SOCIAL, pseudonymise


def renamed(spark, texts):
    rows = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k long, text string")
    return [r[1] for r in rows.select("k", pseudonymise(F.col("text"), "key")).orderBy("k").collect()]


def digits(text):
    return re.sub(r"\D", "", text)


def luhn(number):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(digits(number)[::-1])) % 10 == 0


def account_rest(account):
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97


def test_one_pseudonym_in_all_notations(spark):
    same = [
        ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
        ["212-555-0142", "(212) 555-0142", "212.555.0142", "+1 212 555 0142", "+12125550142", "phone: 2125550142"],
        ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00"],
    ]
    for values in same:
        found = renamed(spark, values)
        numbers = {re.sub(r"^(\+1|phone: |DE\d\d)|[^0-9A-Z]", "", f) for f in found}
        assert len(numbers) == 1 and digits(values[0]) not in {digits(f) for f in found}, found
        assert [re.sub(r"\d", "0", f) for f in found] == [re.sub(r"\d", "0", v) for v in values]
    iso, month_first, early, day_first = renamed(spark, ["1980-12-25", "12/25/1980", "1980-04-03", "03/04/1980"])
    assert dt.date.fromisoformat(iso) == dt.datetime.strptime(month_first, "%m/%d/%Y").date() != dt.date(1980, 12, 25)
    assert dt.date.fromisoformat(early) == dt.datetime.strptime(day_first, "%d/%m/%Y").date() != dt.date(1980, 4, 3)


def test_pseudonyms_pass_the_checks_of_their_kind(spark):
    draw = random.Random(2)
    social = [f"{draw.randrange(1, 665):03}-{draw.randrange(1, 100):02}-{draw.randrange(1, 10_000):04}" for _ in range(400)]
    found = renamed(spark, social)
    assert all(re.match(VALID_SOCIAL, digits(f)) and f.count("-") == 2 for f in found)
    assert len(set(found)) == len(set(social))
    accounts = ["GB82 WEST 1234 5698 7654 32", "FR1420041010050500013M02606", "NO9386011117947"]
    for old, new in zip(accounts, renamed(spark, accounts)):
        assert account_rest(old) == account_rest(new) == 1 and old[:2] == new[:2] and old[4:] != new[4:]
    card = renamed(spark, ["5500 0055 5555 5559"])[0]
    assert luhn(card) and card[0] == "5" and card != "5500 0055 5555 5559"


def test_secrets_go_and_prose_stays(spark):
    kept = ["The secret: patience", "A token: gratitude.", "DE00 3704 0044 0532 0130 00", "A PLAN FOR 2020 AND 2021", None, ""]
    assert renamed(spark, kept) == kept
    for text, value in (("password: hunter2", "hunter2"), ("secret: 'patience'", "patience"), ("token=abcdefghij", "abcdefghij"), ("call 020 7946 0958", "7946 0958")):
        assert value not in renamed(spark, [text])[0], text
