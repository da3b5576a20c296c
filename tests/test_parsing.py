"""Lenient parsing of free-text answers: numbers, whole numbers, dates, gender, recodes."""

import datetime

import pytest
from pyspark.sql import functions as F

from wavespark.functions.parsing import (
    day_first_date,
    decimal_text,
    event_day_utc,
    event_time_utc,
    gender_flag,
    md5_bucket,
    text_to_int,
)
from wavespark.functions.recode import regex_recode, whole_value_recode


def _eval(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_decimal_text(spark):
    values = [" 7 ", "None", "NaN", "inf", "5d", "10k", "5,000", "20 000", "1.5e3", ".5", "-3", "4000.0", "", None, "1e400", "+2.", "approx. 4000"]
    want = [7.0, None, None, None, None, None, None, None, 1500.0, 0.5, -3.0, 4000.0, None, None, None, 2.0, None]
    assert _eval(spark, values, decimal_text) == want


def test_text_to_int_truncates_toward_zero(spark):
    values = ["2.5", "28.0", "2,5", "unlimited", "-2.7", "3e9", None, " 7 ", "10+", "383"]
    want = [2, 28, None, None, -2, None, None, 7, None, 383]
    assert _eval(spark, values, text_to_int) == want


def test_day_first_date(spark):
    values = ["14.12.2018 10:00:00", "31.02.2019", "5.3.2019 1", "2019-03-05 10:00:00", "14/12/2018 23:59:59", "unknown", None, "29.02.2020"]
    d = datetime.date
    want = [d(2018, 12, 14), None, None, None, d(2018, 12, 14), None, None, d(2020, 2, 29)]
    assert _eval(spark, values, day_first_date) == want


def test_event_time_is_utc_whatever_the_session_zone(spark):
    values = ["14/12/2018 10:11:12", "14/12/2018 24:00:00", "14/12/2018 10:11:60", "4/12/2018 10:11:12", "31/11/2018 10:00:00"]
    def expr(c):
        return F.unix_seconds(event_time_utc(c, "/"))

    base = _eval(spark, values, expr)
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = _eval(spark, values, expr)
        days = _eval(spark, values, lambda c: event_day_utc(c, "/"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    want = int(datetime.datetime(2018, 12, 14, 10, 11, 12, tzinfo=datetime.timezone.utc).timestamp())
    assert base == [want, None, None, None, None]
    assert other == base
    assert days == [datetime.date(2018, 12, 14), None, None, None, None]


def test_gender_flag(spark):
    values = ["Male", "Female ", "male", "FEMALE", "M", "Diverse", "Prefer not to say", None, " Male"]
    assert _eval(spark, values, gender_flag) == [True, False, None, None, None, None, None, None, True]


def test_whole_and_regex_recode_differ_on_partial_matches(spark):
    rules = [("11-50", "10-50"), ("50-100", "51-100"), ("100-1000", "101-1000")]
    values = ["250-1000", "50-100", "11-50", None, "100-1000"]
    assert _eval(spark, values, lambda c: whole_value_recode(c, rules)) == ["250-1000", "51-100", "10-50", None, "101-1000"]
    assert _eval(spark, values, lambda c: regex_recode(c, rules)) == ["251-1000", "51-100", "10-50", None, "101-1000"]


def test_regex_recode_replacement_is_literal(spark):
    assert _eval(spark, ["a.b"], lambda c: regex_recode(c, [(r"\.", "$1\\x")])) == ["a$1\\xb"]


def test_first_whole_rule_wins(spark):
    assert _eval(spark, ["x"], lambda c: whole_value_recode(c, [("x", "first"), ("x", "second")])) == ["first"]


@pytest.mark.parametrize("key,bucket", [(42, None)])
def test_md5_bucket_matches_python(spark, key, bucket):
    import hashlib

    want = int(hashlib.md5(b"1:42").hexdigest()[:8], 16) % 100
    df = spark.createDataFrame([(key,)], "k bigint")
    assert df.select(md5_bucket("k")).first()[0] == want
