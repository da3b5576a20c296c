"""Parsers agree with plain-Python definitions on random text."""

import datetime
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from wavespark.functions.parsing import day_first_date, decimal_text, text_to_int

_DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_decimal(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not _DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def python_int(text):
    v = python_decimal(text)
    if v is None:
        return None
    i = math.trunc(v)
    return i if -(2**31) <= i < 2**31 else None


def python_date(text):
    if text is None:
        return None
    t = text[:10]
    if not re.fullmatch(r"[0-9]{2}[./][0-9]{2}[./][0-9]{4}", t):
        return None
    try:
        return datetime.date(int(t[6:10]), int(t[3:5]), int(t[0:2]))
    except ValueError:
        return None


number_text = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{0,4}(\.[0-9]{0,3})?([eE][+-]?[0-9]{1,3})? ?\Z"),
    st.sampled_from(["NaN", "inf", "-", "10k", "5,000", "20 000", "1e400", "2,5", "<1", "10+", ""]),
)
date_text = st.one_of(
    st.none(),
    st.from_regex(r"\A[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{2,4}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\Z"),
    st.sampled_from(["unknown", "", "2020-11-23 10:00:00"]),
)


@settings(max_examples=10, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=60))
def test_decimal_and_int_reading(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = df.orderBy("i").select(decimal_text("t"), text_to_int("t")).collect()
    assert [(r[0], r[1]) for r in got] == [(python_decimal(t), python_int(t)) for t in texts]


@settings(max_examples=10, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=60))
def test_day_first_dates(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.orderBy("i").select(day_first_date("t")).collect()]
    assert got == [python_date(t) for t in texts]
