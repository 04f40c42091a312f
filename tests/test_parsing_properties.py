"""Lenient parsing checked against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from passoire.functions.parsing import parse_date_dmy, parse_decimal, parse_smallint

DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
DATE = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")


def expected_decimal(s):
    if s is None:
        return None
    t = s.replace(",", ".").strip(" ")
    if not DECIMAL.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def expected_smallint(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not INTEGER.fullmatch(t):
        return None
    v = int(t)
    return v if -32768 <= v <= 32767 else None


def expected_date(s):
    if s is None:
        return None
    m = DATE.fullmatch(s.strip(" "))
    if not m:
        return None
    try:
        return dt.date(int(m.group(3)), int(m.group(2)), int(m.group(1)))
    except ValueError:
        return None


def _run(spark, parse, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(parse("v")).collect()]


numbers = st.text(alphabet="0123456789.,eE+- \tNa", max_size=10)
dates = st.one_of(
    st.text(alphabet="0123456789/ -", max_size=12),
    st.builds(lambda d, m, y: f"{d}/{m}/{y}", st.integers(0, 40), st.integers(0, 14), st.integers(0, 3000)),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), numbers), min_size=40, max_size=40))
def test_decimal_rule(spark, values):
    assert _run(spark, parse_decimal, values) == [expected_decimal(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), numbers), min_size=40, max_size=40))
def test_smallint_rule(spark, values):
    assert _run(spark, parse_smallint, values) == [expected_smallint(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), dates), min_size=40, max_size=40))
def test_date_rule(spark, values):
    assert _run(spark, parse_date_dmy, values) == [expected_date(v) for v in values]
