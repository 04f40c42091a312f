"""Lenient text-to-type conversions of the certificate extract.

Every conversion trims the value, requires a full pattern match and only then
converts, so junk, blanks, ``NaN`` and infinities become NULL instead of failing
the load or slipping through as a number.  All of it is built from Spark's
own functions and stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns are anchored with ``\z`` so a trailing line break cannot match.
# Day/month/four-digit year, one or two digits for day and month.
DATE_DMY_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# Optional sign then digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Optional sign, digits with at most one point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_dmy(c: Column | str) -> Column:
    """Day/month/year text to a date; NULL unless it is a real calendar date."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DATE_DMY_PATTERN), F.try_to_date(t, "d/M/yyyy"))


def parse_smallint(c: Column | str) -> Column:
    """Signed integer text to a short; NULL on junk or outside -32768..32767."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("smallint"))


def comma_to_point(c: Column | str) -> Column:
    """Replace every decimal comma with a point; thousands separators stay."""
    return F.replace(_col(c), F.lit(","), F.lit("."))


def parse_decimal(c: Column | str) -> Column:
    """French decimal text to a finite double, NULL when it is not one."""
    t = F.trim(comma_to_point(c))
    d = t.try_cast("double")
    # The cast rejects most junk cheaply; the pattern then refuses what the
    # cast accepts but the format does not ('NaN', '12d', 'Infinity').  NaN
    # compares above infinity in Spark, so one comparison keeps finite values.
    return F.when(d.isNotNull() & (F.abs(d) < F.lit(_INF)) & t.rlike(DECIMAL_PATTERN), d)


def is_filled(c: Column | str) -> Column:
    """True when the value is present and not blank after trimming."""
    col = _col(c)
    return col.isNotNull() & (F.trim(col) != F.lit(""))
