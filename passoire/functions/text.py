"""Text folding for comparing municipality names and street addresses."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def collapse_spaces(c: Column | str) -> Column:
    """Trim and turn every inner run of Unicode white space into one space."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def fold_address(c: Column | str) -> Column:
    """Address key: trimmed, single-spaced and lower-cased; accents kept."""
    return F.lower(collapse_spaces(c))


def _fold_name(s: str | None) -> str | None:
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).split()).lower()


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Name key: Unicode NFC form, trimmed, single-spaced, lower-cased.

    Spark has no Unicode normalisation function, so this one step runs as an
    Arrow-batched pandas UDF; callers apply it to distinct names only.
    """
    return names.map(_fold_name)
