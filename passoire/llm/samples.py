"""Held-out parts and bounded labelled samples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(id_col: str, folds: int) -> Column:
    """The part, 0 to ``folds`` - 1, that a document belongs to by its id; 0 without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % folds, F.lit(0))


def smallest_hashes(rows: DataFrame, count: int, *by: str) -> DataFrame:
    """The ``count`` rows whose columns ``by`` have the smallest hashes: the same ones on every run.

    The limit is found on the hashes alone, so tasks do not send whole rows to choose from.
    """
    hash_of = F.xxhash64(*by)
    limit = rows.select(hash_of.alias("hash")).orderBy("hash").limit(count).agg(F.max("hash")).first()[0]
    return rows.where(hash_of <= F.lit(limit).cast("long")).orderBy(hash_of, *by).limit(count)
