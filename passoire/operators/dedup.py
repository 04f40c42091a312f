"""One row per certificate id: the first occurrence by lot, then line.

The survivor is picked with ``row_number() == 1`` over a window keyed by the
certificate id.  Spark plans this as a partial ``WindowGroupLimit`` before the
shuffle, so even a key repeated on a third of all rows reaches the reducer as
at most one row per map task.  Rows tied on lot and line are identical copies,
so the pick is repeatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passoire.schema import STAGING_COLUMNS


def occurrence_number(key: str = "numero_dpe", order_by: Sequence[str] = ("lot_id", "ligne")) -> Column:
    """Position of each row among the rows sharing its key, first is 1."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order_by])
    return F.row_number().over(w)


def deduplicate(df: DataFrame, key: str = "numero_dpe", order_by: Sequence[str] = ("lot_id", "ligne")) -> DataFrame:
    """Keep the first occurrence of each key; NULL keys form one group."""
    return df.withColumn("_occurrence", occurrence_number(key, order_by)).where(
        F.col("_occurrence") == 1
    ).drop("_occurrence")


def duplicate_key_report(extract: DataFrame) -> DataFrame:
    """Certificate ids delivered on more than one row, with copies, variants and lots.

    Variants count distinct combinations of the eleven staging fields, NULL equal
    to NULL.  Repeated ids are found on the id and lot alone, so only their rows
    are compared as a whole.
    """
    keyed = extract.where(F.col("numero_dpe").isNotNull())
    per_lot = keyed.groupBy("numero_dpe", "lot_id").agg(F.count(F.lit(1)).alias("n"))
    repeated = per_lot.groupBy("numero_dpe").agg(
        F.sum("n").alias("n_lignes"), F.count("lot_id").alias("n_lots"), F.min("lot_id").alias("premier_lot"), F.max("lot_id").alias("dernier_lot")
    ).where(F.col("n_lignes") > 1)
    variants = (
        keyed.select(*STAGING_COLUMNS).join(repeated.select("numero_dpe"), "numero_dpe", "left_semi")
        .distinct().groupBy("numero_dpe").agg(F.count(F.lit(1)).alias("n_variantes"))
    )
    return repeated.join(variants, "numero_dpe").select("numero_dpe", "n_lignes", "n_variantes", "n_lots", "premier_lot", "dernier_lot")
