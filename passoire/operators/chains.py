"""Following certificate replacement links to the latest certificate.

Each certificate may name the one it replaces.  The successor of X is the
greatest id among certificates replacing X.  Walks are resolved by pointer
doubling: every round, each certificate jumps to where its current target
points, so a chain of length L settles in about log2(L) rounds of one join
each, instead of L.  A walk longer than the number of linked certificates
must have met a certificate twice, so it is reported as a cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passoire.operators.dedup import deduplicate
from passoire.session import checkpoint_root


def successors(extract: DataFrame) -> DataFrame:
    """(numero_dpe, successor) for every certificate that has one."""
    first = deduplicate(
        extract.where(F.col("numero_dpe").isNotNull()).select("lot_id", "ligne", "numero_dpe", "numero_dpe_remplace")
    )
    links = first.where(
        F.col("numero_dpe_remplace").isNotNull() & (F.col("numero_dpe_remplace") != F.col("numero_dpe"))
    ).groupBy(F.col("numero_dpe_remplace").alias("numero_dpe")).agg(F.max("numero_dpe").alias("successor"))
    return links.join(first.select("numero_dpe"), "numero_dpe", "left_semi")


def replacement_chains(extract: DataFrame) -> DataFrame:
    """For each certificate with a successor: the last certificate and the steps."""
    checkpoint_root(extract.sparkSession)
    succ = successors(extract).checkpoint(eager=True)
    limit = succ.count()
    state = succ.select(
        "numero_dpe", F.col("successor").alias("ptr"), F.lit(1).cast("long").alias("dist"),
        F.lit(False).alias("done"),
    )
    while True:
        hop = state.select(
            F.col("numero_dpe").alias("ptr"), F.col("ptr").alias("_ptr"), F.col("dist").alias("_dist"),
            F.col("done").alias("_done"),
        )
        moving = F.col("_ptr").isNotNull() & ~F.col("done")
        state = state.join(hop, "ptr", "left").select(
            "numero_dpe",
            F.when(moving, F.col("_ptr")).otherwise(F.col("ptr")).alias("ptr"),
            F.when(moving, F.col("dist") + F.col("_dist")).otherwise(F.col("dist")).alias("dist"),
            (F.col("done") | F.col("_ptr").isNull() | F.coalesce(F.col("_done") & moving, F.lit(False))).alias(
                "done"
            ),
        ).checkpoint(eager=True)
        if state.where(~F.col("done") & (F.col("dist") <= limit)).limit(1).count() == 0:
            break
    return state.select(
        "numero_dpe",
        F.when(F.col("done"), F.col("ptr")).alias("numero_final"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("profondeur"),
    )
