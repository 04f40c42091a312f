"""Approximate summaries cheap enough to refresh at full scale.

Quantiles and distinct counts use Spark's own sketches (Greenwald-Khanna via
``percentile_approx`` and HyperLogLog++ via ``approx_count_distinct``).  Heavy
hitters use a Misra-Gries summary per partition, merged by a small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passoire.session import checkpoint_root

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9)


def approx_score_quantiles(view: DataFrame, probabilities: Sequence[float] = QUANTILES,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate score quantiles per label; rank error about 1/accuracy."""
    probs = [float(p) for p in probabilities]
    per_label = view.groupBy("etiquette_dpe").agg(
        F.percentile_approx("score_priorite", probs, accuracy).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("valeur"))
    return per_label.select("etiquette_dpe", F.explode(pairs).alias("_pq")).select(
        "etiquette_dpe", F.col("_pq.p").alias("p"), F.col("_pq.valeur").alias("valeur")
    )


def approx_distinct_postcodes_by_department(view: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct postcodes with scored dwellings, per department."""
    return view.groupBy("code_departement_ban").agg(
        F.approx_count_distinct("code_postal_ban", rsd).alias("n_codes_postaux")
    )


def _misra_gries(column: str, counters: int):
    def summarise(batches):
        counts: pd.Series | None = None
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            vc = pdf[column].dropna().value_counts()
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * counters:
                counts = _shrink(counts, counters)
        out = _shrink(counts, counters) if counts is not None else pd.Series(dtype="int64")
        yield pd.DataFrame({
            "item": list(out.index) + [None],
            "count": [int(c) for c in out.values] + [0],
            "rows": [0] * len(out) + [rows],
        })

    return summarise


def _shrink(counts: pd.Series, counters: int) -> pd.Series:
    """Keep ``counters`` items, each lowered by the next count (an underestimate
    off by at most rows / (counters + 1))."""
    if len(counts) <= counters:
        return counts
    ordered = counts.sort_values(ascending=False, kind="stable")
    cut = ordered.iloc[counters]
    kept = ordered.iloc[:counters] - cut
    return kept[kept > 0]


def heavy_hitters(df: DataFrame, column: str, support: float = 0.01, error: float = 0.001,
                  counters: int | None = None) -> DataFrame:
    """Items of ``column`` whose share may reach ``support``, with underestimated counts.

    Every item with a share of at least ``support`` is listed, none below
    ``support - error``, and each count is at most ``error`` times the row
    count below the exact one.  Each partition is summarised by Misra-Gries
    with enough counters for half that error; the summaries, a few thousand
    rows per partition, are summed per item.
    """
    k = counters or int(2 / error) + 1
    summaries = df.select(column).mapInPandas(
        _misra_gries(column, k), "item string, count long, rows long"
    )
    checkpoint_root(df.sparkSession)
    merged = summaries.groupBy("item").agg(F.sum("count").alias("nombre"), F.sum("rows").alias("_rows")).checkpoint()
    # The row count is a one-row aggregate, joined to every item as a scalar.
    total = merged.agg(F.sum("_rows").alias("n")).withColumn("_one", F.lit(1))
    threshold = F.col("n") * F.lit(support - error)
    return (
        merged.where(F.col("item").isNotNull())
        .withColumn("_one", F.lit(1))
        .join(F.broadcast(total), "_one")
        .where((F.col("nombre") > 0) & (F.col("nombre") >= threshold))
        .select(F.col("item").alias(column), "nombre")
    )
