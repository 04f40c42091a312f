"""The renovation ranking cut into years that each fit a yearly budget.

A year takes dwellings from where the last one stopped until the next would exceed the
budget, so where a year starts depends on all years before.  Running costs over the
ranking make each step a search: a year that starts after a cost of x ends before the
first dwelling whose running cost exceeds x plus the budget.  Only the start of the year
that is open between two parts of the ranking is carried from part to part.  Parts in
which no year ends need not be looked at for this.  Then all parts are cut at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passoire.operators.ranking import cents, running_totals
from passoire.operators.reports import exact_sum

#: For a part of the ranking: the running cost before its open year, and the number of that year.
Open = tuple[int, int]


def _years(cost: np.ndarray, total: np.ndarray, budget: int, open_year: Open) -> tuple[np.ndarray, Open]:
    """The year of every dwelling of a stretch of the ranking, and the year open after it."""
    start, year = open_year
    years, at = np.empty(len(total), np.int32), 0
    while at < len(total):
        end = int(np.searchsorted(total, start + budget, side="right"))
        years[at:end] = year
        if end < len(total):
            start, year = int(total[end] - cost[end]), year + 1
        at = end
    return years, (start, year)


def _cut(ranked: DataFrame, budget: int, open_years: Mapping[int, Open]) -> DataFrame:
    """Rows with their year and the running cost before it; every part begins with its open year."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = state = None
        for batch in batches:
            parts, cost, total = (batch.column(c).to_numpy() for c in ("part", "centimes", "cumul"))
            edges = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(parts)]
            for a, b in zip(edges, edges[1:]):
                if a == b:
                    continue
                if parts[a] != part:
                    part, state = parts[a], open_years[int(parts[a])]
                years, state = _years(cost[a:b], total[a:b], budget, state)
                starts = pa.array(np.full(b - a, state[0]))  # right for the last row, which is the one asked for
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, pa.array(years), starts], names)

    names = [*ranked.columns, "annee", "_start"]
    schema = ranked.withColumns({"annee": F.lit(0), "_start": F.lit(0).cast("long")}).schema
    return ranked.repartition("part").sortWithinPartitions("part", "rang").mapInArrow(run, schema)


def yearly_tranches(view: DataFrame, budget: float, folder: str) -> DataFrame:
    """Every scored dwelling with its ``annee``, counted from 1, and its costs and rent.

    Dwellings come by score, highest first, then by id.  Costs count in whole cents;
    a missing cost is none.  A dwelling that alone costs more than the budget is
    passed over and has no year.  ``folder`` takes the ranking while it is cut.
    """
    spark = view.sparkSession
    limit = spark.range(1).select(cents(F.lit(float(budget)))).first()[0]
    priced = view.select(
        "numero_dpe", "score_priorite", "cout_travaux", "gain_financier", F.coalesce(cents(F.col("cout_travaux")), F.lit(0)).alias("centimes")
    )
    affordable = running_totals(
        priced.where(F.col("centimes") <= limit), [F.col("score_priorite").desc_nulls_last(), F.col("numero_dpe").asc()], {"_total": F.col("centimes")}
    )
    affordable.withColumn("cumul", F.round("_total").cast("long")).drop("_total").withColumn("part", F.spark_partition_id()).write.partitionBy("part").parquet(folder)
    ranked = spark.read.schema(affordable.drop("_total").withColumns({"cumul": F.lit(0).cast("long"), "part": F.lit(0)}).schema).parquet(folder)
    open_years, state = {}, (0, 1)
    for part, last in ranked.groupBy("part").agg(F.max("cumul")).orderBy("part").collect():
        open_years[part] = state
        if last - state[0] > limit:
            end = _cut(ranked.where(F.col("part") == part), limit, {part: state}).agg(F.max(F.struct("rang", "_start", "annee")).alias("row")).first()["row"]
            state = end["_start"], end["annee"]
    columns = ["numero_dpe", "score_priorite", "cout_travaux", "gain_financier"]
    passed_over = priced.where(F.col("centimes") > limit).select(*columns, F.lit(None).cast("int").alias("annee"))
    return _cut(ranked, limit, open_years).select(*columns, "annee").unionByName(passed_over)


def totals_by_year(tranches: DataFrame) -> DataFrame:
    """Dwellings, works cost and yearly rent recovered per year; those passed over have no year."""
    return tranches.groupBy("annee").agg(
        F.count(F.lit(1)).alias("nombre_logements"), exact_sum("cout_travaux").alias("cout_total"), exact_sum("gain_financier").alias("gain_financier_total")
    )
