"""Global rankings with running totals, and budget selections built on them.

A running total over one global order is usually written as a window with no
partition, which sends every row to a single task.  ``running_totals`` keeps
the work spread out instead:

1. range-partition and sort by the full order (``orderBy``), so partition
   ``i`` holds a contiguous slice of the ranking; a hot value of the leading
   key is split across partitions because the order is total;
2. checkpoint that result to the shared checkpoint folder, so both passes
   below read the same partitions and a lost executor re-reads the files;
3. aggregate each partition's row count and sums -- one small row per
   partition and group -- and turn them into offsets, handed to the tasks
   with the function;
4. stream every partition once through an Arrow-batched pandas function
   that adds its local running count and sums to the partition's offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passoire.operators.reports import exact_sum
from passoire.session import checkpoint_root

# Offsets go to every task with the function; one per partition and group.
MAX_OFFSET_ROWS = 1_000_000


def _local_totals(group: list[str], sums: list[str], rank_col: str, offsets: dict):
    helper = ["_pid", *[f"_val_{s}" for s in sums]]

    def run(batches):
        carry_key, carry_n, carry_s = None, 0, {s: 0.0 for s in sums}
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            pid = int(pdf["_pid"].iloc[0])
            out = pdf.drop(columns=helper)
            # Rows arrive sorted by group, so each group is one contiguous run.
            change = np.zeros(n, dtype=bool)
            change[0] = True
            for g in group:
                arr = pdf[g].to_numpy()
                change[1:] |= arr[1:] != arr[:-1]
            run_id = np.cumsum(change)
            idx = np.arange(n)
            run_starts = idx[change]
            start = run_starts[run_id - 1]
            run_keys = [tuple(pdf[g].iloc[i] for g in group) for i in run_starts]
            run_offsets = [offsets.get((pid, *k), (0, {})) for k in run_keys]
            continues = (run_id == 1) & (carry_key == run_keys[0])
            local_n = idx - start + 1 + np.where(continues, carry_n, 0)
            off_n = np.array([o[0] for o in run_offsets], dtype="int64")[run_id - 1]
            out[rank_col] = (off_n + local_n).astype("int64")
            last = {}
            for s in sums:
                vals = np.nan_to_num(pdf[f"_val_{s}"].to_numpy(dtype="float64"), nan=0.0)
                cs = np.cumsum(vals)
                local = cs - (cs[start] - vals[start]) + np.where(continues, carry_s[s], 0.0)
                off = np.array([o[1].get(s, 0.0) for o in run_offsets], dtype="float64")[run_id - 1]
                out[s] = off + local
                last[s] = float(local[-1])
            carry_key = tuple(pdf[g].iloc[-1] for g in group)
            carry_n = int(local_n[-1])
            carry_s = last
            yield out

    return run


def _offsets(stats: list, group: list[str], names: list[str]) -> dict:
    """Rows and sums of each group in the partitions before each partition."""
    offsets, running = {}, {}
    for row in sorted(stats, key=lambda r: r["_pid"]):
        key = tuple(row[g] for g in group)
        n, totals = running.get(key, (0, {m: 0.0 for m in names}))
        offsets[(row["_pid"], *key)] = (n, dict(totals))
        running[key] = (n + row["_n"], {m: totals[m] + (row[f"_s_{m}"] or 0.0) for m in names})
    return offsets


def running_totals(df: DataFrame, order: Sequence[Column], sums: Mapping[str, Column],
                   group: Sequence[str] = (), rank_col: str = "rang") -> DataFrame:
    """Add a 1-based rank and running sums along ``order``, per ``group``.

    ``order`` must be a total order (end it with a unique key) so ranks are
    repeatable.  ``sums`` maps output names to value expressions; NULL counts
    as 0.  ``group`` columns must be non-NULL and hold few distinct values
    (such as scenarios), since offsets hold one entry per partition and group.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    group = list(group)
    names = list(sums)
    with_values = df.select("*", *[c.cast("double").alias(f"_val_{n}") for n, c in sums.items()])
    ordered = with_values.orderBy(*[F.col(g).asc() for g in group], *order).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id())
    stats = (
        tagged.groupBy("_pid", *group)
        .agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.sum(F.coalesce(F.col(f"_val_{n}"), F.lit(0.0))).alias(f"_s_{n}") for n in names],
        )
        .limit(MAX_OFFSET_ROWS + 1)
        .collect()
    )
    if len(stats) > MAX_OFFSET_ROWS:
        raise ValueError("too many partition and group offsets; use fewer groups")
    out_schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField(rank_col, T.LongType())]
        + [T.StructField(n, T.DoubleType()) for n in names]
    )
    return tagged.mapInPandas(_local_totals(group, names, rank_col, _offsets(stats, group, names)), out_schema)


RANKING_COLUMNS = ("numero_dpe", "rang", "score_priorite", "cout_travaux", "cumul_cout")


def with_running_cost(view: DataFrame) -> DataFrame:
    """The rows with their rank by score, highest first, and the running cost."""
    return running_totals(
        view,
        order=[F.col("score_priorite").desc_nulls_last(), F.col("numero_dpe").asc()],
        sums={"cumul_cout": F.col("cout_travaux")},
    )


def renovation_order(view: DataFrame) -> DataFrame:
    """Every scored dwelling ranked by score, highest first, with running cost."""
    return with_running_cost(view.select("numero_dpe", "score_priorite", "cout_travaux")).select(*RANKING_COLUMNS)


def cents(euros: Column) -> Column:
    """An amount in whole cents, halves up."""
    return F.round(F.round(euros, 2) * 100).cast("long")


def within(cost: Column, budget) -> Column:
    """True where a cost fits a budget, compared in whole cents."""
    return F.round(cost, 2) <= F.round(budget if isinstance(budget, Column) else F.lit(float(budget)), 2)


def greedy_prefix(ranked: DataFrame, budget: float, cumul_col: str = "cumul_cout", rank_col: str = "rang") -> DataFrame:
    """Rows ranked before the first one whose running cost exceeds ``budget``.

    Costs are never negative here, so running costs only grow; the first row
    over budget is still located explicitly so a cheaper later row is never
    taken.
    """
    stop = ranked.where(~within(F.col(cumul_col), budget)).agg(F.min(rank_col)).first()[0]
    return ranked if stop is None else ranked.where(F.col(rank_col) < F.lit(stop))


def select_within_budget(view: DataFrame, budget: float) -> DataFrame:
    """The top of the renovation ranking whose running cost fits ``budget``, with the view's other columns.

    Totals per distinct score show at which score the money runs out, so only
    dwellings at or above that score are sorted and ranked.
    """
    checkpoint_root(view.sparkSession)
    view = view.checkpoint()
    totals = running_totals(
        view.groupBy("score_priorite").agg(exact_sum("cout_travaux").alias("_cost")),
        order=[F.col("score_priorite").desc_nulls_last()],
        sums={"_cumul": F.col("_cost")},
    )
    edge = totals.where(~within(F.col("_cumul"), budget)).orderBy("rang").select("score_priorite").first()
    if edge is not None and edge[0] is not None:
        view = view.where(F.col("score_priorite") >= F.lit(edge[0]))
    return greedy_prefix(with_running_cost(view), budget)


def max_dwellings_within_budget(view: DataFrame, budget: float) -> DataFrame:
    """Largest number of dwellings one budget can renovate, and their cost.

    The cheapest dwellings first is optimal.  Rows are first reduced to one
    per distinct cost (count and exact total), running totals run on that
    smaller table, and the boundary cost contributes as many of its
    dwellings as still fit.
    """
    costs = view.where(F.col("cout_travaux").isNotNull()).groupBy("cout_travaux").agg(
        F.count(F.lit(1)).alias("_n"),
        exact_sum("cout_travaux").alias("_total"),
    )
    ranked = running_totals(
        costs,
        order=[F.col("cout_travaux").asc()],
        sums={"_cum_n": F.col("_n"), "_cum_total": F.col("_total")},
        rank_col="_rank",
    )
    fits = within(F.col("_cum_total"), budget)
    summary = ranked.agg(
        F.max(F.when(fits, F.col("_cum_n"))).alias("_full_n"),
        F.max(F.when(fits, F.col("_cum_total"))).alias("_full_total"),
        F.min_by(F.struct("cout_travaux", "_n"), F.when(~fits, F.col("_rank"))).alias("_next"),
    )
    full_n = F.coalesce(F.col("_full_n"), F.lit(0.0))
    full_total = F.coalesce(F.col("_full_total"), F.lit(0.0))
    room = F.lit(budget) - full_total
    extra = F.when(
        F.col("_next").isNotNull() & (F.col("_next.cout_travaux") > 0),
        F.least(F.floor(F.round(room / F.col("_next.cout_travaux"), 6)), F.col("_next._n") - 1),
    ).otherwise(F.lit(0))
    extra = F.greatest(extra, F.lit(0))
    return summary.select(
        F.lit(budget).cast("double").alias("budget"),
        (full_n + extra).cast("long").alias("nombre_logements"),
        (full_total + extra * F.coalesce(F.col("_next.cout_travaux"), F.lit(0.0))).alias("cout_total"),
    )


def budget_selection_by_department(view: DataFrame, budget: float) -> DataFrame:
    """Dwellings, works cost and yearly rent of the greedy selection, per department."""
    chosen = select_within_budget(
        view.select("numero_dpe", "code_departement_ban", "score_priorite", "cout_travaux", "gain_financier"), budget
    )
    return chosen.groupBy("code_departement_ban").agg(
        F.count(F.lit(1)).alias("nombre_logements"),
        exact_sum("cout_travaux").alias("cout_total"),
        exact_sum("gain_financier").alias("gain_financier_total"),
    )
