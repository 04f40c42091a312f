"""Numbering rows inside groups, and reading the next row, without hot tasks.

A window partitioned by a key puts all of a key's rows in one task, which a
key holding a third of the data turns into one very long task.  Here the data
is range-partitioned on (key, order) instead, so a hot key is spread over
several partitions, and each partition is streamed once through an
Arrow-batched pandas function.  A key cut by a partition boundary is stitched
with a per-partition summary -- one row per partition, computed by Spark and
small enough to hand to every task -- that says how many of the key's rows
come before the partition and which row follows it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passoire.session import checkpoint_root

MAX_PARTITION_SUMMARIES = 1_000_000


def _boundary_summaries(tagged: DataFrame, key: str, lead: Sequence[str]) -> dict:
    """Per partition: rows of its first key in earlier partitions, and the
    ``lead`` values of the row that follows its last row, if of the same key."""
    ends = tagged.groupBy("_pid").agg(
        F.min_by(F.struct(F.col(key).alias("k"), *[F.col(c) for c in lead]), F.col("_pos")).alias("first"),
        F.max_by(F.col(key), F.col("_pos")).alias("last"),
    )
    tail = (
        tagged.join(F.broadcast(ends.select("_pid", F.col("last").alias("_last"))), "_pid")
        .where(F.col(key) == F.col("_last"))
        .groupBy("_pid")
        .agg(F.count(F.lit(1)).alias("tail"))
    )
    rows = ends.join(tail, "_pid").orderBy("_pid").limit(MAX_PARTITION_SUMMARIES + 1).collect()
    if len(rows) > MAX_PARTITION_SUMMARIES:
        raise ValueError("too many partitions to summarise")
    summary = {}
    for i, r in enumerate(rows):
        k = r["first"]["k"]
        before, j = 0, i - 1
        while j >= 0 and rows[j]["last"] == k:
            before += rows[j]["tail"]
            if rows[j]["first"]["k"] != k:
                break
            j -= 1
        nxt = None
        if i + 1 < len(rows) and rows[i + 1]["first"]["k"] == r["last"]:
            nxt = tuple(rows[i + 1]["first"][c] for c in lead)
        summary[r["_pid"]] = (before, nxt)
    return summary


def number_within_groups(df: DataFrame, key: str, order: Sequence[Column], lead: Sequence[str] = (),
                         number_col: str = "version") -> DataFrame:
    """Add a 1-based ``number_col`` per ``key`` along ``order`` and, for each
    column in ``lead``, ``next_<col>``: that column on the next row of the key
    (NULL on its last row).  ``order`` must be total within a key, ``key``
    must be non-NULL, and ``lead`` columns must be long integers (carry
    timestamps as microseconds).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ordered = df.orderBy(F.col(key).asc(), *order).checkpoint(eager=True)
    # pandas holds a long column with NULLs as floats, which changes large ids, so these travel as text.
    longs = [f.name for f in df.schema.fields if isinstance(f.dataType, T.LongType) and f.name not in (key, *lead)]
    tagged = ordered.withColumns({c: F.col(c).cast("string") for c in longs}).withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id()
    )
    summary = _boundary_summaries(tagged, key, lead)
    lead = list(lead)

    def run(batches):
        carry_key, carry_n = None, 0
        following = None
        pending = None
        for pdf in batches:
            n = len(pdf)
            if n == 0:
                continue
            if carry_key is None:
                # First rows of the partition: continue its key's numbering from
                # the rows earlier partitions hold.
                before, following = summary.get(int(pdf["_pid"].iloc[0]), (0, None))
                carry_key, carry_n = pdf[key].iloc[0], before
            out = pdf.drop(columns=["_pid", "_pos"])
            keys = pdf[key].to_numpy()
            change = np.ones(n, dtype=bool)
            change[1:] = keys[1:] != keys[:-1]
            run_id = np.cumsum(change)
            idx = np.arange(n)
            start = idx[change][run_id - 1]
            continues = (run_id == 1) & (keys == carry_key)
            numbers = idx - start + 1 + np.where(continues, carry_n, 0)
            out[number_col] = numbers.astype("int64")
            same_next = np.zeros(n, dtype=bool)
            same_next[:-1] = keys[1:] == keys[:-1]
            for c in lead:
                shifted = pdf[c].astype("Int64").shift(-1)
                out[f"next_{c}"] = shifted.where(pd.Series(same_next, index=pdf.index), pd.NA)
            carry_key, carry_n = keys[-1], int(numbers[-1])
            # A batch's last row may be followed by the next batch's first row.
            if pending is not None:
                prev_out, prev_last_key = pending
                if prev_last_key == keys[0]:
                    for c in lead:
                        prev_out.iloc[-1, prev_out.columns.get_loc(f"next_{c}")] = pdf[c].iloc[0]
                yield prev_out
            pending = (out, keys[-1])
        if pending is not None:
            prev_out, _ = pending
            if following is not None:
                for c, v in zip(lead, following):
                    prev_out.iloc[-1, prev_out.columns.get_loc(f"next_{c}")] = v
            yield prev_out

    out_schema = T.StructType(
        [T.StructField(f.name, T.StringType()) if f.name in longs else f for f in df.schema.fields]
        + [T.StructField(number_col, T.LongType())]
        + [T.StructField(f"next_{c}", T.LongType()) for c in lead]
    )
    return tagged.mapInPandas(run, out_schema).withColumns({c: F.col(c).cast("long") for c in longs})
