"""Running totals and per-key numbering across many partition boundaries.

Adaptive coalescing is switched off so that even small inputs are spread over
many range partitions, and one key is made hot so it spans several of them.
The results are compared with a plain sequential computation.
"""

from __future__ import annotations

import random
from contextlib import contextmanager

from pyspark.sql import functions as F

from passoire.operators.ranking import running_totals
from passoire.operators.sequence import number_within_groups


@contextmanager
def many_partitions(spark, n=16):
    old = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _rows(seed=7):
    rng = random.Random(seed)
    rows = [("hot", i, float(rng.randint(0, 9))) for i in range(6000)]
    for k in range(300):
        rows += [(f"k{k:03d}", i, float(rng.randint(0, 9)) if rng.random() > 0.1 else None)
                 for i in range(rng.randint(1, 6))]
    rng.shuffle(rows)
    return rows


def test_number_within_groups_matches_sequential(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "k string, o long, v double").repartition(7)
    with many_partitions(spark):
        out = number_within_groups(df, "k", [F.col("o").asc()], lead=["o"]).collect()
    got = {(r["k"], r["o"]): (r["version"], r["next_o"]) for r in out}
    expected = {}
    by_key = {}
    for k, o, _ in rows:
        by_key.setdefault(k, []).append(o)
    for k, orders in by_key.items():
        orders.sort()
        for i, o in enumerate(orders):
            expected[(k, o)] = (i + 1, orders[i + 1] if i + 1 < len(orders) else None)
    assert got == expected


def test_running_totals_matches_sequential(spark):
    rows = _rows(11)
    df = spark.createDataFrame(rows, "k string, o long, v double").repartition(5)
    with many_partitions(spark):
        out = running_totals(
            df.withColumn("g", F.when(F.col("k") == "hot", F.lit(1)).otherwise(F.lit(2))),
            order=[F.col("o").desc(), F.col("k").asc()],
            sums={"cum": F.col("v")},
            group=["g"],
        ).collect()
    got = {(r["k"], r["o"]): (r["rang"], r["cum"]) for r in out}
    expected = {}
    for g in (1, 2):
        members = sorted([(k, o, v) for k, o, v in rows if (k == "hot") == (g == 1)], key=lambda r: (-r[1], r[0]))
        total = 0.0
        for i, (k, o, v) in enumerate(members):
            total += v or 0.0
            expected[(k, o)] = (i + 1, total)
    assert got.keys() == expected.keys()
    for key, (rank, cum) in expected.items():
        assert got[key][0] == rank and abs(got[key][1] - cum) < 1e-6
