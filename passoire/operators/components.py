"""Connected components of a graph given as a table of edges.

Each round links every node's larger neighbours to its smallest one, then the
smaller neighbours to the smallest (the large-star and small-star steps).  The
edges shrink to one star per component in a number of rounds that grows with
the logarithm of the longest chain.  No step gathers a node's neighbours: a
minimum is aggregated before the shuffle and joined back, so adaptive execution
can split a node that holds many edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passoire.session import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of an edge; the component is its smallest node.

    Edges with a NULL end are ignored, and a node linked only to itself is its
    own component.
    """
    checkpoint_root(edges.sparkSession)
    given = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    ).distinct().checkpoint()
    stars = given.where("u != v")
    while not _settled(stars):
        stars = _small_star(_large_star(stars)).checkpoint()
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = given.where("u = v").select(F.col("u").alias("node"), F.col("u").alias("component"))
    return (
        stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
        .union(roots).union(alone)
        .groupBy("node").agg(F.min("component").alias("component"))
    )


def _settled(stars: DataFrame) -> bool:
    """True when every node hangs on one root and no root hangs on another node."""
    ends = stars.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        stars.select("v", F.lit(0), F.lit(1))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def _large_star(stars: DataFrame) -> DataFrame:
    both = stars.select("u", "v").union(stars.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(stars: DataFrame) -> DataFrame:
    least = stars.groupBy("u").agg(F.min("v").alias("m"))
    inner = stars.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return inner.union(least.select("u", F.col("m").alias("v"))).distinct()
