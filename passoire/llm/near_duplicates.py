"""Near-duplicate documents by HyperMinHash sketches, checked on the full texts.

A document's distinct word shingles fill 256 registers.  Each register keeps
the leading-zero count and ten mantissa bits of the smallest hash in its share
of the hash range.  Bands of five registers name candidate partners, an
estimate of the Jaccard similarity corrected for register collisions drops the
clear misses, and every link is confirmed on the documents' whole shingle sets.

Large groups never become all their pairs.  Equal shingle sets are one node.
In a bucket of equal bands every member is first compared with one member, the
hub.  Only members that stay outside the hub's component are then compared with
the rest, in blocks of bounded size that bring the shingle sets along.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passoire.llm.tables import written
from passoire.llm.words import portions, shingles, split_words
from passoire.operators.components import connected_components
from passoire.session import checkpoint_root

REGISTERS = 256
BAND = 5
MANTISSA_BITS = 10
#: An estimate may fall short of the true similarity by this much: six standard deviations at 256 registers.
ESTIMATE_MARGIN = 0.15
#: Members of a bucket that meet in one task, on either side.
BLOCK = 512
_EDGES = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(56)
_DONORS = np.stack([np.random.RandomState(i).permutation(REGISTERS) for i in range(REGISTERS)])


def registers(hashes: np.ndarray) -> np.ndarray:
    """The HyperMinHash registers of a sorted array of distinct 64-bit hashes.

    An empty register takes the value of the first filled one in an order of
    its own, so small sets compare as reliably as large ones.
    """
    at = np.searchsorted(hashes, _EDGES)
    full = np.append(at[1:], len(hashes)) > at
    smallest = hashes[np.minimum(at, len(hashes) - 1)] << np.uint64(8)
    mantissa, exponent = np.frexp(smallest.astype(np.float64))
    fraction = (mantissa * (2 << MANTISSA_BITS)).astype(np.int64) & ((1 << MANTISSA_BITS) - 1)
    out = ((64 - exponent) << MANTISSA_BITS | fraction).astype(np.uint16)
    empty, turn = np.flatnonzero(~full), 0
    while len(empty):
        donor = _DONORS[empty, turn]
        found = full[donor]
        out[empty[found]] = out[donor[found]]
        empty, turn = empty[~found], turn + 1
    return out


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from equal registers, less those expected to be equal by chance."""
    chance = 0.17 * 2.0**-MANTISSA_BITS
    return np.maximum(0.0, ((a == b).mean(-1) - chance) / (1 - chance))


def sketches(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """id, n_shingles, set_key (a 128-bit name of the shingle set) and registers of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            words = split_words(batch.column(1))
            sizes, keys, sketch = [], [], []
            for a, b in zip(words.rows, words.rows[1:]):
                own = np.unique(shingles(words.hashes[a:b], shingle_words))
                sizes.append(len(own))
                keys.append(np.array([own.sum(), np.bitwise_xor.reduce(own * own)], np.uint64).tobytes() if len(own) else None)
                sketch.append(registers(own).tobytes() if len(own) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(sketch, pa.binary())],
                ["id", "n_shingles", "set_key", "registers"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_shingles long, set_key binary, registers binary"
    )


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """One row per document: its id, n_shingles, component_id and kept.

    Documents whose distinct shingle sets have a Jaccard similarity of at least
    ``similarity`` (compared in whole per cent) are linked; component_id is the
    smallest id reachable over links, and kept marks the document that has it.

    A text with fewer words than a shingle is one shingle.  NULL and blank texts
    have none and are linked with nothing.  Rows that share an id count as one
    document.  A row without an id is linked with nothing, has no component_id
    and is kept.  Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    percent = round(similarity * 100)
    rows = sketches(docs, id_col, text_col, shingle_words).checkpoint()
    nodes = (
        rows.where("id is not null and n_shingles > 0")
        .groupBy("set_key").agg(F.min(F.struct("id", "registers")).alias("first"))
        .select("set_key", F.col("first.id").alias("node"), F.col("first.registers").alias("registers"))
        .checkpoint()
    )
    members = _buckets(nodes).checkpoint()
    texts = docs.select(F.col(id_col).alias("node"), F.col(text_col).alias("text"))
    hubs = members.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = _confirmed(_likely(hubs, nodes, similarity), texts, shingle_words, percent).checkpoint()
    found = connected_components(links)
    more = _outside_links(members, found, nodes, texts, shingle_words, similarity).checkpoint()
    if not more.isEmpty():
        found = connected_components(links.union(more))
    groups = nodes.join(found, "node", "left").select("set_key", F.coalesce("component", "node").alias("component"))
    return (
        rows.join(groups, "set_key", "left")
        .withColumn("component_id", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")))
        .select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def _buckets(nodes: DataFrame) -> DataFrame:
    """key, band, node, hub and size of every bucket of equal bands with two nodes or more."""
    size = 2 * BAND
    keys = f"transform(sequence(0, {REGISTERS // BAND - 1}), i -> xxhash64(i, substring(registers, i * {size} + 1, {size})))"
    bands = nodes.select("node", F.posexplode(F.expr(keys)).alias("band", "key"))
    shared = bands.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("node").alias("hub")).where("size > 1")
    return bands.join(shared, "key")


def _likely(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose estimated similarity is not clearly too low."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), np.uint16).reshape(-1, REGISTERS) for i in (2, 3))
                near = estimate(a, b) >= similarity - ESTIMATE_MARGIN
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near))

    both = pairs.join(nodes.select(F.col("node").alias("a"), F.col("registers").alias("ra")), "a").join(
        nodes.select(F.col("node").alias("b"), F.col("registers").alias("rb")), "b"
    )
    return both.select("a", "b", "ra", "rb").mapInArrow(run, pairs.select("a", "b").schema)


def _sets(column: pa.Array, shingle_words: int) -> list[np.ndarray]:
    texts = column.dictionary_encode()  # a hub's text comes with each of its pairs
    words = split_words(texts.dictionary)
    each = [np.unique(shingles(words.hashes[a:b], shingle_words)) for a, b in zip(words.rows, words.rows[1:])]
    return [each[i] for i in texts.indices.to_pylist()]


def _texts_of(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of some documents, NULL ids aside.

    The ids are written first.  Spark then knows their size, and shuffles the
    texts only if there are too many ids to send to every task.
    """
    return texts.join(written(ids.distinct(), "ids"), "node", "left_semi")


def _confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 3):
            near = []
            for a, b in zip(_sets(batch.column(2), shingle_words), _sets(batch.column(3), shingle_words)):
                shared = len(np.intersect1d(a, b, assume_unique=True))
                near.append(100 * shared >= percent * (len(a) + len(b) - shared) > 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(near, pa.bool_()))

    needed = _texts_of(texts, pairs.select(F.col("a").alias("node")).union(pairs.select("b")))
    both = pairs.join(needed.select(F.col("node").alias("a"), F.col("text").alias("ta")), "a").join(
        needed.select(F.col("node").alias("b"), F.col("text").alias("tb")), "b"
    )
    return both.select("a", "b", "ta", "tb").mapInArrow(run, pairs.select("a", "b").schema).distinct()


def _meetings(members: DataFrame) -> DataFrame:
    """Members dealt to the blocks (key, i, j) in which every outside member meets every other of its bucket.

    A bucket of any size is spread over blocks with ``BLOCK`` members or so on either side.
    """
    counts = members.groupBy("key").agg(F.count_if("outside").alias("n_outside"), F.count(F.lit(1)).alias("size")).where("n_outside > 0 and size > 1")
    rows, columns = F.ceil(F.col("n_outside") / BLOCK), F.ceil(F.col("size") / BLOCK)
    rest, share = members.join(counts, "key"), F.xxhash64("node")
    asks = rest.where("outside").select(
        "key", "node", "component", "outside", F.pmod(share, rows).alias("i"), F.explode(F.sequence(F.lit(0), columns - 1)).alias("j")
    )
    answers = rest.select(
        "key", "node", "component", F.lit(False).alias("outside"), F.explode(F.sequence(F.lit(0), rows - 1)).alias("i"), F.pmod(share, columns).alias("j")
    )
    return asks.unionByName(answers)


def _outside_links(members: DataFrame, found: DataFrame, nodes: DataFrame, texts: DataFrame, shingle_words: int, similarity: float) -> DataFrame:
    """Links within a bucket, between different components, that do not involve its hub.

    Sketches meet first.  Only members whose sketch is like another's bring
    their whole shingle sets.  Of several links between two components in a
    block, one is returned.
    """

    def pairs(group: pd.DataFrame) -> Iterator[tuple[int, np.ndarray]]:
        """Each outside member with those of other components whose sketch is like its own."""
        sketch = np.frombuffer(b"".join(group["registers"]), np.uint16).reshape(-1, REGISTERS)
        component, outside = group["component"].to_numpy(), group["outside"].to_numpy()
        others = np.flatnonzero(~outside)
        for i in np.flatnonzero(outside):
            likely = estimate(sketch[others], sketch[i]) >= similarity - ESTIMATE_MARGIN
            near = others[likely & (component[others] != component[i])]
            if len(near):
                yield i, near

    def alike(group: pd.DataFrame) -> pd.DataFrame:
        either = np.zeros(len(group), bool)
        for i, near in pairs(group):
            either[i] = either[near] = True
        return group.loc[either, ["key", "node"]].drop_duplicates()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            sets = [s.tobytes() for s in _sets(batch.column(1), shingle_words)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["node", "shingles"])

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        node, joined = group["node"].to_numpy(), pd.factorize(group["component"])[0]
        a, b = [], []
        for i, near in pairs(group):
            near = near[joined[near] != joined[i]]
            if len(near):
                every = np.concatenate([sets[k] for k in near])
                at = np.minimum(np.searchsorted(sets[i], every), sizes[i] - 1)
                shared = np.add.reduceat((sets[i][at] == every).astype(int), np.cumsum(sizes[near]) - sizes[near])
                near = near[100 * shared >= round(100 * similarity) * (sizes[i] + sizes[near] - shared)]
                reached, first = np.unique(joined[near], return_index=True)
                a += [node[i]] * len(first)
                b += list(node[near[first]])
                joined[np.isin(joined, reached)] = joined[i]
        return pd.DataFrame({"a": a, "b": b}).astype(node.dtype)

    kind = nodes.schema["node"].dataType.simpleString()
    known = found.select("node", "component")
    placed = (
        members.where("size > 2")
        .join(known, "node", "left")
        .join(known.select(F.col("node").alias("hub"), F.col("component").alias("main")), "hub", "left")
        .select("key", "node", "hub", F.coalesce("component", "node").alias("component"), F.coalesce("main", "hub").alias("main"))
        .where("node != hub")
        .select("key", "node", "component", (F.col("component") != F.col("main")).alias("outside"))
        .checkpoint()
    )
    sketched = nodes.select("node", "registers")
    near = _meetings(placed).join(sketched, "node").groupBy("key", "i", "j").applyInPandas(alike, f"key long, node {kind}").distinct()
    left = placed.join(near, ["key", "node"]).checkpoint()
    sets = _texts_of(texts, left.select("node")).select("node", "text").mapInArrow(pack, f"node {kind}, shingles binary")
    return _meetings(left).join(sketched.join(sets, "node"), "node").groupBy("key", "i", "j").applyInPandas(compare, f"a {kind}, b {kind}").distinct()


def mark_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of ``documents`` that share four fifths of their distinct two-word shingles."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"), shingle_words=2)
