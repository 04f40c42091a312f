"""Hard negatives for contrastive training, from Parquet blocks in Hilbert-curve order.

Candidates are sorted by label and by their place on a Hilbert curve through the
dimensions that vary most, and written in blocks of neighbours.  Each block is one
Parquet row group and has a zone map: the least and greatest value of every
dimension.  Interval arithmetic turns a zone map into bounds for the scores that a
block's rows can have with an anchor.  A block is read only if some anchor has a
window of scores that these bounds meet.

Anchors are taken in groups of bounded size, which go to the tasks that read the
blocks.  The vectors themselves are shuffled once, to be sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passoire.operators.ranking import running_totals
from passoire.session import new_work_dir

BLOCK_ROWS = 1024
#: Anchors that are searched together; their vectors and best matches fit in every task.
GROUP = 16384
#: Anchors whose scores with a block are in memory at a time.
STEP = 512
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
#: One block in so many is searched first, to learn how good a match must be.
SAMPLE = 16
#: Ranges of blocks that a scan is told to read.
RANGES = 64


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of rows of coordinates below 2**bits."""
    x = cells.astype(np.int64).T.copy()
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(len(x)):
            swap = np.where(x[i] >> level & 1, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(x[i] >> level & 1, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turned = reduce(np.bitwise_xor, [np.where(x[-1] >> level & 1, (1 << level) - 1, 0) for level in range(1, bits)], np.int64(0))
    place = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for row in x ^ turned:
            place = place << 1 | (row >> level & 1)
    return place


@dataclass
class Anchors:
    """A group of anchors: their rows, and for each of their windows the least and greatest score that counts."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def bounds(self, least: np.ndarray, greatest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score of each anchor with any row of blocks that have these zone maps."""
        up, down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        return up @ least.T + down @ greatest.T, up @ greatest.T + down @ least.T

    def needs(self, label: np.ndarray, least: np.ndarray, greatest: np.ndarray, same_label: bool, low: np.ndarray) -> np.ndarray:
        """For each anchor and block, whether one of the anchor's windows must read the block."""
        lowest, highest = self.bounds(least, greatest)
        meets = [(highest >= low[:, w, None]) & (lowest <= self.high[:, w, None]) for w in range(low.shape[1])]
        return ((self.labels[:, None] == label) == same_label) & reduce(np.logical_or, meets)


def _matrix(column: pa.Array, rows: int, kind=np.float64) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(rows, -1)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k greatest scores of each row with their ids, ties to the first column."""
    rows, found = np.arange(len(scores)), []
    for _ in range(k):
        at = scores.argmax(1)
        found.append((scores[rows, at], ids[at]))
        scores[rows, at] = -np.inf
    return np.stack([s for s, _ in found], 1), np.stack([i for _, i in found], 1)


def _sorted_blocks(rows: DataFrame, path: str) -> None:
    """Write the rows in blocks, numbered in their order."""
    spread = rows.select(F.posexplode("vector")).groupBy("pos").agg(
        F.min("col").alias("least"), F.max("col").alias("greatest"), F.var_pop("col").alias("spread"), F.count(F.lit(1)).alias("n")
    ).toPandas().sort_values("pos")
    dimensions = max(len(spread), 1)
    chosen = spread.sort_values("spread", ascending=False, kind="stable")[:CURVE_DIMENSIONS]
    at, least = chosen["pos"].to_numpy(), chosen["least"].to_numpy(float)
    width = np.maximum(chosen["greatest"].to_numpy(float) - least, 1)

    def vectors(column: pa.Array) -> np.ndarray:
        """One row per vector; shorter ones go on with zeros."""
        sizes = column.value_lengths().to_numpy()
        out = np.zeros((len(sizes), dimensions))
        out[np.arange(dimensions) < sizes[:, None]] = column.flatten().to_numpy()
        return out

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = (vectors(batch.column("vector"))[:, at] - least) / width * ((1 << CURVE_BITS) - 1)
            places = hilbert(cells, CURVE_BITS) if len(at) else np.zeros(batch.num_rows, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places)], [*batch.schema.names, "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, labels, anchor = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label", "anchor"))
            every = vectors(batch.column("vector"))
            edges = np.flatnonzero(np.append(True, labels[1:] != labels[:-1])) if len(labels) else []
            for start, end in zip(edges, [*edges[1:], len(labels)]):
                for first in range(start, end, BLOCK_ROWS):
                    own = np.arange(first, min(first + BLOCK_ROWS, end))
                    own = own[np.argsort(ids[own], kind="stable")]
                    block = every[own]
                    parts = [block.min(0), block.max(0), ids[own], anchor[own], block]
                    yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([labels[first]]), *(pa.array([p.tobytes()], pa.binary()) for p in parts)], names)
                    number += 1

    names = ["block", "label", "least", "greatest", "ids", "anchors", "vectors"]
    placed = rows.mapInArrow(place, rows.withColumn("place", F.lit(0).cast("long")).schema)
    ordered = placed.repartitionByRange("label", "place", "id").sortWithinPartitions("label", "place", "id")
    ordered.mapInArrow(pack, "block long, label long, least binary, greatest binary, ids binary, anchors binary, vectors binary").write.option(
        "parquet.block.row.count.limit", "1"
    ).option("compression", "zstd").parquet(path)


def _anchors(blocks: DataFrame) -> DataFrame:
    """id, label and vector of every anchor, numbered along the curve by ``place``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.select(["block", "label", "ids", "anchors", "vectors"]).to_pylist():
                chosen = np.frombuffer(row["anchors"], bool)
                ids = np.frombuffer(row["ids"], np.int64)[chosen]
                if len(ids):
                    own = np.frombuffer(row["vectors"]).reshape(len(chosen), -1)[chosen]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), row["block"])), pa.array(ids), pa.array(np.full(len(ids), row["label"])), pa.array([v.tobytes() for v in own], pa.binary())],
                        ["block", "id", "label", "vector"],
                    )

    found = blocks.mapInArrow(run, "block long, id long, label long, vector binary")
    once = found.groupBy("id").agg(F.min(F.struct("block", "label", "vector")).alias("row")).select("row.block", "id", "row.label", "row.vector")
    return running_totals(once, [F.col("block"), F.col("id")], {}, rank_col="place")


def _search(blocks: DataFrame, width: int, anchors: Anchors, same_label: bool, k: int) -> DataFrame:
    """The k best matches in every window of every anchor, by part of the blocks: anchor, window, id and score.

    ``anchor`` is a number within the group.  Needed blocks are found first, by their
    zone maps, and read as ranges of their numbers, one for each ``width`` numbers at most.
    """
    sent = blocks.sparkSession.sparkContext.broadcast(anchors)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, STEP) for at in range(0, batch.num_rows, STEP)):
                least, greatest = (_matrix(part.column(c), part.num_rows) for c in ("least", "greatest"))
                needed = sent.value.needs(part.column("label").to_numpy(), least, greatest, same_label, sent.value.low).any(0)
                yield part.select(["block"]).filter(pa.array(needed))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: Anchors = sent.value
        size, windows = own.low.shape
        score, match = np.full((size, windows, k), -np.inf), np.zeros((size, windows, k), np.int64)
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            ids = np.frombuffer(row["ids"], np.int64)
            least, greatest, vectors = (np.frombuffer(row[c]).reshape(n, -1) for c, n in (("least", 1), ("greatest", 1), ("vectors", len(ids))))
            needed = np.flatnonzero(own.needs(np.array([row["label"]]), least, greatest, same_label, np.maximum(own.low, score[:, :, -1])))
            for some in (needed[at : at + STEP] for at in range(0, len(needed), STEP)):
                scores = own.vectors[some] @ vectors.T
                scores[own.ids[some, None] == ids] = -np.inf
                for w in range(windows):
                    low = np.maximum(own.low[some, w], score[some, w, -1])[:, None]
                    inside = np.where((scores >= low) & (scores <= own.high[some, w, None]), scores, -np.inf)
                    better = np.flatnonzero(inside.max(1) > -np.inf)
                    new, new_ids = _best(inside[better], ids, k)
                    both, both_ids = np.hstack([score[some[better], w], new]), np.hstack([match[some[better], w], new_ids])
                    order = np.lexsort((both_ids, -both))[:, :k]
                    score[some[better], w], match[some[better], w] = np.take_along_axis(both, order, 1), np.take_along_axis(both_ids, order, 1)
        anchor, window, place = np.nonzero(score > -np.inf)
        columns = [anchor, window, match[anchor, window, place], score[anchor, window, place].astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "window", "id", "score"])

    chosen = blocks.select("block", "label", "least", "greatest").mapInArrow(choose, "block long")
    ranges = chosen.groupBy(F.floor(F.col("block") / width)).agg(F.min("block").alias("first"), F.max("block").alias("last")).collect()
    inside = reduce(Column.__or__, [F.col("block").between(r["first"], r["last"]) for r in ranges], F.lit(False))
    return blocks.where(inside).select("label", "least", "greatest", "ids", "vectors").mapInArrow(run, "anchor long, window long, id long, score long")


def _ranked(found: DataFrame, k: int, *by: str) -> DataFrame:
    best = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _with_floors(blocks: DataFrame, width: int, anchors: Anchors, same_label: bool, k: int) -> Anchors:
    """The anchors with their windows cut to scores that can be among the k best, by a sample of the blocks."""
    sample = blocks.where(F.pmod(F.xxhash64("block"), F.lit(SAMPLE)) == 0)
    last = _ranked(_search(sample, width, anchors, same_label, k), k, "anchor", "window").where(F.col("rank") == k).toPandas()
    low = anchors.low.copy()
    low[last["anchor"], last["window"]] = last["score"]
    return replace(anchors, low=low)


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """For each anchor and each of its best matches of the same label, the best matches of other labels in a window.

    Scores are inner products of the vectors' components times ``scale``, rounded
    down.  An anchor's positives are the other rows of its label with the highest
    scores.  A negative's score lies between the two given per cents of the
    positive's.  Ties go to smaller ids.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.

    Rows without id, label or vector take no part, nor do vectors with a NULL or
    non-finite component.  Short vectors go on with zeros.  Of an anchor's
    repeated rows one counts; as matches all do, but not of their own id.  Ids
    and labels are whole numbers.  Scores are exact below 2**53.
    """
    spark = rows.sparkSession
    folder = new_work_dir(spark, "hard-negatives")
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kind = rows.schema[vector_col].dataType.simpleString()
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).cast(kind).alias("vector"),
    )
    _sorted_blocks(usable, f"{folder}/blocks")
    blocks = spark.read.parquet(f"{folder}/blocks")
    width = (blocks.agg(F.max("block")).first()[0] or 0) // RANGES + 1
    _anchors(blocks).write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    schema = "anchor_id long, positive_id long, place long, id long, positive_score long, score long"
    found = spark.createDataFrame([], schema)
    for group in range(ceil(anchors.count() / GROUP)):
        own = anchors.where(F.col("place").between(group * GROUP + 1, (group + 1) * GROUP)).toArrow()
        size = own.num_rows
        ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
        asked = Anchors(ids, labels, _matrix(own["vector"], size), np.full((size, 1), -np.inf), np.full((size, 1), np.inf))
        asked = _with_floors(blocks, width, asked, True, positives)
        near = _ranked(_search(blocks, width, asked, True, positives), positives, "anchor").toPandas()
        scores, matches = np.full((size, positives), -1), np.zeros((size, positives), np.int64)
        scores[near["anchor"], near["rank"] - 1], matches[near["anchor"], near["rank"] - 1] = near["score"], near["id"]
        # A negative score leaves its window empty, as does a missing positive.
        low, high = -(-percent[0] * scores // 100), percent[1] * scores // 100
        windows = replace(asked, low=np.where(scores < 0, np.inf, low), high=np.where(scores < 0, -np.inf, high))
        windows = _with_floors(blocks, width, windows, False, negatives)
        found = found.union(_search(blocks, width, windows, False, negatives).mapInArrow(_named(spark, ids, matches, scores), schema))
    best = _ranked(found, negatives, "anchor_id", "positive_id", "place")
    return best.select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _named(spark: SparkSession, ids: np.ndarray, matches: np.ndarray, scores: np.ndarray):
    sent = spark.sparkContext.broadcast((ids, matches, scores))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, positive, score = sent.value
        for batch in batches:
            at = batch.column("anchor").to_numpy(), batch.column("window").to_numpy()
            columns = [own[at[0]], positive[at], at[1], batch.column("id"), score[at], batch.column("score")]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], ["anchor_id", "positive_id", "place", "id", "positive_score", "score"])

    return run
