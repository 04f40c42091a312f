"""Passages that repeat across documents, found by collinear chaining.

Seeds are runs of eight words, thinned to the smallest hash of any 18 in a row,
so that any 25 equal words hold an equal seed.  Every seed is matched with its first
and last document only, which keeps matches linear in the text however many documents
share a passage.  These two are found first, by an aggregation, and then joined to
all uses of the seed, so a seed in a third of the documents can be split over tasks.
The first and last document of a seed may share less than the passage around it, so
runs of neighbouring seeds, up to the length of a passage, are matched in the same way.
So are runs of as many words as a passage has at least, unless their seeds lead all
documents that have them to the same one.
The matches of two documents are merged along diagonals and
chained in order with gap costs, using a Fenwick tree for the best predecessor.
Chains are then aligned on the words themselves, which moves their ends to where
the passages really end and bridges small edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passoire.llm.tables import written
from passoire.llm.words import mix, portions, powers, shingles, split_words
from passoire.session import checkpoint_root

SEED_WORDS = 8
#: Text whose words are handled together.
TEXT_BYTES = 4 << 20
WINDOW = 18
#: Words around a chain that the alignment may add on either side.
MARGIN = 96
GAP_COST = 0.25
#: Words are aligned by 16 bits of their hashes: a different word passes as equal once in 65,536 times.
ALIGNED = np.uint16
#: Matches further apart than this belong to different passages.
LARGEST_GAP = 12
#: While the alignment moves on, an equal word counts 1 and a different one this much less.
DIFFERENCE = 4
#: Pairs of words compared at once.
COMPARED = 1 << 20
#: The hash of a run of words adds up each word's times a power of this; the other undoes a power.
STEP = np.uint64(0x9E3779B97F4A7C15)
STEP_BACK = np.uint64(pow(int(STEP), -1, 2**64))


def seed_places(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of a text's seeds."""
    if len(hashes) < SEED_WORDS:
        return hashes[:0], np.zeros(0, np.int64)
    runs = shingles(hashes, SEED_WORDS)
    width = min(WINDOW, len(runs))
    least = np.lib.stride_tricks.sliding_window_view(runs, width).argmin(1)
    at = np.unique(least + np.arange(len(least)))
    return runs[at], at


def seed_runs(seeds: np.ndarray, at: np.ndarray, number: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of all runs of two or more neighbouring seeds of a text.

    ``number`` counts the text's seeds; where it skips one, no run goes on.  From
    every seed, runs grow up to the first that spans ``least_words``.  Where words
    go round in circles, the first of equal runs in a row stands for all.
    """
    first, key, size = np.arange(len(seeds)), seeds, 1
    keys, places = [seeds[:0]], [at[:0]]
    while len(first):
        last = np.minimum(first + size, len(seeds) - 1)
        on = (number[last] - number[first] == size) & (at[last - 1] + SEED_WORDS - at[first] < least_words)
        first, last = first[on], last[on]
        key = mix(key[on] + mix(seeds[last] + (at[last] - at[first]).astype(np.uint64)))
        new = np.append(True, (np.diff(first) != 1) | (key[1:] != key[:-1]))[: len(key)]
        keys.append(key[new])
        places.append(at[first[new]])
        size += 1
    return np.concatenate(keys), np.concatenate(places)


def word_runs(hashes: np.ndarray, at: np.ndarray, number: np.ndarray, line: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and positions of the runs of ``least_words`` words that may be shared but that seeds do not match as a whole.

    ``at`` and ``number`` are those of the text's seeds that others have, ``line`` the
    first document with a seed and its distance there.  Any 25 equal words hold an equal
    seed, so both ends of a shared run do.  Where neighbouring seeds have the same line
    throughout a run, every document with the run is matched with that first document.
    """
    start, seeds = np.arange(max(len(hashes) - least_words + 1, 0)), np.zeros(len(hashes) + 1, np.int64)
    seeds[at + 1] = 1
    before = np.cumsum(seeds)
    held = lambda place: before[np.minimum(place + WINDOW, len(hashes))] > before[place]
    first = np.flatnonzero(np.append(True, (np.diff(number) != 1) | (np.diff(line) != 0)))
    ends = np.append(0, at[np.append(first[1:], len(at)) - 1] + SEED_WORDS)
    matched = ends[np.searchsorted(at[first], start, side="right")]
    start = start[held(start) & held(start + max(least_words - WINDOW - SEED_WORDS + 1, 0)) & (start + least_words > matched)]
    total = np.append(np.uint64(0), np.cumsum(hashes * powers(len(hashes), STEP)))
    return mix((total[start + least_words] - total[start]) * powers(len(hashes), STEP_BACK)[start]), start


def first_uses(hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands for the first time."""
    first = np.zeros(len(hashes), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    return first


def with_ends(uses: DataFrame) -> DataFrame:
    """Uses of the seeds that several documents have, with the first and last of these documents."""
    ends = uses.where("first_use").groupBy("seed").agg(
        F.min("id").alias("first"), F.min_by("at", "id").alias("first_at"), F.max("id").alias("last"), F.max_by("at", "id").alias("last_at"),
        (F.count(F.lit(1)) > 2).alias("many"),
    )
    return uses.drop("first_use").join(written(ends.where("first != last"), "seed-ends"), "seed")


class Fenwick:
    """Greatest value, with its item, over positions up to a given one."""

    def __init__(self, size: int):
        self.best = [(0.0, -1)] * (size + 1)

    def put(self, position: int, value: tuple[float, int]) -> None:
        position += 1
        while position < len(self.best):
            self.best[position] = max(self.best[position], value)
            position += position & -position

    def upto(self, position: int) -> tuple[float, int]:
        position, best = position + 1, (0.0, -1)
        while position:
            best = max(best, self.best[position])
            position -= position & -position
        return best


def diagonals(own: np.ndarray, other: np.ndarray) -> list[tuple[int, int, int]]:
    """Matches merged into (start, other start, length) where they continue each other."""
    order = np.lexsort((own, other - own))
    own, other = own[order], other[order]
    new = np.append(True, (np.diff(other - own) != 0) | (np.diff(own) > WINDOW + SEED_WORDS))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(own)) - 1
    return sorted(zip(own[first].tolist(), other[first].tolist(), (own[last] - own[first] + SEED_WORDS).tolist()))


def chains(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Pieces in chains that go forward in both texts, the best first; each piece is in one chain."""
    ranks = {e: i for i, e in enumerate(sorted({o + n for _, o, n in pieces} | {o for _, o, _ in pieces}))}
    tree, score, before = Fenwick(len(ranks)), [0.0] * len(pieces), [-1] * len(pieces)
    events = sorted([(s, 1, i) for i, (s, _, _) in enumerate(pieces)] + [(s + n, 0, i) for i, (s, _, n) in enumerate(pieces)])
    for _, starts, i in events:
        own, other, length = pieces[i]
        if starts:
            value, previous = tree.upto(ranks[other])
            value -= GAP_COST * (own + other)
            score[i], before[i] = (length + value, previous) if previous >= 0 and value > 0 else (length, -1)
        else:
            tree.put(ranks[other + length], (score[i] + GAP_COST * (own + other + 2 * length), i))
    out, used = [], set()
    for i in sorted(range(len(pieces)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and i not in used:
            used.add(i)
            chain.append(pieces[i])
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def reach(own: np.ndarray, other: np.ndarray, at: np.ndarray, there: np.ndarray, most: np.ndarray, step: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """From each pair of places, how many words to go on, and how many of these are equal.

    That is up to the best total of equal words less differences, within ``most`` words.
    """
    on, equal = np.zeros(len(most), np.int64), np.zeros(len(most), np.int64)
    some = np.flatnonzero(most > 0)
    ends = np.cumsum(most[some])
    i = 0
    while i < len(some):
        done = ends[i - 1] if i else 0
        j = max(i + 1, int(np.searchsorted(ends, done + COMPARED, side="right")))
        part, i = some[i:j], j
        n = most[part]
        begin = np.cumsum(n) - n
        moves = step * (np.arange(n.sum()) - np.repeat(begin, n))
        same = own[np.repeat(at[part], n) + moves] == other[np.repeat(there[part], n) + moves]
        total, equals = (np.append(0, np.cumsum(values)) for values in (np.where(same, 1, 1 - DIFFERENCE), same))
        best = np.maximum.reduceat(total[1:], begin)
        hits = np.flatnonzero(total[1:] == np.repeat(best, n))
        on[part] = np.where(best > total[begin], hits[np.searchsorted(hits, begin)] - begin + 1, 0)
        equal[part] = equals[begin + on[part]] - equals[begin]
    return on, equal


def joined_pieces(pieces: list[tuple[int, int, int, int, int]], least_words: int) -> list[list[int]]:
    """Passages of a chain's aligned pieces, each as (start, end, other start, other end, equal words)."""
    found: list[list[int]] = []
    for piece in pieces:
        last = found[-1] if found else None
        if last and piece[0] - last[1] <= LARGEST_GAP and abs(piece[2] - last[3]) <= LARGEST_GAP:
            overlap = max(0, last[1] - piece[0])
            if piece[1] > last[1]:
                found[-1] = [last[0], piece[1], last[2], max(last[3], piece[3]), last[4] + max(0, piece[4] - overlap)]
        else:
            found.append(list(piece))
    return [p for p in found if min(p[1] - p[0], p[3] - p[2]) >= least_words]


def window_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of all windows in a row, and where each window starts and the last one ends."""
    sizes = pc.binary_length(column).to_numpy() // np.dtype(ALIGNED).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), ALIGNED), np.append(0, np.cumsum(sizes, dtype=np.int64))


def align(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The row of every piece of the batch's chains, and the piece, aligned on the words of both windows."""
    (own, first), (other, there) = (window_words(batch.column(c)) for c in ("words", "other_words"))
    flat = batch.column("pieces").flatten().to_numpy().astype(np.int64).reshape(-1, 3)
    row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch.column("pieces")).to_numpy() // 3)
    begin, other_begin = (batch.column(c).to_numpy().astype(np.int64)[row] for c in ("start", "other_start"))
    at, to, length = flat[:, 0] - begin + first[row], flat[:, 1] - other_begin + there[row], flat[:, 2]
    left, equal_left = reach(own, other, at - 1, to - 1, np.minimum(at - first[row], to - there[row]), -1)
    right, equal_right = reach(own, other, at + length, to + length, np.minimum(first[row + 1] - at, there[row + 1] - to) - length)
    starts = np.cumsum(length) - length
    moves = np.arange(length.sum()) - np.repeat(starts, length)
    equals = np.append(0, np.cumsum(own[np.repeat(at, length) + moves] == other[np.repeat(to, length) + moves]))
    equal = equals[starts + length] - equals[starts] + equal_left + equal_right
    start, end = flat[:, 0] - left, flat[:, 0] + length + right
    across = flat[:, 1] - flat[:, 0]
    return row, np.stack([start, end, start + across, end + across, equal], 1)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50) -> DataFrame:
    """Passages of at least ``least_words`` words that a document shares with another one.

    Each row has both ids, the passage's first word and the word after its last
    in both texts, and the number of equal words.  A passage that many documents
    share is reported against the first and the last of them, by id.

    Words are split at white space, A-Z count as a-z.  NULL and short texts and
    rows without an id have no passages.  Of rows that share an id, the least text counts.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    if not texts.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty():
        texts = texts.groupBy("id").agg(F.min("text").alias("text"))

    def seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, most=TEXT_BYTES):
            words = split_words(batch.column(1))
            each = [seed_places(words.hashes[a:b]) for a, b in zip(words.rows, words.rows[1:])]
            if each:
                row = np.repeat(np.arange(len(each)), [len(at) for _, at in each])
                hashes, at = (np.concatenate([e[i] for e in each]) for i in (0, 1))
                new = np.concatenate([first_uses(h) for h, _ in each])
                number = np.concatenate([np.arange(len(h), dtype=np.int32) for h, _ in each])
                columns = [batch.column(0).take(pa.array(row)), pa.array(hashes.view(np.int64)), pa.array(at.astype(np.int32)), pa.array(new), pa.array(number)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "seed", "at", "first_use", "number"])

    def join_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2, TEXT_BYTES):
            words, each = split_words(batch.column(2)), []
            for places, a, b in zip(batch.column(1), words.rows, words.rows[1:]):
                number, at, seeds, line = (places.values.field(c).to_numpy() for c in ("number", "at", "seed", "line"))
                order = np.lexsort((at, number))
                number, at, seeds, line = number[order], at[order], seeds[order].view(np.uint64), line[order]
                both = seed_runs(seeds, at, number, least_words), word_runs(words.hashes[a:b], at, number, line, least_words)
                each.append([np.concatenate(values) for values in zip(*both)])
            if each:
                row = np.repeat(np.arange(len(each)), [len(keys) for keys, _ in each])
                keys, starts = (np.concatenate([e[i] for e in each]) for i in (0, 1))
                new = np.concatenate([first_uses(k) for k, _ in each])
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(keys.view(np.int64)), pa.array(starts.astype(np.int32)), pa.array(new)], ["id", "seed", "at", "first_use"])

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[] for _ in range(6)]
            for i, places in enumerate(batch.column(2)):
                both = places.values
                for found in chains(diagonals(both.field("at").to_numpy(), both.field("other_at").to_numpy())):
                    (a, o, _), (b, p, n) = found[0], found[-1]
                    for column, value in zip(rows, (i, max(0, a - MARGIN), b + n + MARGIN, max(0, o - MARGIN), p + n + MARGIN, [x for piece in found for x in piece])):
                        column.append(value)
            ids = [batch.column(k).take(pa.array(rows[0], pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([*ids, *(pa.array(c, pa.int32()) for c in rows[1:5]), pa.array(rows[5], pa.list_(pa.int32()))], ["id", "other_id", "start", "end", "other_start", "other_end", "pieces"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, 2, TEXT_BYTES):
            words = split_words(batch.column(2))
            rows, spans, parts, held = [], [], [], 0
            for i, own in enumerate(batch.column(1)):
                hashes = words.hashes[words.rows[i] : words.rows[i + 1]].astype(ALIGNED)
                for a, b in zip(*(own.values.field(c).to_pylist() for c in ("start", "end"))):
                    rows.append(i)
                    spans.append((a, b))
                    parts.append(hashes[a:b].tobytes())
                    held += len(parts[-1])
                    if held > TEXT_BYTES:
                        yield cut_windows(batch, rows, spans, parts)
                        rows, spans, parts, held = [], [], [], 0
            yield cut_windows(batch, rows, spans, parts)

    def cut_windows(batch: pa.RecordBatch, rows: list[int], spans: list[tuple[int, int]], parts: list[bytes]) -> pa.RecordBatch:
        ends = np.array(spans, np.int32).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), pa.array(ends[:, 0]), pa.array(ends[:, 1]), pa.array(parts, pa.binary())], ["id", "start", "end", "words"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out = [], []
            row, pieces = align(batch)
            for i, chained in groupby(zip(row.tolist(), pieces.tolist()), itemgetter(0)):
                for found in joined_pieces([piece for _, piece in chained], least_words):
                    rows.append(i)
                    out.append(found)
            ids = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "other_id")]
            values = np.array(out, np.int64).reshape(-1, 5)
            yield pa.RecordBatch.from_arrays([*ids, *(pa.array(values[:, k]) for k in range(5))], [id_col, "other_id", "start_word", "end_word", "other_start", "other_end", "equal_words"])

    seeds = written(texts.mapInArrow(seed, f"id {kind}, seed long, at int, first_use boolean, number int"), "seeds")
    shared = written(with_ends(seeds), "shared-seeds")
    # A seed of only two documents matches them already, so runs with it would add nothing.
    line = F.xxhash64("first", F.col("first_at") - F.col("at")).alias("line")
    places = shared.where("many").groupBy("id").agg(F.collect_list(F.struct("number", "at", "seed", line)).alias("places"))
    runs = written(places.join(texts, "id").mapInArrow(join_seeds, f"id {kind}, seed long, at int, first_use boolean"), "runs")
    partners = F.expr("inline(array(struct(first as other_id, first_at as other_at), struct(last as other_id, last_at as other_at)))")
    matches = shared.drop("number").unionByName(with_ends(runs)).select("id", "at", partners).where("id != other_id").groupBy("id", "other_id").agg(
        F.collect_list(F.struct("at", "other_at")).alias("places")
    )
    found = written(matches.mapInArrow(chain, f"id {kind}, other_id {kind}, start int, end int, other_start int, other_end int, pieces array<int>"), "chains")
    other = found.select(F.col("other_id").alias("id"), F.col("other_start").alias("start"), F.col("other_end").alias("end"))
    spans = found.select("id", "start", "end").union(other).groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    windows = written(spans.join(texts, "id").mapInArrow(cut, f"id {kind}, start int, end int, words binary"), "windows")
    # Both sides are named anew, so that one shuffle of the windows serves both joins.  Many documents
    # have the same partner, so its words come first: repeated in neighbouring rows, they compress well.
    own, theirs = (windows.toDF(*[f"{side}_{c}" for c in ("id", "start", "end", "words")]) for side in ("own", "their"))
    return found.join(
        theirs, (F.col("other_id") == F.col("their_id")) & (F.col("other_start") == F.col("their_start")) & (F.col("other_end") == F.col("their_end"))
    ).join(
        own, (F.col("id") == F.col("own_id")) & (F.col("start") == F.col("own_start")) & (F.col("end") == F.col("own_end"))
    ).select("id", "other_id", "start", "other_start", "pieces", F.col("own_words").alias("words"), F.col("their_words").alias("other_words")).mapInArrow(
        confirm, f"{id_col} {kind}, other_id {kind}, start_word long, end_word long, other_start long, other_end long, equal_words long"
    )


def find_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that several texts of ``documents`` share."""
    return repeated_passages(spark.read.parquet(f"{source_dir}/documents.parquet"))
