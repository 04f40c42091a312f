"""Benchmark passages in documents, found despite small edits.

A test item may differ from its copy by a budget of word edits.  The item is cut
into one piece more than that budget, so at least one piece of any such copy is
unchanged.  Exact piece hits name the places to look at, and the item is matched
there by Myers' bit-parallel edit distance over words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from passoire.llm.words import PUNCTUATION, cuts, mix, split_words

#: Word edits allowed, as a share of the item's words.
ERROR_SHARE = 0.2
#: Items are matched in blocks of about this many characters, each sent to all tasks.
BLOCK_CHARACTERS = 8_000_000
_STEP = np.uint64(0xD1342543DE82EF95)


def best_match(masks: dict[int, int], length: int, words: list[int]) -> tuple[int, int]:
    """(edits, end) of the stretch of ``words`` nearest to a pattern, by Myers' algorithm.

    ``masks`` has a bit for each place of a word in the pattern.
    """
    ones = (1 << length) - 1
    top = 1 << (length - 1)
    up, down, edits = ones, 0, length
    best = (length, 0)
    for end, word in enumerate(words, 1):
        equal = masks.get(word, 0)
        across = ((((equal & up) + up) ^ up) | equal | down) & ones
        plus, minus = (down | ~(across | up)) & ones, up & across
        edits += bool(plus & top) - bool(minus & top)
        best = min(best, (edits, end))
        plus, minus = (plus << 1) & ones, (minus << 1) & ones
        vertical = equal | down
        up, down = (minus | ~(vertical | plus)) & ones, plus & vertical
    return best


class Pieces:
    """The items of one block, with their pieces by hash."""

    def __init__(self, items: list[tuple], error_share: float):
        words = split_words(pc.utf8_lower(pa.array([text for _, text in items], pa.string())), PUNCTUATION)
        self.items, found = [], defaultdict(list)
        for (key, _), a, b in zip(items, words.rows, words.rows[1:]):
            own = words.hashes[a:b]
            if not len(own):
                continue
            budget = int(error_share * len(own))
            masks: dict[int, int] = defaultdict(int)
            for i, word in enumerate(own.tolist()):
                masks[word] |= 1 << i
            cuts = np.linspace(0, len(own), budget + 2).astype(int)
            for start, end in zip(cuts, cuts[1:]):
                found[int(end - start), int(runs(own[start:end], end - start)[0])].append((len(self.items), int(start)))
            self.items.append((key, len(own), budget, dict(masks)))
        self.places = dict(found)
        self.lengths = {n: np.sort(np.array([h for m, h in found if m == n], np.uint64)) for n in {m for m, _ in found}}

    def hits(self, hashes: np.ndarray) -> list[tuple[int, int, int]]:
        """(position, item, start in item) of every exact piece in a sequence of words."""
        out = []
        for n, known in self.lengths.items():
            if len(hashes) >= n:
                each = runs(hashes, n)
                low = np.zeros(1 << 16, bool)
                low[(known & np.uint64(0xFFFF)).astype(np.int64)] = True
                at = np.flatnonzero(low[(each & np.uint64(0xFFFF)).astype(np.int64)])
                at = at[np.isin(each[at], known)]
                out += [(p, *place) for p, h in zip(at.tolist(), each[at].tolist()) for place in self.places[n, h]]
        return out


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for i in range(n):
        out = out * _STEP + hashes[i : len(hashes) - n + 1 + i]
    return mix(out)


def leaks(column: pa.Array, pieces: Pieces) -> list[tuple[int, object, int, int]]:
    """(row, item, edits, end word) of the nearest copy of every item found in every text."""
    return [(a + row, *rest) for a, b in cuts(column) for row, *rest in _leaks(column[a:b], pieces)]


def _leaks(column: pa.Array, pieces: Pieces) -> list[tuple[int, object, int, int]]:
    words = split_words(pc.utf8_lower(column), PUNCTUATION)
    found: dict[tuple[int, int], tuple[int, int]] = {}
    looked: dict[tuple[int, int], int] = {}
    hits = sorted(pieces.hits(words.hashes), key=lambda h: (h[1], h[0] - h[2]))
    rows = np.searchsorted(words.rows, [p for p, _, _ in hits], "right") - 1
    for (position, item, start), row in zip(hits, rows.tolist()):
        key, length, budget, masks = pieces.items[item]
        first = position - start
        if looked.get((row, item)) == first or found.get((row, item), (1,))[0] == 0:
            continue
        looked[row, item] = first
        a, b = max(first - budget, int(words.rows[row])), min(first + length + budget, int(words.rows[row + 1]))
        edits, end = best_match(masks, length, words.hashes[a:b].tolist())
        if edits <= budget:
            found[row, item] = min(found.get((row, item), (length, 0)), (edits, a + end - int(words.rows[row])))
    return [(row, pieces.items[item][0], edits, end) for (row, item), (edits, end) in sorted(found.items())]


def _blocks(items: DataFrame, id_col: str, text_col: str, error_share: float) -> Iterator[Pieces]:
    """The items in blocks whose size doesn't grow with their number."""
    named = items.where(F.length(text_col) > 0).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    count = ceil((named.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARACTERS)
    for i in range(count):
        block = named.where(F.pmod(F.xxhash64("id", "text"), F.lit(count)) == i)
        yield Pieces([(r.id, r.text) for r in block.collect()], error_share)


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text", error_share: float = ERROR_SHARE
) -> DataFrame:
    """One row per document and test item found in it: both ids, the word edits and the word where the copy ends.

    Words are runs of letters and digits in either case.  NULL, empty and
    word-free texts and items match nothing.  Repeated rows give repeated results.
    """
    schema = f"{id_col} {docs.schema[id_col].dataType.simpleString()}, {item_col} {items.schema[item_col].dataType.simpleString()}, edits int, end_word long"
    kind = pa.from_numpy_dtype(np.int64)

    def search(pieces):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = leaks(batch.column(1), pieces.value)
                row, item, edits, end = zip(*found) if found else ((), (), (), ())
                ids = batch.column(0).take(pa.array(row, kind))
                yield pa.RecordBatch.from_arrays([ids, pa.array(item, item_kind), pa.array(edits, pa.int32()), pa.array(end, kind)], [id_col, item_col, "edits", "end_word"])

        return run

    item_kind = to_arrow_type(items.schema[item_col].dataType)
    out = docs.sparkSession.createDataFrame([], schema)
    for pieces in _blocks(items, item_col, text_col, error_share):
        sent = docs.sparkSession.sparkContext.broadcast(pieces)
        out = out.union(docs.select(id_col, text_col).mapInArrow(search(sent), schema))
    return out


def without_leaks(docs: DataFrame, items: DataFrame, item_col: str = "item_id", text_col: str = "text", error_share: float = ERROR_SHARE) -> DataFrame:
    """The documents that hold no test item, with all their columns."""

    def clean(pieces):
        @F.arrow_udf("boolean")
        def run(column: pa.Array) -> pa.Array:
            out = np.ones(len(column), bool)
            out[[row for row, *_ in leaks(column, pieces.value)]] = False
            return pa.array(out)

        return run

    for pieces in _blocks(items, item_col, text_col, error_share):
        docs = docs.where(clean(docs.sparkSession.sparkContext.broadcast(pieces))(F.col(text_col)))
    return docs


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items of ``benchmark`` that whole ``documents`` texts repeat."""
    return benchmark_leaks(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
