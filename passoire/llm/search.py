"""Exact top-k search by BM25 over document shards, pruned by bounds for blocks.

Document frequencies and lengths are gathered over all documents first.  Then
every task indexes its own documents in blocks.  A sum of single precision, with
room for its error, bounds the best score of a query in every block, and only
blocks whose bound exceeds the k-th best score so far are scored exactly.  With
global statistics the shards' results merge exactly.

Many queries are answered at once.  The longest posting lists form a table, so
that a matrix product adds up their scores for all queries; the other lists are
read query by query.

Before all documents are searched, growing samples of them are.  The k-th best
score in a sample is one that the final results must reach, so shards return no
document below it, and the rows they return grow with the queries, not the shards.

Queries are sent to the tasks in parts of bounded size, so any number of them
can run against all documents.  The words of all documents are read again for
every part, so parts are large.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from passoire.llm.words import PUNCTUATION, cuts, split_words

K1, B = 1.2, 0.75
BLOCK_DOCUMENTS = 64
#: Documents that are indexed together, and characters of queries that are sent together.
SHARD_DOCUMENTS = 8192
QUERY_CHARACTERS = 128_000_000
#: The k-th best score in one of so many documents is the floor for a search in all of them.
SAMPLE_STEP = 8
#: Posting lists of a shard that are kept as a table, and queries that are answered at once.
COMMON_TERMS = 512
QUERY_GROUP = 512
#: A term's score is a whole number of such parts, so sums are exact in any order and equal texts tie.
STEPS = 2.0**32
#: More than the relative error of a sum of single precision over the common terms.
ROUNDING = 1e-3


@dataclass
class Queries:
    """Queries as numbers of their distinct terms; ``terms`` are the sorted hashes of all terms.

    No document below a query's ``floor`` score can be among its best ones.
    """

    ids: list
    terms: np.ndarray
    each: list[np.ndarray]
    idf: np.ndarray | None = None
    mean_length: float = 1.0
    documents: int = 0
    floor: np.ndarray | None = None

    @classmethod
    def of(cls, rows: list[tuple]) -> Queries:
        texts, found, ends = pa.array([text for _, text in rows], pa.string()), [np.zeros(0, np.uint64)], [0]
        for start, stop in cuts(texts):
            words = split_words(texts[start:stop], PUNCTUATION)
            for a, b in zip(words.rows, words.rows[1:]):
                found.append(np.unique(words.hashes[a:b]))
                ends.append(ends[-1] + len(found[-1]))
        terms, number = np.unique(np.concatenate(found), return_inverse=True)
        number = number.astype(np.int32)
        return cls([key for key, _ in rows], terms, [number[a:b] for a, b in zip(ends, ends[1:])])

    def uses(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Documents, query terms and counts of all uses in a text column, by document; and each text's length."""
        size, pairs, counts, lengths = max(len(self.terms), 1), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for start, stop in cuts(column):
            words = split_words(column[start:stop], PUNCTUATION)
            distinct = pa.array(words.hashes).dictionary_encode()
            hashes, which = distinct.dictionary.to_numpy(), distinct.indices.to_numpy()
            at = np.minimum(np.searchsorted(self.terms, hashes), size - 1)
            at = np.where(self.terms[at] == hashes, at, -1)[which] if len(self.terms) else np.full(len(which), -1)
            length = np.diff(words.rows)
            pair, count = np.unique((np.repeat(np.arange(start, stop), length) * size + at)[at >= 0], return_counts=True)
            for values, new in zip((pairs, counts, lengths), (pair, count, length)):
                values.append(new)
        pair = np.concatenate(pairs)
        return pair // size, pair % size, np.concatenate(counts), np.concatenate(lengths)


def statistics(docs: DataFrame, queries: Queries) -> Queries:
    """The queries with inverse document frequencies and the mean length over all documents."""
    size = len(queries.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            _, term, _, length = queries.uses(batch.column(0))
            total += np.append(np.bincount(term, minlength=size), [len(length), length.sum()])
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "count"])

    rows = docs.select("text").mapInArrow(run, "term long, count long").groupBy("term").agg(F.sum("count").alias("count")).toArrow()
    total = np.zeros(size + 2)
    total[rows["term"].to_numpy()] = rows["count"].to_numpy()
    found, documents, words = total[:size], total[-2], total[-1]
    idf = np.log(1 + (documents - found + 0.5) / (found + 0.5))
    return replace(queries, idf=idf, mean_length=max(words, 1) / max(documents, 1), documents=int(documents))


def search_shard(column: pa.Array, ids: np.ndarray, queries: Queries, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Query numbers, places and scores of each query's k best documents of a shard; ties go to smaller ids."""
    doc, term, count, length = queries.uses(column)
    if not len(doc):
        return
    score = np.rint(STEPS * queries.idf[term] * count * (K1 + 1) / (count + K1 * (1 - B + B * length[doc] / queries.mean_length)))
    by_id, by_term = np.argsort(ids, kind="stable"), np.argsort(term, kind="stable")
    term, doc, score = term[by_term], np.argsort(by_id)[doc[by_term]], score[by_term]
    present, first, size = np.unique(term, return_index=True, return_counts=True)
    blocks = ceil(len(length) / BLOCK_DOCUMENTS)

    row = np.full(len(present), -1)
    common = np.argsort(-size, kind="stable")[:COMMON_TERMS]
    row[common] = np.arange(len(common))
    own = np.repeat(row, size)
    table = np.zeros((len(common), blocks * BLOCK_DOCUMENTS))
    table[own[own >= 0], doc[own >= 0]] = score[own >= 0]
    rough = table.astype(np.float32)
    place = np.full(len(queries.terms), -1)
    place[present] = np.arange(len(present))

    for start in range(0, len(queries.each), QUERY_GROUP):
        group = queries.each[start : start + QUERY_GROUP]
        asked, rest = np.zeros((len(group), len(common))), np.zeros((len(group), table.shape[1]))
        for i, terms in enumerate(group):
            at = place[terms]
            at = at[at >= 0]
            asked[i, row[at][row[at] >= 0]] = 1
            rare = at[row[at] < 0]
            ends = np.cumsum(size[rare])
            if len(rare):
                uses = np.repeat(first[rare] + size[rare] - ends, size[rare]) + np.arange(ends[-1])
                rest[i] = np.bincount(doc[uses], score[uses], minlength=table.shape[1])
        bound = asked.astype(np.float32) @ rough
        bound += rest
        bound = bound.reshape(len(group), blocks, BLOCK_DOCUMENTS).max(2) * (1 + ROUNDING)
        floor = np.zeros(len(group)) if queries.floor is None else np.maximum(queries.floor[start : start + QUERY_GROUP] * STEPS - 1, 0)
        best, places = np.repeat(floor[:, None], k, axis=1), np.full((len(group), k), -1)
        for block in range(blocks):
            part = slice(block * BLOCK_DOCUMENTS, (block + 1) * BLOCK_DOCUMENTS)
            left = np.flatnonzero(bound[:, block] > best[:, -1])
            if not len(left):
                continue
            total = asked[left] @ table[:, part] + rest[left, part]
            better = total.max(1, initial=0) > best[left, -1]
            left, total = left[better], total[better]
            both = np.hstack([best[left], total])
            at = np.hstack([places[left], np.broadcast_to(np.arange(part.start, part.stop), total.shape)])
            keep = np.argsort(-both, axis=1, kind="stable")[:, :k]
            best[left], places[left] = np.take_along_axis(both, keep, 1), np.take_along_axis(at, keep, 1)
        found = places >= 0
        yield start + np.nonzero(found)[0], by_id[places[found]], best[found] / STEPS


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The k best documents for each query, with rank and score: query_id, id, rank, score.

    A query is the set of a text's words: runs of letters and digits, A-Z as
    a-z.  Equal scores rank by id.  Queries and documents without an id, with
    NULL text or without words take no part, and a query has fewer than k rows
    if fewer documents share a word with it.  Ids are whole numbers.
    """
    texts = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = queries.where(F.col(id_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    parts = ceil((asked.agg(F.sum(F.length("text"))).first()[0] or 0) / QUERY_CHARACTERS)
    kind = docs.schema[id_col].dataType
    schema = f"query_id {kind.simpleString()}, {id_col} {kind.simpleString()}, score double"
    found = docs.sparkSession.createDataFrame([], schema)

    def run_with(sent):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, SHARD_DOCUMENTS):
                    shard = batch.slice(start, SHARD_DOCUMENTS)
                    ids, own = shard.column(0).to_numpy(), sent.value
                    for query, place, score in search_shard(shard.column(1), ids, own, k):
                        columns = np.array(own.ids)[query], ids[place], score
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (arrow, arrow, pa.float64()))], ["query_id", id_col, "score"])

        return run

    def ranked(rows: DataFrame) -> DataFrame:
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
        return rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    arrow, broadcast = to_arrow_type(kind), docs.sparkSession.sparkContext.broadcast
    for part in range(parts):
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).collect()
        own = statistics(texts, Queries.of([(r.id, r.text) for r in rows]))
        for level in range(ceil(log(max(own.documents / SHARD_DOCUMENTS, 1), SAMPLE_STEP)), 0, -1):
            share = SAMPLE_STEP**level
            sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).repartition(ceil(own.documents / share / SHARD_DOCUMENTS))
            last = ranked(sample.mapInArrow(run_with(broadcast(own)), schema)).where(F.col("rank") == k)
            floor = {r.query_id: r.score for r in last.collect()}
            own = replace(own, floor=np.array([floor.get(i, 0.0) for i in own.ids]))
        found = found.union(texts.mapInArrow(run_with(broadcast(own)), schema))
    return ranked(found).select("query_id", id_col, "rank", "score")


def search_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches among all ``documents`` for every hundredth of them, its whole text as the query."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return search(docs, docs.where(F.col("doc_id") % 100 == 0))
