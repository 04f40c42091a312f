"""Text scores from a probabilistic suffix tree over words.

Every word used often enough is a symbol of its own, all others share one, and
each text ends with an end symbol.  The tree predicts the next symbol from the
longest retained context of up to three symbols.  A context is retained when it
is used often enough and what follows it differs from what follows its suffix by
more than chance would explain; its distribution is smoothed with that suffix's.
A word without a symbol takes its part of the shared symbol by its count; words
not seen in training share what singly seen words suggest for them.

"Often enough" is a fixed count, so the tree grows with the corpus, and no
process ever holds all of it.  Each batch of texts sends its distinct contexts
and followers, as packed arrays, to shards by context.  A shard learns its
contexts and answers every batch with the chances it asked for: first for
contexts of one symbol, then for those of two and three.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from passoire.llm.samples import fold
from passoire.llm.tables import stored
from passoire.llm.words import mix, portions, split_words
from passoire.session import new_work_dir
from passoire.sources.storage import remove_tree

#: Symbols of all words without their own, of a text's end, and of places before a text's start.
OTHER, END, NONE = 0, 1, 2
#: Training uses from which a word has its own symbol and a context may be retained.
LEAST_USES = 10
#: Contexts are dealt to two to the power of this many shards.
SHARD_BITS = 10
#: Text whose words are gathered together.
BATCH_BYTES = 8 << 20
SMOOTHING = 5.0


def joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash for each pair of symbols or contexts."""
    return mix(mix(a) + b)


def kinds(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A place of each different key, in the order of the keys, and for every place the number of its key among them."""
    order = np.argsort(keys)
    new = np.append(True, keys[order[1:]] != keys[order[:-1]])[: len(keys)]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return order[new], which


def learned(context: np.ndarray, symbol: np.ndarray, uses: np.ndarray, shorter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often training has each symbol after its context, and the context, which is 0 where it is not retained.

    The same pair may come several times, each with a part of its uses.
    ``shorter`` has the chances after the context's suffix.
    """
    first, which = kinds(joined(context, symbol))
    count, parent = np.bincount(which, uses, len(first)), shorter[first].astype(float)
    _, of = kinds(context[first])
    total = np.bincount(of, count)[of]
    gain = np.where(count > 0, count * np.log(np.maximum(count, 1) / np.maximum(total, 1) / parent) - 1, 0)
    kept = (total >= LEAST_USES) & (np.bincount(of, gain)[of] > 0)
    return count[which], np.where(kept, total, 0)[which]


def smoothed(count: np.ndarray, total: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """The chance of each symbol after its context; the one after the context's suffix stays where it is not retained."""
    return np.where(total > 0, (count + SMOOTHING * shorter.astype(float)) / (total + SMOOTHING), shorter)


@dataclass
class Cells:
    """The distinct (context, older symbol, symbol) of a batch, by shard, and ``which`` of them each place has."""

    places: dict[str, np.ndarray]
    first: np.ndarray
    which: np.ndarray
    shard: np.ndarray

    @classmethod
    def of(cls, context: np.ndarray, older: np.ndarray, symbol: np.ndarray, training: np.ndarray, shorter: np.ndarray) -> Cells:
        first, which = kinds(joined(joined(context, older), symbol))
        shard = mix(context[first] + np.uint64(1)) >> np.uint64(64 - SHARD_BITS)
        # Neighbours within a shard are alike, which compresses well: they have equal or close contexts and, after one symbol, close followers.
        near = context[first]
        if near.max(initial=0) < 1 << 32:
            near = near << np.uint64(32) | symbol[first]
        order = np.argsort(shard << np.uint64(64 - SHARD_BITS) | near << np.uint64(5) >> np.uint64(SHARD_BITS))
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        places = {"context": context, "older": older, "symbol": symbol, "uses": training, "shorter": shorter}
        return cls(places, first[order], place[which], shard[order].astype(np.int64))

    def rows(self, batch: int) -> pa.RecordBatch:
        """One row per shard with its part of every column."""
        shards, starts = np.unique(self.shard, return_index=True)
        columns = {c: values[self.first] for c, values in self.places.items()}
        columns["uses"] = np.bincount(self.which, self.places["uses"], len(self.first)).astype(np.uint32)
        parts = [packed(values, np.append(starts, len(self.shard))) for values in columns.values()]
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(shards), batch)), pa.array(shards), *parts], ["batch", "shard", *columns])


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The values between each two cuts, compressed.

    First bytes come first, then second ones and so on: most numbers are small, so
    their high bytes take hardly any space.
    """
    digits, squeeze = values.view(np.uint8).reshape(len(values), values.itemsize), zstandard.ZstdCompressor(level=1).compress
    return pa.array([squeeze(digits[a:b].T.tobytes()) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())


def whole(values: np.ndarray) -> pa.Array:
    """All values in one row."""
    return packed(values, np.array([0, len(values)]))


def parts(column: pa.ChunkedArray | list, kind: type) -> list[np.ndarray]:
    """The values of every row of a packed column."""
    expand, size = zstandard.ZstdDecompressor().decompress, np.dtype(kind).itemsize
    digits = (np.frombuffer(expand(p), np.uint8) for p in (column if isinstance(column, list) else column.to_pylist()))
    return [np.ascontiguousarray(d.reshape(size, len(d) // size).T).view(kind).ravel() for d in digits]


def unpacked(column: pa.ChunkedArray | list, kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts(column, kind)])


#: What shards answer for each cell of contexts of one symbol, and of longer ones.  Counts take less space than chances.
SHORT, LONG = {"count": np.uint32, "total": np.uint64}, {"chance": np.float32}


def answers(asked: DataFrame, longer: bool) -> DataFrame:
    """For every batch and shard what training has for its cells; ``longer`` contexts add the older symbol."""
    columns = LONG if longer else SHORT

    def run(group: pa.Table) -> pa.Table:
        context, older, symbol = (unpacked(group[c], kind) for c, kind in (("context", np.uint64), ("older", np.uint32), ("symbol", np.uint32)))
        used, shorter = parts(group["uses"], np.uint32), unpacked(group["shorter"], np.float32)
        uses = np.concatenate(used)
        found = learned(context, symbol, uses, shorter)
        if longer:
            chance = smoothed(*found, shorter)
            found = [smoothed(*learned(joined(context, older), symbol, np.where(older == NONE, 0, uses), chance), chance)]
        cuts = np.cumsum([0, *map(len, used)])
        return pa.table({"batch": group["batch"], "shard": group["shard"]} | {c: packed(values.astype(columns[c]), cuts) for c, values in zip(columns, found)})

    return asked.groupBy("shard").applyInArrow(run, "batch long, shard long, " + ", ".join(f"{c} binary" for c in columns))


def by_batch(found: DataFrame, name: str) -> DataFrame:
    return found.groupBy("batch").agg(F.collect_list(F.struct(*[c for c in found.columns if c != "batch"])).alias(name))


def answered(found: list[dict] | None, columns: dict[str, type]) -> list[np.ndarray]:
    """A batch's answers in the order of its cells."""
    parts = sorted(found or [], key=lambda a: a["shard"])
    return [unpacked([a[c] for a in parts], kind) for c, kind in columns.items()]


class Places:
    """All places of a batch's texts: the symbol, those before it, and whether training has it."""

    def __init__(self, row: dict, size: float):
        sequence = unpacked([row["sequence"]], np.uint32)
        self.symbol = unpacked([row["symbols"]], np.uint32)[sequence]
        self.alone = ((unpacked([row["counts"]], np.int64) + 0.5) / size).astype(np.float32)[sequence]
        self.lengths = np.array([t["n_tokens"] for t in row["texts"]])
        self.training = np.repeat([t["training"] for t in row["texts"]], self.lengths)
        before = np.concatenate([np.full(3, END, np.uint32), self.symbol])
        self.one, self.two, self.three = before[2:-1], before[1:-2], before[:-3]

    def short(self) -> Cells:
        return Cells.of(self.one.astype(np.uint64), np.full(len(self.one), NONE, np.uint32), self.symbol, self.training, self.alone)

    def long(self, row: dict) -> tuple[np.ndarray, np.ndarray, Cells]:
        """Chances after one symbol, the places whose two symbols before are used often enough, and their cells."""
        which = self.short().which
        count, total = (values[which] for values in answered(row["short"], SHORT))
        chance = smoothed(count, total, self.alone).astype(np.float32)
        often = np.append(False, count[:-1] >= LEAST_USES) & (self.one != END)
        older = np.where(self.two == END, np.uint32(NONE), self.three)
        cells = Cells.of((self.two.astype(np.uint64) << np.uint64(32) | self.one)[often], older[often], self.symbol[often], self.training[often], chance[often])
        return chance, often, cells


def text_words(docs: DataFrame) -> DataFrame:
    """One row per batch of documents with the distinct words, their training uses, all words in order, and the texts.

    ``docs`` has id, text and training.  Words are 64-bit hashes.  ``sequence`` has
    the number of each word of each text among the distinct ones; frequent words
    have small numbers, which compress well.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(portions(batches, most=BATCH_BYTES)):
            words = split_words(batch.column(1))
            lengths, learned = np.diff(words.rows), batch.column(2).to_numpy(zero_copy_only=False)
            distinct, which, uses = np.unique(words.hashes, return_inverse=True, return_counts=True)
            order = np.argsort(-uses, kind="stable")
            place = np.empty(len(order), np.uint32)
            place[order] = np.arange(len(order))
            training = np.bincount(which, np.repeat(learned, lengths), len(distinct)).astype(np.uint32)[order]
            about = pa.StructArray.from_arrays([batch.column(0), pa.array(lengths), batch.column(2)], ["id", "length", "training"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([task + number]), *map(whole, (distinct[order], training, place[which])), pa.ListArray.from_arrays([0, len(about)], about)],
                ["batch", "words", "uses", "sequence", "texts"],
            )

    texts = f"array<struct<id:{docs.schema['id'].dataType.simpleString()},length:long,training:boolean>>"
    return docs.select("id", "text", "training").mapInArrow(run, f"batch long, words binary, uses binary, sequence binary, texts {texts}")


#: What a shard of words adds to the totals: uses, words, words used once, uses and number of words below ``LEAST_USES``.
TOTALS = ("seen", "distinct", "once", "rare_uses", "rare_words")


def word_counts(texts: DataFrame) -> DataFrame:
    """For every batch and shard the training uses and symbols of its words, in order of their hashes; one row per shard has its totals.

    Symbols are numbers of 32 bits, smaller for more frequent words.  They have room for
    four million symbols in each shard.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            words, uses = unpacked([row["words"]], np.uint64), unpacked([row["uses"]], np.uint32)
            order = np.argsort(words)
            shards, starts = np.unique(words[order] >> np.uint64(64 - SHARD_BITS), return_index=True)
            cuts = np.append(starts, len(words))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(shards), row["batch"])), pa.array(shards.astype(np.int64)), packed(words[order], cuts), packed(uses[order], cuts)], ["batch", "shard", "words", "uses"]
            )

    def count(group: pa.Table) -> pa.Table:
        _, first, which = np.unique(unpacked(group["words"], np.uint64), return_index=True, return_inverse=True)
        used = parts(group["uses"], np.uint32)
        total = np.bincount(which, np.concatenate(used), len(first)).astype(np.int64)
        rank = np.empty(len(total), np.int64)
        rank[np.argsort(-total, kind="stable")] = np.arange(len(total))
        symbol = np.where(total >= LEAST_USES, (rank << SHARD_BITS) + group["shard"][0].as_py() + NONE + 1, OTHER).astype(np.uint32)
        rare = total[total < LEAST_USES]
        sums = total.sum(), (total > 0).sum(), (total == 1).sum(), rare.sum(), (rare > 0).sum()
        cuts = np.cumsum([0, *map(len, used)])
        columns = {c: pa.array([int(v), *[0] * (group.num_rows - 1)], pa.int64()) for c, v in zip(TOTALS, sums)}
        return pa.table({"batch": group["batch"], "shard": group["shard"], "counts": packed(total[which], cuts), "symbols": packed(symbol[which], cuts), **columns})

    asked = texts.select("batch", "words", "uses").mapInArrow(ask, "batch long, shard long, words binary, uses binary")
    return asked.groupBy("shard").applyInArrow(count, "batch long, shard long, counts binary, symbols binary, " + ", ".join(f"{c} long" for c in TOTALS))


def score_texts(docs: DataFrame, training: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its id and the columns n_tokens, n_known, train_tokens, base_score and score.

    The boolean column ``training`` marks the documents to learn from.  Tokens
    are the words, A-Z in lower case, and one end per text.  ``base_score`` is
    the log10 probability by smoothed token counts, ``score`` the one by the
    tree.  Both take all words unseen in training as one.  NULL and blank texts
    consist of their end.  Rows may repeat ids.
    """
    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    folder = new_work_dir(docs.sparkSession, "text-scores")
    batches = stored(text_words(given), f"{folder}/words/texts")
    counts = stored(word_counts(batches), f"{folder}/words/counts")
    texts = batches.agg(F.sum(F.size(F.filter("texts", lambda t: t["training"])))).first()[0] or 0
    seen, distinct, once, rare_uses, rare_words = (n or 0 for n in counts.agg(*[F.sum(c) for c in TOTALS]).first())
    tokens, new = seen + texts, max(once, 1)
    shared = rare_uses
    others, size = shared + new, tokens + 0.5 * (distinct - rare_words + 2)
    least = np.log10(tokens + 0.5 * (distinct + bool(texts) + 1))
    id_type = docs.schema[id_col].dataType

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            yield coded_texts(one)

    def coded_texts(one: pa.RecordBatch) -> pa.RecordBatch:
        row = one.select(["words", "sequence", "counts"]).to_pylist()[0]
        about = one.column("texts").flatten()
        length = about.field("length").to_numpy()
        words, sequence = unpacked([row["words"]], np.uint64), unpacked([row["sequence"]], np.uint32)
        count, code, order = np.empty(len(words), np.int64), np.empty(len(words), np.uint32), np.argsort(words)
        found = sorted(row["counts"] or [], key=lambda c: c["shard"])
        count[order], code[order] = unpacked([c["counts"] for c in found], np.int64), unpacked([c["symbols"] for c in found], np.uint32)
        # A word without a symbol has its part of the shared one; new words together have the part of one more.
        part = np.where(code == OTHER, np.log10(np.where(count > 0, count, new) / others), 0.0)
        row = np.repeat(np.arange(len(about)), length)
        add = lambda values: np.bincount(row, values[sequence], len(about)) if len(row) else np.zeros(len(about))
        numbers = np.insert(sequence + np.uint32(1), np.cumsum(length), 0).astype(np.uint32)
        counts = np.append(texts, np.where(code == OTHER, shared, count))
        about = pa.StructArray.from_arrays(
            [about.field("id"), about.field("training"), pa.array(length + 1), pa.array((add(count > 0) + bool(texts)).astype(np.int64)),
             pa.array(add(np.log10(count + 0.5)) + np.log10(texts + 0.5) - (length + 1) * least), pa.array(add(part))],
            ["id", "training", "n_tokens", "n_known", "base_score", "words_score"],
        )
        arrays = np.append(np.uint32(END), code), counts, numbers
        return pa.RecordBatch.from_arrays(
            [one.column("batch"), *map(whole, arrays), pa.ListArray.from_arrays([0, len(about)], about)],
            ["batch", "symbols", "counts", "sequence", "texts"],
        )

    def ask_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            yield Places(row, size).short().rows(row["batch"])

    def ask_long(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            yield Places(row, size).long(row)[2].rows(row["batch"])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for one in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            row = one.to_pylist()[0]
            places = Places(row, size)
            chance, often, cells = places.long(row)
            chance = chance.astype(float)
            chance[often] = answered(row["long"], LONG)[0][cells.which]
            about = one.column("texts").flatten()
            tree = np.add.reduceat(np.log10(chance), np.cumsum(places.lengths) - places.lengths)
            columns = [about.field(c) for c in ("id", "n_tokens", "n_known", "base_score")]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(about.field("words_score").to_numpy() + tree)], [id_col, "n_tokens", "n_known", "base_score", "score"])

    kind = id_type.simpleString()
    about_type = f"array<struct<id:{kind},training:boolean,n_tokens:long,n_known:long,base_score:double,words_score:double>>"
    by_words = counts.groupBy("batch").agg(F.collect_list(F.struct("shard", "counts", "symbols")).alias("counts"))
    coded = stored(
        batches.drop("uses").join(by_words, "batch", "left").mapInArrow(encode, f"batch long, symbols binary, counts binary, sequence binary, texts {about_type}"), f"{folder}/texts"
    )
    remove_tree(docs.sparkSession, f"{folder}/words")
    cells = "batch long, shard long, context binary, older binary, symbol binary, uses binary, shorter binary"
    short = stored(answers(coded.mapInArrow(ask_short, cells), longer=False), f"{folder}/short")
    known = coded.join(by_batch(short, "short"), "batch")
    found = by_batch(stored(answers(known.mapInArrow(ask_long, cells), longer=True), f"{folder}/long"), "long")
    return known.join(found, "batch", "left").mapInArrow(
        finish, f"{id_col} {kind}, n_tokens long, n_known long, base_score double, score double"
    ).select(id_col, "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of every text of ``documents``, learned from the four fifths that are not held out."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").withColumn("training", fold("doc_id", 5) != 1)
    scored = score_texts(docs, "training")
    return scored.select("doc_id", (fold("doc_id", 5) == 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
