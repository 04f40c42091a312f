"""Document fingerprints: bottom-k sketches of word shingles, in Spark functions alone.

A sketch holds the ``SIZE`` smallest 64-bit hashes of a text's distinct shingles, in
order.  The sketch of two parts together follows from the parts' sketches, so
sketches of any number of texts merge into one.  Two sketches estimate how alike
their shingle sets are, how much of one lies in the other, and how large each is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passoire.session import checkpoint_root

SHINGLE_WORDS = 5
#: Hashes kept of each text; an estimated share is off by 0.05 at most in two of three cases.
SIZE = 128
SPACES = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, size: int = SIZE) -> Column:
    """The sketch of a text as an array of hashes in ascending order.

    Upper and lower case are alike.  A text with fewer words than a shingle is
    one shingle; a NULL or blank text has an empty sketch.
    """
    words = F.transform(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SPACES), ""), lambda w: F.xxhash64(w))

    def smallest(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (shingle_words - 1), F.lit(1)))
        shingles = F.transform(starts, lambda _, i: F.xxhash64(F.slice(hashes, i + 1, shingle_words)))
        return F.slice(F.sort_array(F.array_distinct(shingles)), 1, size)

    return _let(words, smallest)


def merged(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of everything that two sketches stand for."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the shingles of either text that both have; 1 for two empty sketches."""
    both = _let(merged(a, b, size), lambda u: F.size(F.array_intersect(F.array_intersect(u, a), b)) / F.size(u))
    return F.when(a == b, 1.0).otherwise(both)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has.

    Only hashes up to the second sketch's largest can be looked up in it.  NULL if
    the first text has none of these, as when it is empty or far shorter.
    """
    known = F.filter(a, lambda h: (F.size(b) < size) | (h <= F.element_at(b, -1)))
    return _let(known, lambda own: F.try_divide(F.size(F.array_intersect(own, b)), F.size(own)))


def distinct_shingles(a: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact while the sketch is not full."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a)).otherwise(F.round((size - 1) / share)).cast("long")


def as_text(a: Column) -> Column:
    """A sketch as base64 of its hashes, eight bytes each; empty for an empty sketch."""
    hashes = F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    return F.replace(F.base64(F.unhex(hashes)), F.lit("\r\n"), F.lit(""))


def merged_by(rows: DataFrame, keys: Sequence[str], sketch_col: str = "sketch", size: int = SIZE) -> DataFrame:
    """One merged sketch per group of ``keys``, such as a source; NULL keys form a group.

    Every task sends at most ``size`` hashes of a group, so a group may hold any
    number of rows.  Groups without any shingle have an empty sketch.
    """
    hashes = rows.select(*keys, F.explode_outer(sketch_col).alias("_hash"))
    # Equal hashes share a rank, so the limit counts distinct ones.
    place = F.dense_rank().over(Window.partitionBy(*keys).orderBy(F.col("_hash").asc_nulls_last()))
    smallest = hashes.withColumn("_place", place).where(F.col("_place") <= size)
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_set("_hash")).alias(sketch_col))


def following(docs: DataFrame) -> DataFrame:
    """Each distinct ``key`` with the next one in order, ``next_key``; the first follows the last.

    The keys are sorted in parts.  Only the first key of every part is compared
    in one place.
    """
    checkpoint_root(docs.sparkSession)
    parts = docs.groupBy("key").agg(F.max("n_chars").alias("n_chars"), F.count(F.lit(1)).alias("copies")).repartitionByRange("key").withColumn(
        "part", F.spark_partition_id()
    ).checkpoint()
    firsts = parts.groupBy("part").agg(F.min("key").alias("first"))
    in_order = Window.orderBy("part")
    after = F.coalesce(F.lead("first").over(in_order), F.first("first").over(in_order))
    within = Window.partitionBy("part").orderBy("key")
    return (
        parts.withColumn("within", F.lead("key").over(within))
        .join(firsts.select("part", after.alias("after")), "part")
        .select("key", "n_chars", "copies", F.coalesce("within", "after").alias("next_key"))
    )


def with_next_half(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, text and sketch of every document, ``edited`` and the next document's sketch, ``next_sketch``.

    ``edited`` is the text with its last half replaced by as many characters from
    the start of the next document's, or by all of it if that is shorter.
    Documents are in order of their ids, without an id first, and the first
    follows the last.  Rows that share an id are in order of their texts' hashes;
    rows that share id and text count once.  NULL texts are empty.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.struct(F.col(id_col).alias("id"), F.xxhash64(text).alias("hash")).alias("key"), text.alias("text"))
    order = following(texts.select("key", F.length("text").alias("n_chars"))).checkpoint()
    sketched = texts.withColumn("sketch", sketch(F.col("text")))
    before = order.select(F.col("next_key").alias("key"), F.col("key").alias("for"), F.floor(F.col("n_chars") / 2).cast("int").alias("half"))
    given = sketched.join(before, "key").select(F.col("for").alias("key"), F.expr("substring(text, 1, half)").alias("given"), F.col("sketch").alias("next_sketch"))
    if not order.where("copies > 1").isEmpty():
        given = given.dropDuplicates(["key"])
    kept = F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))")
    return sketched.join(given, "key").select(
        F.col("key.id").alias(id_col), "text", "sketch", F.concat(kept, "given").alias("edited"), "next_sketch"
    )


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of ``documents`` as they are and with their last halves replaced by the next document's start."""
    docs = with_next_half(spark.read.parquet(f"{source_dir}/documents.parquet"))
    edited = docs.withColumn("edited_sketch", sketch(F.col("edited")))
    return edited.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        distinct_shingles(F.col("sketch")).alias("n_shingles"),
    )
