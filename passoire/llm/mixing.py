"""Mixing sources to target weights without sorting the documents.

Every document has a 60-bit hash.  A source takes the documents whose hash lies
below a threshold at which their words add up to its target.  The threshold is
found digit by digit: words are summed per source and hash bucket, the bucket in
which the target falls is found in that histogram, and only this bucket's
documents go on to the next, finer histogram.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from passoire.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
DIGIT_BITS = 12
DIGITS = 5
#: Tasks that a source's documents are spread over when they meet its threshold.
SHARES = 64


def source_targets(sizes: DataFrame, weights: Sequence[int], budget: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source with source and source_size.

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    ``budget`` times all words.  No target exceeds ``most`` times its source's
    size; what is cut off there goes to the others by weight.

    With sources ordered by the ratio of limit to weight, those at their limit
    come first, and the rest share what these leave.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int"))).withColumn(
        "limit", most * F.col("source_size")
    )
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    rate = (budget * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    rated = weighed.withColumn("rate", rate)
    shared = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.col("rate"))).over(everything)
    target = F.least(F.col("limit"), F.coalesce(shared * F.col("weight"), F.col("limit"))).cast("double")
    return rated.select("source", "source_size", target.alias("target"))


def _digit(position: int) -> Column:
    """A document's digit at a position, the highest first."""
    shift = DIGIT_BITS * (DIGITS - 1 - position)
    return F.shiftrightunsigned("hash", shift).bitwiseAND((1 << DIGIT_BITS) - 1)


def thresholds(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """For each source with ``wanted`` words, the hash below which documents add up to them.

    ``sized`` has source_key, hash and size.  The last bucket is taken if that
    ends nearer to the wanted sum.
    """
    cut = wanted.select("source_key", F.col("wanted").alias("left"), F.lit(0).cast("long").alias("threshold"))
    inside = sized.where("size > 0")
    by_digit = Window.partitionBy("source_key").orderBy("digit")
    for position in range(DIGITS):
        sums = inside.groupBy("source_key", _digit(position).alias("digit")).agg(F.sum("size").alias("size"))
        running = sums.withColumn("upto", F.sum("size").over(by_digit)).join(cut.drop("digit"), "source_key")
        reached = running.where("upto > left").groupBy("source_key").agg(
            F.min_by(F.struct("digit", "size", "upto", "left", "threshold"), "digit").alias("at")
        )
        last = position == DIGITS - 1
        past = F.when(F.lit(last) & (F.col("at.upto") - F.col("at.left") < F.col("at.left") - F.col("at.upto") + F.col("at.size")), 1).otherwise(0)
        cut = reached.select(
            "source_key",
            (F.col("at.left") - F.col("at.upto") + F.col("at.size")).alias("left"),
            (F.col("at.threshold") * (1 << DIGIT_BITS) + F.col("at.digit") + past).alias("threshold"),
            F.col("at.digit").alias("digit"),
        ).checkpoint()
        if not last:
            inside = inside.join(cut.select("source_key", "digit"), "source_key").where(_digit(position) == F.col("digit")).drop("digit").checkpoint()
    return cut.select("source_key", "threshold")


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[int] = (3, 1, 2),
    budget: float = 1.5,
    most: int = 2,
) -> DataFrame:
    """The documents with size, source_size, target and taken, the words the mix takes from each.

    A source whose target exceeds its size gives every document once, and those
    below its threshold once more.  Taken words miss a target by half the
    document at the threshold at most.

    NULL and blank texts have size 0.  Documents without a source form a source
    of their own.  Rows equal in id and text are taken alike.  Input columns
    that have the name of an added one are replaced.
    """
    checkpoint_root(docs.sparkSession)
    measured = docs.withColumns({
        "size": F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long"),
        "_hash": F.shiftrightunsigned(F.xxhash64(id_col, text_col), 64 - DIGIT_BITS * DIGITS),
        "_source_key": F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")),
    }).withColumn("_share", F.pmod("_hash", F.lit(SHARES)).cast("int"))
    sized = measured.select(
        F.col(source_col).alias("source"), F.col("_source_key").alias("source_key"), F.col("_hash").alias("hash"), "size"
    ).checkpoint()
    sizes = sized.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes.drop("source_key"), weights, budget, most).withColumns({
        "source_key": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
        "rounds": F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0),
    }).withColumn("wanted", F.col("target") - F.col("rounds") * F.col("source_size")).checkpoint()
    cuts = targets.join(thresholds(sized, targets), "source_key", "left").select(
        F.col("source_key").alias("_source_key"), "source_size", "target", F.col("rounds").alias("_rounds"), F.col("threshold").alias("_threshold"),
        F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"),
    )
    again = F.when(F.col("_hash") < F.col("_threshold"), 1).otherwise(0)
    return (
        measured.drop("source_size", "target", "taken").join(cuts, ["_source_key", "_share"])
        .withColumn("taken", (F.col("size") * (F.col("_rounds") + again)).cast("long"))
        .drop("_source_key", "_share", "_hash", "_rounds", "_threshold")
    )


def mix_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of one and a half times ``documents`` takes from each of them."""
    mixed = mix_sources(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
