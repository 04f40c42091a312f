"""From raw documents to a training mix, one operator a stage.

Each stage takes the documents that the one before kept and returns the same
columns; the last adds what the mix takes of each document.  A stage's result is
written and read again before the next, so a lost executor costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passoire.llm import decontamination, mixing, near_duplicates, secrets, toxicity
from passoire.llm.tables import written
from passoire.session import new_work_dir


def bound_batches(spark: SparkSession) -> None:
    """Hand texts to Python tasks by the thousand.

    Arrow batches are counted in rows.  The default of 10,000 suits numbers; of
    whole documents it would fill memory outside the heap, twice for every task.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, fitted to ``labels``, scores below one half."""
    bound_batches(spark)
    model = toxicity.learn(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles.

    Rows that share an id but not a text are documents of their own; of equal
    ones one stays.  Rows without an id all stay, as do NULL and blank texts.
    """
    bound_batches(spark)
    numbered = docs.withColumn("_row", F.col("doc_id").cast("long"))
    repeated = docs.where("doc_id is not null").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("doc_id").checkpoint()
    if not repeated.isEmpty():
        once = numbered.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).withColumn("_row", F.xxhash64("doc_id", "text"))
        numbered = numbered.join(repeated, "doc_id", "left_anti").unionByName(once).checkpoint()
    # The size of a written table is known before the join, so the texts are only shuffled if it is large.
    dropped = written(near_duplicates.near_duplicates(numbered, id_col="_row").where("not kept").select("_row"), "dropped")
    return numbered.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without any passage of ``benchmark``."""
    bound_batches(spark)
    return decontamination.without_leaks(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret and n_chars counted anew."""
    bound_batches(spark)
    clean = docs.withColumn("text", secrets.redacted(F.col("text"), secrets.learn_log_ratios(docs)))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The documents with the words that a mix by source weights takes from each."""
    return mixing.mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; the stages' results stay in a work folder."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
