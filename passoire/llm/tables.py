"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from passoire.session import new_work_dir

#: With this setting, Spark removes a query's shuffle files as soon as the query has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(rows: DataFrame, folder: str) -> DataFrame:
    """The rows, written to a new folder and read again.

    Like a checkpoint, this survives lost executors.  The files are compressed, and
    Spark knows their size when it plans joins with them.  What was shuffled for the
    rows is not needed any more and leaves the disk at once.
    """
    spark = rows.sparkSession
    before = spark.conf.get(CLEAN_UP, "false")
    spark.conf.set(CLEAN_UP, "true")
    try:
        rows.write.parquet(folder, compression="zstd")
    finally:
        spark.conf.set(CLEAN_UP, before)
    return spark.read.parquet(folder)


def written(rows: DataFrame, name: str) -> DataFrame:
    """The rows, stored in a folder of their own under the shared work folder."""
    return stored(rows, new_work_dir(rows.sparkSession, name))
