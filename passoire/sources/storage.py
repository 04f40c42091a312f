"""Writing and reading the job's tables as Parquet folders.

Tables are written with their declared schema.  ``remove_tree`` deletes only
folders a job created itself earlier in the same run, such as a staging copy
after a successful load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passoire.schema import CLEAN_SCHEMA


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast the columns of ``schema``, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def read_clean(spark: SparkSession, *paths: str) -> DataFrame:
    """A clean certificate table written by a load, from one or more folders."""
    return spark.read.schema(CLEAN_SCHEMA).parquet(*paths)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(p, True)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it is missing."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    """The content of one small text file."""
    sc = spark.sparkContext
    file = sc._jvm.org.apache.hadoop.fs.Path(path)
    source = file.getFileSystem(sc._jsc.hadoopConfiguration()).open(file)
    try:
        return sc._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small text file that appears as a whole; fails if ``path`` exists."""
    sc = spark.sparkContext
    fs = sc._jvm.org.apache.hadoop.fs
    conf = sc._jsc.hadoopConfiguration()
    draft, final = fs.Path(f"{path}.{uuid.uuid4().hex}"), fs.Path(path)
    out = final.getFileSystem(conf).create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    renames = sc._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    fs.FileContext.getFileContext(final.toUri(), conf).rename(draft, final, renames)


def create_clean_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Register an empty typed clean table ``name`` stored at ``path``."""
    spark.createDataFrame([], CLEAN_SCHEMA).write.mode("errorifexists").parquet(path)
    spark.catalog.createTable(name, path=path, source="parquet", schema=CLEAN_SCHEMA)
    return spark.table(name)


def create_view(spark: SparkSession, name: str, select: str) -> None:
    """Define a lasting view in the catalog, or replace its definition in one step."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select}")


def export_snapshot(df: DataFrame, path: str) -> None:
    """Write the dashboard's copy of a view, replacing the previous export."""
    df.write.mode("overwrite").parquet(path)
