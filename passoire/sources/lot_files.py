"""Delimited extract files, one per import lot, read with every field as text.

A landing folder holds one sub-folder per lot, ``lot_id=<id>/``, with the
lot's file inside.  The lot manifest gives each lot's field separator and
text encoding.  Files are read by Spark's CSV reader, once per (separator,
encoding) pair of the manifest, each pass restricted to the lots using that
format; joining on the lot folder lets Spark prune the other lots' files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passoire.schema import EXTRACT_TEXT_COLUMNS, STAGING_COLUMNS
from passoire.sources.storage import list_children

# Columns of a lot file, after its header line; the lot comes from the folder.
LOT_FILE_COLUMNS = ("ligne", *EXTRACT_TEXT_COLUMNS)
LOT_FILE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in LOT_FILE_COLUMNS])
MAX_FORMATS = 100


def csv_options(separator: str, encoding: str, mode: str = "FAILFAST") -> dict[str, str]:
    """Reader and writer options that keep every value as it is: fields quoted
    when needed, quotes doubled, line breaks inside quotes, spaces kept."""
    return {
        "header": "true",
        "sep": separator,
        "encoding": encoding,
        "quote": '"',
        "escape": '"',
        "multiLine": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": mode,
    }


def read_staging(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """One delimited extract file (or folder of them) with every column as text.

    Column names come from the header line; no type is inferred, so a bad
    value can never fail the import.
    """
    header = spark.read.options(**csv_options(sep, encoding)).csv(path).columns
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    return spark.read.schema(schema).options(**csv_options(sep, encoding)).csv(path)


def lot_formats(manifest: DataFrame) -> list[tuple[str, str]]:
    rows = manifest.select("separateur", "encodage").distinct().limit(MAX_FORMATS + 1).collect()
    if len(rows) > MAX_FORMATS:
        raise ValueError("too many file formats in the lot manifest")
    return sorted((r[0], r[1]) for r in rows)


def to_staging(files: DataFrame) -> DataFrame:
    """Lot, line and the eleven staging fields from parsed lot-file rows."""
    return files.select(
        F.col("lot_id").cast("long").alias("lot_id"),
        F.col("ligne").cast("long").alias("ligne"),
        *[F.col(c) for c in STAGING_COLUMNS],
    )


CORRUPT = "_ligne_illisible"


def _reader(spark: SparkSession, separator: str, encoding: str, keep_corrupt: bool = False):
    fields = [*LOT_FILE_SCHEMA.fields, T.StructField("lot_id", T.LongType())]
    if keep_corrupt:
        fields.append(T.StructField(CORRUPT, T.StringType()))
        # Without all its columns the parser doesn't notice a line with too few fields.
        options = {**csv_options(separator, encoding, "PERMISSIVE"), "columnNameOfCorruptRecord": CORRUPT, "columnPruning": "false"}
    else:
        options = csv_options(separator, encoding)
    return spark.read.schema(T.StructType(fields)).options(**options)


def read_lot_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Every lot file under ``folder`` as staging rows, all fields text.

    Each pass parses the folder with one format and keeps the lots using it;
    Spark's dynamic partition pruning usually skips the other lots' folders.
    Lines that do not parse are tolerated while reading, since a pass may see
    files of another format, and fail the job only if they belong to a lot of
    that pass's format: no value is ever dropped silently.
    """
    named = [int(d.removeprefix("lot_id=")) for d in list_children(spark, folder) if d.removeprefix("lot_id=").lstrip("-").isdigit()]
    delivered = spark.createDataFrame([(n,) for n in named], "lot_id long")
    unlisted = delivered.join(manifest, "lot_id", "left_anti").limit(10).collect()
    if unlisted:
        raise ValueError(f"lots missing from the manifest: {sorted(r.lot_id for r in unlisted)}")
    parts = []
    for separator, encoding in lot_formats(manifest):
        lots = manifest.where((F.col("separateur") == separator) & (F.col("encodage") == encoding)).select("lot_id", F.col("separateur").alias("_format")).distinct()
        parsed = _reader(spark, separator, encoding, keep_corrupt=True).csv(folder)
        kept = parsed.join(lots, "lot_id")
        # As a filter the check runs whichever columns are used later; with a column of the manifest, only for these lots.
        readable = F.when(
            F.col(CORRUPT).isNotNull() & F.col("_format").isNotNull(),
            F.raise_error(F.concat_ws(" ", F.lit("unreadable line in lot"), "lot_id", F.lit("numbered"), "ligne")).cast("boolean"),
        ).otherwise(F.lit(True))
        parts.append(kept.where(readable).drop(CORRUPT, "_format"))
    if not parts:
        return to_staging(spark.createDataFrame([], T.StructType([*LOT_FILE_SCHEMA.fields, T.StructField("lot_id", T.LongType())])))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return to_staging(out)


def read_lot_file_paths(spark: SparkSession, folder: str, paths: list[str], formats: dict[str, tuple[str, str]]) -> DataFrame:
    """Given files under ``folder`` and each file's (separator, encoding), parse them."""
    by_format: dict[tuple[str, str], list[str]] = {}
    for path in paths:
        by_format.setdefault(formats[path], []).append(path)
    parts = [
        _reader(spark, sep, enc).option("basePath", folder).csv(files)
        for (sep, enc), files in sorted(by_format.items())
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return to_staging(out)
