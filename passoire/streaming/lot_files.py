"""Staging lot files as they land in a folder, each file exactly once.

The folder is watched as a file stream of the ``binaryFile`` format, of which
only the path is selected, so discovering a file does not read it.  Each
micro-batch parses its new files with the lot manifest's separator and
encoding and writes the staged rows to a fresh folder, then a commit note;
a batch replayed after a restart, which the stream's checkpoint gives the
same files, is skipped once its note exists.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passoire.sources.lot_files import read_lot_file_paths
from passoire.sources.storage import create_text, list_children, write_parquet
from passoire.schema import STAGING_SCHEMA

_LOT_DIR = re.compile(r"lot_id=(-?\d+)")
# Spark skips files that are much older than the newest one; no file is older than this.
MAX_FILE_AGE = "1000000d"


class LotFileStager:
    """``foreachBatch`` function staging the files of one micro-batch."""

    def __init__(self, spark: SparkSession, landing: str, manifest: DataFrame, work: str):
        self.spark, self.landing, self.manifest, self.work = spark, landing, manifest, work
        self._committed: dict[int, str] | None = None

    def committed(self) -> dict[int, str]:
        """The folder of staged rows of every committed batch.

        Notes are listed once; later ones are this stager's own.
        """
        if self._committed is None:
            # A note has the name of its batch's folder; names with a dot are drafts of notes.
            names = [n for n in list_children(self.spark, f"{self.work}/commits") if "." not in n]
            self._committed = {int(n.split("-")[0]): f"{self.work}/rows/{n}" for n in names}
        return self._committed

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id in self.committed():
            return
        paths = [r[0] for r in batch.select("path").collect()]
        if not paths:
            return
        lot_of = {p: int(_LOT_DIR.search(p).group(1)) for p in paths}
        wanted = sorted(set(lot_of.values()))
        formats = {
            r["lot_id"]: (r["separateur"], r["encodage"])
            for r in self.manifest.where(F.col("lot_id").isin(wanted)).collect()
        }
        missing = set(wanted) - set(formats)
        if missing:
            raise ValueError(f"lots missing from the manifest: {sorted(missing)}")
        staged = read_lot_file_paths(self.spark, self.landing, paths, {p: formats[lot_of[p]] for p in paths})
        tag = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        rows = f"{self.work}/rows/{tag}"
        write_parquet(staged, rows)
        create_text(self.spark, f"{self.work}/commits/{tag}", json.dumps({"batch": batch_id, "rows": rows}))
        self.committed()[batch_id] = rows

    def staged(self) -> DataFrame:
        """Every committed staged row."""
        folders = self.committed().values()
        if not folders:
            return self.spark.createDataFrame([], STAGING_SCHEMA)
        return self.spark.read.schema(STAGING_SCHEMA).parquet(*folders)


def stage_landing_folder(spark: SparkSession, landing: str, manifest: DataFrame, work: str,
                         max_files_per_trigger: int | None = None) -> LotFileStager:
    """Stage every file now in ``landing``; returns the stager holding the result."""
    stager = LotFileStager(spark, landing, manifest, work)
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary, lot_id long")
        .option("pathGlobFilter", "*.csv")
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing).select("path")
    query = (
        stream.writeStream.foreachBatch(stager)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return stager
