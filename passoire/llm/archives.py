"""Web archives in seekable Zstandard bundles.

Each task writes its WARC records to bundles of its own.  Records are grouped
into independent Zstandard frames, and a skippable frame at the end, the seek
table, lists the frames' sizes.  An index row per record names the bundle, the
frame and the record's place in the decompressed frame, so one record is read
back by decompressing one frame.

Only bundles named in the index count.  A task that runs again writes new ones.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passoire.session import new_work_dir

FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
#: Shorter payloads are always written in full.
LEAST_REVISIT_BYTES = 100
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "record_id string, bundle string, frame int, offset long, length long"
RECORD = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def warc_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None) -> bytes:
    """A response with its payload, or without it a revisit of another record."""
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{record_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": (url or "").replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Payload-Length": len(payload),
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:record:{refers_to}>", "WARC-Profile": PROFILE}
        payload = b""
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(HTTP) + len(payload)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + HTTP + payload + b"\r\n\r\n"


def read_warc_record(data: bytes) -> tuple:
    """The columns of RECORD from one record's bytes."""
    head, _, block = data.partition(b"\r\n\r\n")
    field = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    named = lambda key: field[key].removeprefix("<urn:record:").removesuffix(">") if key in field else None
    payload = block[len(HTTP) : int(field["Content-Length"])] if field["WARC-Type"] == "response" else None
    digest = field["WARC-Payload-Digest"].removeprefix("sha256:")
    return named("WARC-Record-ID"), field["WARC-Type"], field["WARC-Target-URI"], named("WARC-Refers-To"), digest, int(field["Payload-Length"]), payload


class BundleWriter:
    """One seekable Zstandard file, written frame by frame."""

    def __init__(self, folder: str):
        files, path = FileSystem.from_uri(folder)
        files.create_dir(path)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.bundle, self.out = f"{folder}/{name}", files.open_output_stream(f"{path}/{name}", compression=None)
        self.sizes: list[tuple[int, int]] = []
        self.frame, self.written = bytearray(), 0

    def add(self, record: bytes) -> tuple[str, int, int, int]:
        """Where the record goes: bundle, frame, offset in the frame and length."""
        if self.frame and len(self.frame) + len(record) > FRAME_BYTES:
            self.end_frame()
        place = (self.bundle, len(self.sizes), len(self.frame), len(record))
        self.frame += record
        return place

    def end_frame(self) -> None:
        if self.frame:
            packed = zstandard.ZstdCompressor(level=3).compress(bytes(self.frame))
            self.out.write(packed)
            self.sizes.append((len(packed), len(self.frame)))
            self.written += len(packed)
            self.frame = bytearray()

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *s) for s in self.sizes) + struct.pack("<IBI", len(self.sizes), 0, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table)) + table)
        self.out.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, bundle: str):
        files, path = FileSystem.from_uri(bundle)
        self.file = files.open_input_file(path)
        size = self.file.size()
        count, _, magic = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if magic != SEEKABLE:
            raise ValueError(f"{bundle} has no seek table")
        table = self.file.read_at(8 * count, size - 9 - 8 * count)
        self.places, at = [], 0
        for packed, full in struct.iter_unpack("<II", table):
            self.places.append((at, packed, full))
            at += packed

    def frame(self, number: int) -> bytes:
        at, packed, full = self.places[number]
        return zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, at), max_output_size=full)


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write one WARC record per row and return the index.

    ``records`` has record_id and refers_to as text, url, payload (binary) and
    digest.  The index is stored before it is returned, so the bundles it names
    are complete and no later use of it writes again.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer = None
        for batch in batches:
            index = []
            for record_id, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if writer and writer.written > BUNDLE_BYTES:
                    writer.close()
                    writer = None
                writer = writer or BundleWriter(folder)
                index.append((record_id, *writer.add(warc_record(record_id or "", url, payload, digest, refers_to))))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in index], kind)
        if writer:
            writer.close()

    kind = pa.schema([("record_id", pa.string()), ("bundle", pa.string()), ("frame", pa.int32()), ("offset", pa.int64()), ("length", pa.int64())])
    names = kind.names
    return records.select("record_id", "url", "payload", "digest", "refers_to").mapInArrow(run, INDEX).checkpoint()


def read_archives(index: DataFrame) -> DataFrame:
    """The records that the index rows name; each frame is read once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, bundle = None, None
        for batch in batches:
            for name, frame, places in zip(*(c.to_pylist() for c in batch.columns)):
                if name != bundle:
                    reader, bundle = BundleReader(name), name
                data = reader.frame(frame)
                rows = [read_warc_record(data[p["offset"] : p["offset"] + p["length"]]) for p in places]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    text = pa.string()
    names, kinds = [c.split()[0] for c in RECORD.split(", ")], [text, text, text, text, text, pa.int64(), pa.binary()]
    frames = index.groupBy("bundle", "frame").agg(F.collect_list(F.struct("offset", "length")).alias("places"))
    return frames.sortWithinPartitions("bundle", "frame").mapInArrow(run, RECORD)


def revisits(pages: DataFrame, id_col: str, digest: str = "digest", size: str = "size") -> DataFrame:
    """Add ``refers_to``: of rows with equal large payloads, all but those of the smallest id name that id."""
    large = pages.where((F.col(size) >= LEAST_REVISIT_BYTES) & F.col(id_col).isNotNull())
    first = large.groupBy(digest).agg(F.min(id_col).alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    shared = pages.join(first.select(F.col(digest).alias("_digest"), "_first"), F.col(digest) == F.col("_digest"), "left")
    later = (F.col("_first") != F.col(id_col)) | F.col(id_col).isNull()
    return shared.withColumn("refers_to", F.when((F.col(size) >= LEAST_REVISIT_BYTES) & later, F.col("_first"))).drop("_first", "_digest")


def archive_pages(spark: SparkSession, source_dir: str, folder: str | None = None) -> DataFrame:
    """Write ``pages`` as web archives, read them back and tell what each page's record holds.

    A NULL html is an empty payload.  Rows that repeat the smallest page_id of
    equal payloads are all responses.  The bundles stay in ``folder``.
    """
    folder = folder or new_work_dir(spark, "archives")
    pages = spark.read.parquet(f"{source_dir}/pages.parquet")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha2("payload", 256), "size": F.octet_length("payload")}
    )
    records = revisits(sized, "page_id").withColumns({"record_id": F.col("page_id").cast("string"), "refers_to": F.col("refers_to").cast("string")})
    read = read_archives(write_archives(records, folder))
    kind = pages.schema["page_id"].dataType
    number = lambda c: F.when(F.col(c) != "", F.col(c)).cast(kind)
    response = F.col("record_type") == "response"
    return read.select(
        number("record_id").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        number("refers_to").alias("refers_to"),
    )
