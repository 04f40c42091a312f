"""Secrets in texts: known forms, and strings that look random to character Markov models.

Assignments, access keys and long hexadecimal strings are found by their form.
Any other long string is scored by two models of character pairs, one of random
strings and one of ordinary words and identifiers.  It counts as a secret when
the first explains it better by a set log-likelihood ratio.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passoire.llm.words import each_text

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
ORDINARY = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
KINDS = ("assign", "access", "hex", "random")
ALPHABET = string.ascii_letters + string.digits + "+/_=-"
#: A string must be this many times likelier (as a natural logarithm) under the model of random strings.
LEAST_RATIO = 12.0
SPANS = "array<struct<kind:string,start:int,end:int>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
_CODE = np.full(128, len(ALPHABET), np.int64)
_CODE[[ord(c) for c in ALPHABET]] = np.arange(len(ALPHABET))


def pair_counts(samples: Iterable[str]) -> np.ndarray:
    """How often each character follows each other one."""
    counts = np.zeros((len(ALPHABET) + 1,) * 2)
    for text in samples:
        code = _codes(text)
        np.add.at(counts, (code[:-1], code[1:]), 1)
    return counts


def pair_model(counts: np.ndarray) -> np.ndarray:
    """Log probability of each character after each other one, smoothed with how often it occurs at all."""
    anywhere = (counts.sum(0) + 0.5) / (counts.sum() + 0.5 * len(counts))
    return np.log((counts + 5 * anywhere) / (counts.sum(1, keepdims=True) + 5))


def _codes(text: str) -> np.ndarray:
    return _CODE[np.frombuffer(text.encode("ascii", "replace"), np.uint8) & 127]


def log_ratio_table(samples: Iterable[tuple[str, bool]]) -> np.ndarray:
    """The pair scores learned from labelled samples: (string, whether it is random)."""
    labelled = list(samples)
    like_random, ordinary = (pair_counts(s for s, random_ in labelled if random_ == wanted) for wanted in (True, False))
    return pair_model(like_random) - pair_model(ordinary)


def random_strings(count: int, seed: int = 7) -> list[str]:
    """Made-up keys over the usual alphabets, the samples of the random class."""
    draw = random.Random(seed)
    alphabets = (string.hexdigits[:16], "0123456789ABCDEF", string.ascii_letters + string.digits, ALPHABET[:-3], string.ascii_uppercase + string.digits)
    return ["".join(draw.choices(alphabets[i % len(alphabets)], k=40)) for i in range(count)]


def learn_log_ratios(docs: DataFrame, text_col: str = "text", sample_documents: int = 1000, longest: int = 20_000) -> np.ndarray:
    """Pair scores with ordinary strings taken from ``sample_documents`` texts of up to ``longest`` characters.

    The distinct texts with the smallest hashes are taken, so reruns learn the same.
    Parts that match a known form of secret are left out.  Tasks count the
    character pairs; only these counts reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(ALPHABET) + 1) ** 2)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                rest = HEX.sub(" ", ACCESS.sub(" ", ASSIGN.sub(" ", text)))
                total += pair_counts(m[0] for m in ORDINARY.finditer(rest)).ravel()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["pair", "count"])

    texts = docs.where(F.length(text_col).between(1, longest)).select(F.col(text_col).alias("text"))
    key = F.xxhash64("text")
    last = texts.select(key.alias("key")).distinct().orderBy("key").limit(sample_documents).agg(F.max("key")).first()[0]
    sample = texts.where(key <= F.lit(last).cast("long")).distinct()
    ordinary = np.zeros((len(ALPHABET) + 1,) * 2)
    for row in sample.mapInArrow(count, "pair long, count double").groupBy("pair").agg(F.sum("count").alias("times")).collect():
        ordinary.flat[row.pair] = row.times
    return pair_model(pair_counts(random_strings(2000))) - pair_model(ordinary)


def find_spans(text: str | None, ratios: np.ndarray) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret in a text, by start, then in the order of KINDS."""
    if not text:
        return []
    found = []
    if ":" in text or "=" in text:
        found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    known, at, reach = sorted(span for _, *span in found), 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach, at = max(reach, known[at][1]), at + 1
        if reach <= m.start():
            code = _codes(m[0])
            if ratios[code[:-1], code[1:]].sum() >= LEAST_RATIO:
                found.append(("random", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def secret_spans(text: Column, ratios: np.ndarray) -> Column:
    """All secrets of a text as an array of kind, start and end in characters, end exclusive.

    NULL and empty texts have none.  Strings found by the models never overlap
    those found by form.
    """

    @F.arrow_udf(SPANS)
    def spans(column: pa.Array) -> pa.Array:
        each = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t, ratios)] for t in each_text(column)]
        return pa.array(each, pa.list_(_SPAN))

    return spans(text)


def redacted(text: Column, ratios: np.ndarray, mark: str = "[secret]") -> Column:
    """The text with ``mark`` in place of every secret; overlapping ones get one mark."""

    def clean(t: str | None) -> str | None:
        parts, at = [], 0
        for _, start, end in find_spans(t, ratios):
            if start >= at:
                parts += [t[at:start], mark]
            at = max(at, end)
        return "".join([*parts, t[at:]]) if parts else t

    @F.arrow_udf("string")
    def run(column: pa.Array) -> pa.Array:
        return pa.array([clean(t) for t in each_text(column)], pa.string())

    return run(text)


def scan_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every text of ``documents``: counts and a digest of those found by form, and all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    found = docs.select("doc_id", secret_spans(F.col("text"), learn_log_ratios(docs)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS[:3]),
        F.sha2(listed(F.filter("found", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
