"""Words of whole texts as 64-bit hashes, computed for an Arrow column at once.

A word is a run of bytes other than the space and the control characters
0x09 to 0x0D; the letters A-Z count as a-z.  Work is done in blocks of about a
megabyte that end between words, so the memory for a very long text stays
bounded by the text itself plus one block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
#: Text whose words are handled together.
PORTION_BYTES = 1 << 20
#: Bytes between words: white space, or every ASCII character that is no letter or digit.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


@dataclass
class Words:
    """Words of a column: ``hashes``, byte spans ``starts`` and ``ends`` in ``data``, and for
    row i the words ``rows[i]`` to ``rows[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over the whole range."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


def powers(n: int, base: np.uint64 = _BASE) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def cuts(column: pa.Array, most: int = PORTION_BYTES) -> Iterator[tuple[int, int]]:
    """Rows from and to which a string column holds at most ``most`` bytes, or a single longer text.

    Arrow batches are counted in rows, so one can hold any amount of text; what is
    computed for all its words at once has to be bounded by their number.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield start, stop
        start = stop


def portions(batches: Iterable[pa.RecordBatch], text: int = 1, most: int = PORTION_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches' rows in portions with a bounded amount of text.

    At the end, memory that Arrow keeps for later is given back, as the worker
    process goes on to serve other stages.
    """
    for batch in batches:
        for start, stop in cuts(batch.column(text), most):
            yield batch.slice(start, stop - start)
    pa.default_memory_pool().release_unused()


def each_text(column: pa.Array) -> Iterator[str | None]:
    """The texts of a column, of which only a portion is held as Python strings."""
    for start, stop in cuts(column):
        yield from column[start:stop].to_pylist()


def _blocks(data: np.ndarray, gap: np.ndarray):
    """Ends of blocks that cut the bytes between words."""
    at = 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(gap[data[end : end + 4096]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + 4096, len(data))
        yield at, end
        at = end


def split_words(column: pa.Array, gap: np.ndarray = SPACES) -> Words:
    """Every word of every row, in order; ``gap`` marks the bytes that separate words."""
    data, offsets = text_bytes(column)
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts, ends, hashes = [], [], []
    for a, b in _blocks(data, gap):
        word = ~gap[data[a:b]]
        edge = breaks[a : b + 1]
        first = word.copy()
        first[1:] &= ~word[:-1] | edge[1:-1]
        last = word.copy()
        last[:-1] &= ~word[1:] | edge[1:-1]
        s, e = np.flatnonzero(first), np.flatnonzero(last) + 1
        if not len(s):
            continue
        lengths = e - s
        at = np.flatnonzero(word)
        begins = np.cumsum(lengths) - lengths
        within = np.arange(len(at)) - np.repeat(begins, lengths)
        values = (_LOWER[data[a:b][at]].astype(np.uint64) + np.uint64(1)) * powers(int(lengths.max()))[within]
        hashes.append(mix(np.add.reduceat(values, begins) + lengths.astype(np.uint64)))
        starts.append(s + a)
        ends.append(e + a)
    if not starts:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(column) + 1, np.int64), data)
    starts = np.concatenate(starts)
    return Words(np.concatenate(hashes), starts, np.concatenate(ends), np.searchsorted(starts, offsets), data)


def shingles(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words; a shorter sequence is one run, none gives none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out *= _STEP
        out += hashes[i : len(hashes) - size + 1 + i]
    return mix(out)
