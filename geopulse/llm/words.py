"""Words of whole Arrow text columns as 64-bit hashes, found and hashed without a loop over words.

A byte table says which bytes belong to words and what each counts as, so lower-casing A-Z and
choosing the word characters cost one lookup per byte. Equal words have equal hashes everywhere;
different words collide with a chance of about 2**-64 for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

#: Text bytes handled at once; the arrays over them take about forty times as much memory.
CHUNK_BYTES = 2_000_000
SPACES = b" \t\n\x0b\x0c\r"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _lower(code: int) -> int:
    return code + 32 if 65 <= code <= 90 else code


#: Words are runs of anything but ASCII white space; A-Z count as a-z.
SPACED = bytes(0 if code in SPACES else _lower(code) for code in range(256))
#: Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
ALPHANUMERIC = bytes(_lower(c) if c >= 128 or chr(c).isalnum() else 0 for c in range(256))


class Words(NamedTuple):
    """`bounds[i]:bounds[i + 1]` are the words of text i in `hashes`; `starts` has their first bytes."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    inverse = np.uint64(pow(int(_ODD), -1, 2**64))
    return tuple(np.cumprod(np.r_[np.uint64(1), np.full(n, base)]) for base in (_ODD, inverse))


@lru_cache(maxsize=4)
def _byte_values(table: bytes) -> np.ndarray:
    return mix(np.frombuffer(table, np.uint8).astype(np.uint64) * _ODD + np.uint64(1))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes and the offsets of each text in them; null counts as empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None or offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(data: np.ndarray, offsets: np.ndarray, table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end in the bytes, and how many words begin before each text."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = np.frombuffer(table, np.uint8).astype(bool)[data]
    begins = inside[1:] & ~inside[:-1]
    border = offsets[(offsets > 0) & (offsets < len(data))]
    begins[border] = inside[border + 1]
    ends = inside[:-1] & ~inside[1:]
    ends[border] = inside[border]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends), np.searchsorted(starts, offsets)


def hash_words(column: pa.Array, table: bytes = SPACED) -> Words:
    data, offsets = text_bytes(column)
    starts, ends, bounds = word_spans(data, offsets, table)
    size = 1 << max(21, int(len(data)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_byte_values(table)[data] * powers[: len(data)], out=sums[1:])
    return Words(mix((sums[ends] - sums[starts]) * inverses[starts]), bounds, starts)


def windows(words: Words, length: int) -> Words:
    """Hashes of all runs of `length` words; a text of fewer words, but not none, has one run."""
    n, counts = len(words.hashes), words.counts
    h = np.zeros(n + length, np.uint64)
    h[:n] = words.hashes
    owner = np.repeat(np.arange(len(counts)), counts)
    left = words.bounds[1:][owner] - np.arange(n)
    run = np.zeros(n, np.uint64)
    for k in range(length):
        run = run * _ODD + np.where(left > k, h[k : n + k], np.uint64(0))
    first = np.arange(n) == words.bounds[:-1][owner]
    keep = (left >= length) | first
    return Words(mix(run[keep]), np.r_[0, np.cumsum(np.where(counts > 0, np.maximum(counts - length + 1, 1), 0))], words.starts[keep])


def pieces(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about `limit` text bytes; a longer text comes alone and whole."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(batch.schema.get_field_index(text)))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def map_texts(
    frame: DataFrame, text: str, make: Callable[[pa.RecordBatch], pa.RecordBatch | dict], schema: StructType | str
) -> DataFrame:
    """Run `make` over slices of the frame; it returns the columns of `schema`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, text):
                made = make(piece)
                yield pa.RecordBatch.from_pydict(made) if isinstance(made, dict) else made

    return frame.mapInArrow(run, schema)


def text_function(make: Callable[[pa.Array], pa.Array], kind: DataType) -> Callable[[Column], Column]:
    """A function of a text column that runs `make` over slices of it; `make` returns a value of `kind` for each text.

    Only the texts go to Python, once, and only the values come back, so rows take no memory there.
    """

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        return pa.concat_arrays([make(piece.column(0)) for piece in pieces(batch, "text")] or [make(texts)])

    # Spark repeats a deterministic function for each filter on its result.
    return F.arrow_udf(run, kind).asNondeterministic()
