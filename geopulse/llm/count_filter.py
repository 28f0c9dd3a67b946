"""Scoring texts with a bigram language model whose counts are held in a log-frequency Bloom filter.

The filter stores no n-grams and no counts: for an n-gram seen 2**q times or more it marks the pairs
(n-gram, 0), ..., (n-gram, q). Asking for one pair after the other until one is missing gives q back.
It grows with the corpus, so texts are looked up in one part of it after the other.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.storage import checkpoint
from geopulse.llm.words import Words, hash_words, map_texts, mix, pieces

#: Bits for each marked pair and places that a pair marks; a wrong hit has a chance below 1 in 100.
BITS, PROBES = 12, 4
#: An n-gram's marks are in one segment. There are SEGMENTS, or one for each SEGMENT_TOKENS tokens if that is more.
SEGMENTS, SEGMENT_TOKENS, SEGMENT_BITS = 1024, 500_000, 1 << 13
#: Bytes of the filter that a task has in memory at once.
PART_BYTES = 32_000_000
#: Tokens looked up together for each part of the filter, and at most: loading many parts pays only for many tokens.
PART_TOKENS, MOST_TOKENS = 50_000, 1_000_000
#: Words with at least 1 in COMMON of all tokens have exact counts on every worker: COMMON words at most.
COMMON = 1_000_000
#: Part of a probability that comes from the bigram; the rest comes from the word alone.
BIGRAM_PART = 0.6
END = np.uint64(0xE4D0F7E87)


class Tokens(NamedTuple):
    """The words of texts, each text followed by an end token; `text` has the text of each token."""

    keys: np.ndarray
    text: np.ndarray


def with_ends(words: Words) -> Tokens:
    rows = len(words.counts)
    text = np.repeat(np.arange(rows), words.counts + 1)
    keys = np.full(len(text), END)
    keys[np.arange(len(words.hashes)) + np.repeat(np.arange(rows), words.counts)] = words.hashes
    return Tokens(keys, text)


def pairs(keys: np.ndarray) -> np.ndarray:
    """A key for each token with the one before it; the first of a text follows an end token."""
    return mix(np.r_[END, keys[:-1]] * np.uint64(0x9E3779B97F4A7C15) + keys)


class Common(NamedTuple):
    """Sorted keys of common words and their exact counts."""

    keys: np.ndarray
    counts: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Counts of the given words, 0 for those that are not common."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], 0)


def count_keys(texts: DataFrame, keys: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """(key, n) over all texts, for the keys that `keys` makes of their tokens."""

    def count(batch: pa.RecordBatch) -> dict:
        found, n = np.unique(keys(with_ends(hash_words(batch.column(0))).keys), return_counts=True)
        return {"key": found.astype(np.int64), "n": n}

    return map_texts(texts.select("text"), "text", count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _segment(keys: np.ndarray, segments: int) -> np.ndarray:
    """The segments of n-grams; they ascend with the keys."""
    return ((keys >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)


def _marks(keys: np.ndarray, level: int, size: np.ndarray | int) -> np.ndarray:
    """The bits of (n-gram, level), one row for each probe, as places in segments of `size` bits."""
    h = mix(keys ^ mix(np.array([level], np.uint64)))
    step, size = (h >> np.uint64(32)) | np.uint64(1), np.asarray(size, np.uint64)
    return np.stack([(h + np.uint64(k) * step) % size for k in range(PROBES)]).astype(np.int64)


class CountFilter(NamedTuple):
    """Counts as powers of two. Segment i has the bytes from begins[i] to begins[i + 1]; part k begins with segment first[k]."""

    parts: list[Broadcast]
    first: np.ndarray
    begins: np.ndarray

    def counts(self, keys: np.ndarray) -> np.ndarray:
        keys, back = np.unique(keys, return_inverse=True)
        segment, counts = _segment(keys, len(self.begins) - 1), np.zeros(len(keys))
        size = 8 * np.diff(self.begins)[segment]
        borders = np.searchsorted(segment, self.first)
        for part, first, start, end in zip(self.parts, self.first, borders[:-1], borders[1:], strict=False):
            bits, offset = part.value, 8 * (self.begins[segment] - self.begins[first])
            left, level = start + np.flatnonzero(size[start:end]), 0
            while len(left):
                at = offset[left] + _marks(keys[left], level, size[left])
                left = left[(bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).all(axis=0)]
                # The middle of 2**level and twice that; level 0 has only n-grams seen once.
                counts[left] = 1.5 * 2.0**level if level else 1
                level += 1
            if len(self.parts) > 1 and "_path" in vars(part):
                # A task would otherwise keep every part; the next use reads it again from the local copy.
                vars(part).pop("_value", None)
        return counts[back]


def _pack(keys: np.ndarray, n: np.ndarray, segments: int) -> dict:
    """Ascending keys and their counts, as one row for each segment that has any."""
    segment = _segment(keys, segments)
    begins = np.flatnonzero(np.diff(segment, prepend=-1))
    offsets = pa.py_buffer((8 * np.r_[begins, len(keys)]).astype(np.int32))
    lists = [pa.Array.from_buffers(pa.binary(), len(begins), [None, offsets, pa.py_buffer(x)]) for x in (keys, n.astype(np.int64))]
    return {"segment": segment[begins], "keys": lists[0], "n": lists[1]}


def build_filter(counts: DataFrame, texts: DataFrame | None = None, segments: int = SEGMENTS) -> CountFilter:
    """The filter of (key, n) and of all word pairs of `texts`, made segment by segment on the workers."""

    def pack_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy().astype(np.uint64)
            order = np.argsort(keys)
            yield pa.RecordBatch.from_pydict(_pack(keys[order], batch.column(1).to_numpy()[order], segments))

    def pack_pairs(batch: pa.RecordBatch) -> dict:
        return _pack(*np.unique(pairs(with_ends(hash_words(batch.column(0))).keys), return_counts=True), segments)

    def mark(rows: pd.DataFrame) -> pd.DataFrame:
        keys, at = np.unique(np.frombuffer(b"".join(rows["keys"]), np.uint64), return_inverse=True)
        # The exponent is the number of levels up to the count.
        levels = np.frexp(np.bincount(at, np.frombuffer(b"".join(rows["n"]), np.int64)))[1]
        bits = np.zeros(max(SEGMENT_BITS, 8 * math.ceil(BITS * levels.sum() / 8)), np.uint8)
        for k in range(levels.max()):
            bits[_marks(keys[levels > k], k, len(bits))] = 1
        return pd.DataFrame({"segment": rows["segment"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    schema = "segment long, keys binary, n binary"
    packed = counts.select("key", "n").mapInArrow(pack_counts, schema)
    if texts is not None:
        packed = packed.unionByName(map_texts(texts.select("text"), "text", pack_pairs, schema))
    made = checkpoint(packed.groupBy("segment").applyInPandas(mark, "segment long, bits binary"))

    sizes = np.zeros(segments, np.int64)
    for segment, size in made.select("segment", F.octet_length("bits")).collect():
        sizes[segment] = size
    begins = np.r_[0, np.cumsum(sizes)]
    first = np.r_[np.flatnonzero(np.diff(begins[:-1] // PART_BYTES, prepend=-1)), segments]
    parts = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        bits = np.zeros(begins[end] - begins[start], np.uint8)
        found = made.where(F.col("segment").between(start, end - 1)).toArrow()
        for segment, part in zip(found["segment"].to_pylist(), found["bits"], strict=True):
            bits[begins[segment] - begins[start] : begins[segment + 1] - begins[start]] = np.frombuffer(part.as_buffer(), np.uint8)
        parts.append(counts.sparkSession.sparkContext.broadcast(bits))
    return CountFilter(parts, first, begins)


def score_documents(docs: DataFrame, train: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score) for `docs`, with counts from all of `train`.

    base_score is the exact add-one log10 probability of the words alone. score is the model's: each
    word's chance after the one before it, from the filter's counts, mixed with its add-one chance.
    A text's tokens are its words and an end; null is empty. Counts of common words are at hand
    everywhere, those of all others are joined. Rows that share a doc_id are one document whose
    figures add up. Without training texts nothing is known and every token has chance 1.
    """
    shared = docs.sparkSession.sparkContext.broadcast
    words = checkpoint(count_keys(train, lambda keys: keys))
    total, different = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    limit = max(1, math.ceil(total / COMMON))
    table = words.where(F.col("n") >= limit).toArrow()
    keys = table["key"].to_numpy().astype(np.uint64)
    order = np.argsort(keys)
    common = shared(Common(keys[order], table["n"].to_numpy()[order]))

    space = total + different + 1
    counts = build_filter(words, train, max(SEGMENTS, math.ceil(total / SEGMENT_TOKENS)))
    together = min(MOST_TOKENS, PART_TOKENS * len(counts.parts))

    def score(ids: pa.Array, found: Tokens) -> dict:
        rows, exact = len(ids), common.value.of(found.keys)
        both = counts.counts(np.r_[found.keys, pairs(found.keys)])
        # The token before a text's first one is an end.
        alone, after = both[: len(found.keys)], both[len(found.keys) :]
        after = np.minimum(1, after / np.maximum(np.r_[alone[-1:], alone[:-1]], 1))
        chance = np.log10(BIGRAM_PART * after + (1 - BIGRAM_PART) * (alone + 1) / space)
        add = lambda values: np.bincount(found.text, values, rows)
        rare = np.flatnonzero(exact == 0)
        owners, n = found.text[rare], np.ones(len(rare), np.int64)
        # A document's own row has a key that stands for no word and counts no token.
        return {
            "doc_id": pa.concat_arrays([ids, ids.take(pa.array(owners))]),
            "key": np.r_[mix(np.arange(rows, dtype=np.uint64) + found.keys[0]), found.keys[rare]].astype(np.int64),
            "rare": np.r_[np.zeros(rows, np.int64), n],
            "n_tokens": np.r_[np.bincount(found.text, minlength=rows), 0 * n],
            "n_known": np.r_[add(exact > 0).astype(np.int64), 0 * n],
            "base_score": np.r_[add(np.log10(exact + 1.0)), 0.0 * n],
            "score": np.r_[add(chance), 0.0 * n],
        }

    def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, held, rows, size = [], [], 0, 0
        for piece in (piece for batch in batches for piece in pieces(batch, "text")):
            found = with_ends(hash_words(piece.column(1)))
            ids.append(piece.column(0))
            held.append(Tokens(found.keys, found.text + rows))
            rows, size = rows + piece.num_rows, size + len(found.keys)
            if size >= together:
                yield pa.RecordBatch.from_pydict(score(pa.concat_arrays(ids), Tokens(*map(np.concatenate, zip(*held, strict=True)))))
                ids, held, rows, size = [], [], 0, 0
        if held:
            yield pa.RecordBatch.from_pydict(score(pa.concat_arrays(ids), Tokens(*map(np.concatenate, zip(*held, strict=True)))))

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, key long, rare long, n_tokens long, n_known long, base_score double, score double"
    rows = docs.select("doc_id", "text").mapInArrow(score_all, schema)
    seen = F.coalesce("n", F.lit(0))
    return (
        rows.join(words.where(F.col("n") < limit), "key", "left")
        .groupBy("doc_id")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(seen > 0, F.col("rare")).otherwise(0)).alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            (F.sum(F.col("base_score") + F.col("rare") * F.log10(seen + 1)) - F.sum("n_tokens") * math.log10(space)).alias("base_score"),
            F.sum("score").alias("score"),
        )
    )
