"""Finding benchmark passages in documents through positional inverted indexes.

Documents stay where they are: each task indexes the ones it holds, as sorted postings of term and
position, and looks every passage up in that index. So no posting is shuffled, and common terms cost
no more than rare ones.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from geopulse.llm.storage import checkpoint
from geopulse.llm.words import ALPHANUMERIC, hash_words, map_texts, text_function

#: Words of a passage that must stand together, and how far apart its rarest terms may be for a near match.
WINDOW, NEAR = 10, 20
#: Terms of a window that a near match must have.
RAREST = 3
#: Benchmark text handled in one pass over the documents; its terms and windows go to every worker.
PASS_BYTES = 16_000_000
_SHIFT = 40


class Passages(NamedTuple):
    """Each row of `windows` has the terms of consecutive item words, -1 after the last; `owners` its item.

    `rarest` has the terms that a near match of the window must have.
    """

    terms: np.ndarray
    windows: np.ndarray
    owners: np.ndarray
    items: list[str]
    rarest: np.ndarray


def passages(items: list[str], texts: pa.Array, docs: DataFrame) -> Passages:
    """The items' windows; how rare a term is depends on all of `docs`."""
    words = hash_words(texts, ALPHANUMERIC)
    terms, ids = np.unique(words.hashes, return_inverse=True)
    rows, owners = [], []
    for i, (start, end) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
        for at in range(start, max(start + 1, end - WINDOW + 1) if end > start else start):
            run = ids[at : min(at + WINDOW, end)]
            rows.append(np.r_[run, np.full(WINDOW - len(run), -1)])
            owners.append(i)
    windows, first = np.array(rows, np.int64).reshape(-1, WINDOW), np.array(owners, np.int64)
    return Passages(terms, windows, first, items, rarest_terms(windows, count_terms(docs, terms)))


def count_terms(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How often each of the sorted `terms` occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batch: pa.RecordBatch) -> dict:
        hashes = hash_words(batch.column(0), ALPHANUMERIC).hashes
        at = np.minimum(np.searchsorted(shared.value, hashes), len(shared.value) - 1)
        found, n = np.unique(at[shared.value[at] == hashes], return_counts=True)
        return {"term": found, "n": n}

    counts = np.zeros(len(terms), np.int64)
    if len(terms):
        found = map_texts(docs.select("text"), "text", count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
        counts[found["term"].to_numpy()] = found["n"].to_numpy()
    return counts


def rarest_terms(windows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The RAREST different terms of each window with the lowest counts, the rarest first.

    Terms that no document has are passed over. A window of fewer different terms has -1 after its last;
    one with too few that occur has only -1.
    """
    repeated = np.zeros(windows.shape, bool)
    for k in range(1, windows.shape[1]):
        repeated[:, k] = (windows[:, :k] == windows[:, k : k + 1]).any(axis=1)
    different = (windows >= 0) & ~repeated
    usable = different & (np.r_[counts, 0][windows] > 0)
    order = np.argsort(np.where(usable, np.r_[counts, 0][windows], np.iinfo(np.int64).max), axis=1, kind="stable")[:, :RAREST]
    rarest = np.where(np.take_along_axis(usable, order, axis=1), np.take_along_axis(windows, order, axis=1), -1)
    rarest[usable.sum(axis=1) < np.minimum(RAREST, different.sum(axis=1))] = -1
    return rarest


class Index(NamedTuple):
    """Postings of term << 40 | position, sorted, and how many begin before each term."""

    postings: np.ndarray
    begins: np.ndarray

    def holds(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term has a position from low to high."""
        at = np.searchsorted(self.postings, (terms << _SHIFT) + np.maximum(low, 0))
        return self.postings[np.minimum(at, len(self.postings) - 1)] - (terms << _SHIFT) <= high if len(at) else at > 0


def build_index(hashes: np.ndarray, positions: np.ndarray, terms: np.ndarray) -> Index:
    """An index of the words that are among `terms`."""
    ids = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    known = terms[ids] == hashes
    postings = np.sort((ids[known] << _SHIFT) + positions[known])
    return Index(np.r_[postings, np.int64(2**63 - 1)], np.searchsorted(postings, np.arange(len(terms) + 1) << _SHIFT))


def _places(index: Index, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the given terms: which of them each belongs to, and the position."""
    n = np.diff(index.begins)[terms]
    which = np.repeat(np.arange(len(terms)), n)
    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(index.begins[terms], n)
    return which, index.postings[place] - (terms[which] << _SHIFT)


def look_up(index: Index, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows and positions of the exact matches.

    Each window starts from the postings of its rarest term in the index. Their positions, less the
    term's offset, are looked up in the lists of the other terms, the next rarest first.
    """
    counts = np.where(windows >= 0, np.diff(index.begins)[windows], np.iinfo(np.int64).max)
    alive = np.flatnonzero(counts.min(axis=1, initial=1) > 0)
    order = np.argsort(counts[alive], axis=1, kind="stable")
    exact, found = _places(index, windows[alive, order[:, 0]])
    starts = found - order[exact, 0]
    for k in range(1, windows.shape[1]):
        offset = order[exact, k]
        term = windows[alive[exact], offset]
        keep = (term < 0) | index.holds(term, starts + offset, starts + offset)
        starts, exact = starts[keep], exact[keep]
    return alive[exact], starts


def look_near(index: Index, rarest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows and positions of the near matches: those of the rarest term with the others within NEAR words, in any order."""
    alive = np.flatnonzero((rarest[:, 0] >= 0) & ((rarest < 0) | (np.diff(index.begins)[rarest] > 0)).all(axis=1))
    near, found = _places(index, rarest[alive, 0])
    for k in range(1, rarest.shape[1]):
        term = rarest[alive[near], k]
        keep = (term < 0) | index.holds(term, found - NEAR, found + NEAR)
        found, near = found[keep], near[keep]
    return alive[near], found


def _lists(owner: np.ndarray, values: pa.Array, rows: int) -> pa.Array:
    """The values of each row as a list; `owner` has their rows, ascending."""
    return pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32), values)


def _by_text(text_of: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs of text and value, by text."""
    pairs = np.unique(np.stack([text_of, values], axis=1), axis=0)
    return pairs[:, 0], pairs[:, 1]


def match_texts(texts: pa.Array, wanted: Passages) -> dict[str, pa.Array]:
    """For each text: its number of words, the words that matches cover, and the items matched exactly and nearly."""
    words, rows = hash_words(texts, ALPHANUMERIC), len(texts)
    text_of = np.repeat(np.arange(rows), words.counts)
    # A gap between texts keeps near matches inside one text.
    positions = np.arange(len(words.hashes)) + text_of * (NEAR + 1)
    hits = items = near = (np.zeros(0, np.int64), np.zeros(0, np.int64))
    if len(wanted.terms) and len(positions):
        index = build_index(words.hashes, positions, wanted.terms)
        (which, starts), (near_which, near_at) = look_up(index, wanted.windows), look_near(index, wanted.rarest)
        at, ends = np.searchsorted(positions, starts), len(positions) + 1
        lengths = (wanted.windows[which] >= 0).sum(axis=1)
        open_matches = np.cumsum(np.bincount(at, minlength=ends) - np.bincount(at + lengths, minlength=ends))
        covered = np.flatnonzero(open_matches > 0)
        hits = text_of[covered], covered - words.bounds[text_of[covered]]
        items = _by_text(text_of[at], wanted.owners[which])
        near = _by_text(text_of[np.searchsorted(positions, near_at)], wanted.owners[near_which])
    names = pa.array(wanted.items, pa.string())
    return {
        "n_words": pa.array(words.counts, pa.int64()),
        "hit_words": _lists(hits[0], pa.array(hits[1], pa.int32()), rows),
        "items": _lists(items[0], names.take(pa.array(items[1])), rows),
        "near_items": _lists(near[0], names.take(pa.array(near[1])), rows),
    }


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(row, n_words, hit_words, items, near_items) for each document; `row` holds its columns.

    `hit_words` are the places of the words inside any matched window, `items` the item_ids (as
    strings) with an exactly matching window, `near_items` those with a near match: the three terms of a
    window that are rarest in all documents stand close together. An item of fewer
    words than a window is one window; items without words or item_id match nothing, and equal items
    all match. A benchmark above PASS_BYTES is looked up in several passes, each with the items that
    fit, so no worker holds more than that.
    """
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, math.ceil(size / PASS_BYTES))
    names = ArrayType(StringType())
    kinds = {"n_words": LongType(), "hit_words": ArrayType(IntegerType()), "items": names, "near_items": names}
    found = StructType([StructField(name, kind) for name, kind in kinds.items()])
    rows = docs.select(F.struct("*").alias("row"))
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).toArrow()
        wanted = passages(part.column("item").to_pylist(), part.column("text").combine_chunks(), docs)
        shared = docs.sparkSession.sparkContext.broadcast(wanted)

        def match(texts: pa.Array, shared=shared) -> pa.Array:
            columns = match_texts(texts, shared.value)
            return pa.StructArray.from_arrays([columns[name] for name in kinds], list(kinds))

        before = rows.columns
        rows = rows.withColumn("now", text_function(match, found)(F.col("row.text")))
        now = {k: F.col(f"now.{k}") if k == "n_words" else F.array_distinct(f"now.{k}") for k in kinds}
        merged = {k: new if k == "n_words" or k not in before else F.array_union(k, new) for k, new in now.items()}
        rows = rows.select("row", *[column.alias(k) for k, column in merged.items()])
        if number + 1 < passes:
            rows = checkpoint(rows)
    return rows
