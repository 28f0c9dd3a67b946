"""Term counts of a corpus by factoring texts into white-space chunks.

Most chunks occur in many documents. So documents are only cut into chunks, each distinct chunk is split
into its terms once, and the terms are joined back to where the chunk stands. A block of documents travels
as one row for each of its chunks, which lists the documents that hold it. One more row tells each
document's set and group; its chunk begins with a space, which no chunk does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter
from struct import calcsize, iter_unpack
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopulse.llm.numbering import number_rows
from geopulse.llm.words import pieces
from geopulse.plans.context import fresh_dir

#: Terms are runs of ASCII letters and characters beyond ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Text bytes and documents of a block. A longer document still comes whole.
BLOCK_BYTES, BLOCK_DOCS = 2**25, 2**16
#: A document's number in its block, there once for each occurrence of the chunk.
PLACE = np.dtype("<u2")
#: A group and the occurrences there.
COUNT = "=ii"
MERGED = pa.schema([("set", pa.int32()), ("term", pa.string()), ("n", pa.map_(pa.int32(), pa.int64()))])


class Block(NamedTuple):
    """Documents cut into chunks: the distinct ones, and the chunk and document of each occurrence, in that order."""

    chunks: pa.Array
    chunk: np.ndarray
    doc: np.ndarray
    others: pa.Table


def _block(parts: list[tuple[pa.Array, np.ndarray, pa.RecordBatch]]) -> Block:
    flat = pa.chunked_array([words for words, _, _ in parts]).unify_dictionaries()
    chunks, sizes = flat.chunk(0).dictionary, np.concatenate([sizes for _, sizes, _ in parts])
    pairs = np.concatenate([part.indices.to_numpy() for part in flat.chunks]).astype(np.int64)
    keep = pc.not_equal(chunks, "").to_numpy(zero_copy_only=False)[pairs]
    pairs *= len(sizes)
    pairs += np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    pairs = pairs[keep]
    pairs.sort()
    return Block(chunks, (pairs // len(sizes)).astype(np.int32), (pairs % len(sizes)).astype(np.int32), pa.Table.from_batches([o for _, _, o in parts]))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Blocks of the documents. Texts are cut piece by piece, so only their chunks are held together."""
    parts, size, docs = [], 0, 0
    for batch in batches:
        for piece in pieces(batch, "text"):
            for start in range(0, piece.num_rows, BLOCK_DOCS):
                part = piece.slice(start, BLOCK_DOCS)
                texts = part.column("text").cast(pa.large_string()).fill_null("")
                if parts and (size + texts.nbytes > BLOCK_BYTES or docs + len(texts) > BLOCK_DOCS):
                    yield _block(parts)
                    parts, size, docs = [], 0, 0
                lists = pc.ascii_split_whitespace(texts)
                parts.append((lists.flatten().dictionary_encode(), pc.list_value_length(lists).to_numpy(), part.drop_columns(["text"])))
                size, docs = size + texts.nbytes, docs + len(texts)
    if parts:
        yield _block(parts)


def _terms(chunk: Column) -> Column:
    return F.regexp_extract_all(F.translate(chunk, CAPITALS, SMALL), F.lit(TERM), F.lit(0))


def possible_terms(docs: DataFrame, least: int) -> DataFrame:
    """(chunk, term, times) for the terms that at least `least` documents may hold, from each distinct chunk.

    A document with two chunks of a term counts twice here, so no term is missed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            chunks, chunk, doc, _ = block
            new_chunk = np.diff(chunk, prepend=-1) != 0
            n = np.add.reduceat(new_chunk | (np.diff(doc, prepend=-1) != 0), np.flatnonzero(new_chunk), dtype=np.int64) if len(chunk) else chunk
            yield pa.RecordBatch.from_pydict({"chunk": chunks.take(pa.array(chunk[new_chunk])).cast(pa.string()), "n": n})

    chunks = docs.select("text").mapInArrow(run, "chunk string, n long").groupBy("chunk").agg(F.sum("n").alias("n"))
    split = chunks.select("chunk", "n", F.explode(_terms(F.col("chunk"))).alias("term")).groupBy("chunk", "n", "term")
    stored = fresh_dir(docs.sparkSession, "chunk-terms")
    split.agg(F.count("*").alias("times")).write.parquet(stored)
    terms = docs.sparkSession.read.parquet(stored)
    frequent = terms.groupBy("term").agg(F.sum("n").alias("most")).where(F.col("most") >= least).select("term")
    return terms.drop("n").join(frequent, "term")


def postings(docs: DataFrame) -> DataFrame:
    """(block, chunk, places) of documents with `text` and the numbers `set` and `group`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, block in enumerate(_blocks(batches), TaskContext.get().partitionId() << 32):
            chunks, chunk, doc, numbers = block
            starts = np.flatnonzero(np.diff(chunk, prepend=-1))
            offsets = pa.py_buffer(np.r_[starts, len(chunk)].astype(np.int32) * PLACE.itemsize)
            yield pa.RecordBatch.from_pydict(
                {
                    "block": np.full(len(starts), number),
                    "chunk": chunks.take(pa.array(chunk[starts])).cast(pa.string()),
                    "places": pa.Array.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(doc.astype(PLACE))]),
                }
            )
            groups = np.stack([numbers.column("set").to_numpy(), numbers.column("group").to_numpy()]).astype(np.int32)
            yield pa.RecordBatch.from_pydict({"block": [number], "chunk": [f" {number}"], "places": [groups.tobytes()]})

    return docs.select("text", "set", "group").mapInArrow(run, "block long, chunk string, places binary")


def _count_block(table: pa.Table) -> pa.Table:
    """(set, term, n_docs, groups) of one block; a document counts once for each term. `groups` has each group and its occurrences."""
    own = pc.is_null(table.column("term"))
    sets, groups = np.frombuffer(table.filter(own).column("places")[0].as_py(), np.int32).reshape(2, -1)
    table = table.filter(pc.invert(own))
    terms = table.column("term").combine_chunks().dictionary_encode()
    places = table.column("places").to_pylist()
    sizes = np.fromiter(map(len, places), np.int64, len(places)) // PLACE.itemsize
    doc = np.frombuffer(b"".join(places), PLACE)
    times = np.repeat(table.column("times").to_numpy(), sizes)
    pairs, where = np.unique(np.repeat(terms.indices.to_numpy().astype(np.int64), sizes) * len(sets) + doc, return_inverse=True)
    n = np.bincount(where, times, len(pairs))
    term, doc = np.divmod(pairs, len(sets))
    # A group lies in one set, so ordering by term, set and group keeps the groups of a set together.
    order = np.lexsort((groups[doc], sets[doc], term))
    term, group, within, n = term[order], groups[doc][order], sets[doc][order], n[order]
    new_set = (np.diff(term, prepend=-1) != 0) | (np.diff(within, prepend=-1) != 0)
    new_group = new_set | (np.diff(group, prepend=-1) != 0)
    firsts, starts = np.flatnonzero(new_group), np.flatnonzero(new_set)
    counted = np.stack([group[firsts], np.add.reduceat(n, firsts) if len(firsts) else n], axis=1).astype(np.int32)
    offsets = np.r_[np.searchsorted(firsts, starts), len(firsts)].astype(np.int32) * calcsize(COUNT)
    return pa.table(
        {
            "set": within[starts],
            "term": terms.dictionary.take(pa.array(term[starts])),
            "n_docs": np.diff(np.r_[starts, len(term)]),
            "groups": pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(counted)]),
        }
    )


def count_terms(docs: DataFrame, within: str, by: str, least: int) -> tuple[DataFrame, DataFrame]:
    """Occurrences, in each group, of the terms that at least `least` documents of a set hold.

    Documents equal in `within` are a set, and those of a set equal in `by` a group. Returns the groups as
    (set, group, `within`, `by`), with a number for each set and group, and (set, term, n), where n maps
    groups to occurrences. Null texts have no terms, and nulls in `within` and `by` are a value like any
    other. Both results are stored.
    """
    spark, stored = docs.sparkSession, fresh_dir(docs.sparkSession, "term-counts")
    number_rows(docs.select(within).distinct(), F.lit(0), [F.struct(within)], "set").write.parquet(f"{stored}/sets")
    sets = spark.read.parquet(f"{stored}/sets").select(F.col(within).alias("_set"), F.col("set").cast("int"))
    groups = number_rows(docs.select(within, by).distinct(), F.lit(0), [F.struct(within, by)], "group")
    groups = groups.join(sets, groups[within].eqNullSafe(sets["_set"])).select("set", F.col("group").cast("int"), within, by)
    groups.write.parquet(f"{stored}/groups")
    # Stored, its size is known, and a small table goes to all workers instead of shuffling the texts.
    groups = spark.read.parquet(f"{stored}/groups")
    numbered = docs.join(groups, docs[within].eqNullSafe(groups[within]) & docs[by].eqNullSafe(groups[by]))

    found = postings(numbered.select("text", "set", "group")).join(possible_terms(docs, least), "chunk", "left")
    found = found.where(F.col("term").isNotNull() | F.col("chunk").startswith(" ")).select("block", "term", "times", "places")
    counted = found.groupBy("block").applyInArrow(_count_block, "set int, term string, n_docs long, groups binary")

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each run of equal set and term; rows of one term may span many batches."""
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns), strict=True))
        runs = groupby(rows, itemgetter(0, 1))
        while part := list(islice(filter(None, (total(*key, same) for key, same in runs)), 10_000)):
            yield pa.RecordBatch.from_pylist(part, MERGED)

    def total(number: int, term: str, same: Iterator[tuple]) -> dict | None:
        n_docs, n = 0, Counter()
        for _, _, more, groups in same:
            n_docs += more
            for group, times in iter_unpack(COUNT, groups):
                n[group] += times
        return {"set": number, "term": term, "n": list(n.items())} if n_docs >= least else None

    by_term = counted.repartition("set", "term").sortWithinPartitions("set", "term")
    by_term.mapInArrow(merge, "set int, term string, n map<int, long>").write.parquet(f"{stored}/counts")
    return groups, spark.read.parquet(f"{stored}/counts")
