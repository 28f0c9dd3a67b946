"""Near copies among documents by b-bit MinHash, confirmed on full shingle sets.

Texts with equal shingle sets are one node from the start. Bands of minima put texts that may be
alike into buckets, and texts joined by buckets form clusters. Only inside a cluster are texts
compared: packed low bits of the minima first, then the sets themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.components import connected_components
from geopulse.llm.storage import checkpoint
from geopulse.llm.words import hash_words, map_texts, mix, windows

SHINGLE = 5
#: Of pairs just at the threshold, 1 in MISSED at most shares no band.
MISSED = 26_000
#: Most minima in a band and most bands. Longer bands put fewer unlike texts together, but take more of them.
ROWS, BANDS = 8, 48
#: Low bits kept of each minimum. Different minima agree in them with a chance of 2**-BITS.
BITS = 4
#: How far the estimate may fall below the threshold before a pair is ruled out: five standard errors.
SLACK = 0.12
#: Texts of a cluster that one task compares with each other; larger clusters are compared tile by tile.
TILE = 4000


def banding(percent: int) -> tuple[int, int]:
    """How many bands of how many minima find pairs that share `percent` of their union; the bands are even in number."""
    for rows in range(ROWS, 0, -1):
        bands = 2 * math.ceil(math.log(MISSED) / -math.log1p(-((min(percent, 99) / 100) ** rows)) / 2)
        if bands <= BANDS:
            break
    return bands, rows


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted hashes of each text's different shingles."""
    runs = windows(hash_words(texts), SHINGLE)
    return [np.unique(runs.hashes[a:b]) for a, b in zip(runs.bounds[:-1], runs.bounds[1:], strict=True)]


def minima(sets: list[np.ndarray], functions: int) -> np.ndarray:
    """The least value of each set under each of so many hash functions; sets must not be empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    low, high = values.astype(np.uint32), (values >> np.uint64(32)).astype(np.uint32)
    found = np.empty((len(sets), functions), np.uint32)
    for k, seed in enumerate(mix(np.arange(1, functions + 1, dtype=np.uint64))):
        a, b = np.uint32(int(seed) & 0xFFFFFFFF | 1), np.uint32(int(seed) >> 32 | 1)
        found[:, k] = np.minimum.reduceat(low * a ^ high * b, starts)
    return found


def sketch(texts: pa.Array, n_bands: int, rows: int) -> dict[str, pa.Array]:
    """Of each text: the size and two digests of its shingle set, its band values and packed low bits."""
    sets = shingle_sets(texts)
    filled = [i for i, found in enumerate(sets) if len(found)]
    bands, bits = np.zeros((len(sets), n_bands), np.int64), np.zeros((len(sets), n_bands * rows * BITS // 8), np.uint8)
    digests = np.array([[found.sum(), mix(found).sum()] for found in sets], np.uint64).astype(np.int64).reshape(-1, 2)
    if filled:
        least = minima([sets[i] for i in filled], n_bands * rows)
        keys = np.zeros((len(filled), n_bands), np.uint64) + np.arange(n_bands, dtype=np.uint64)
        for column in least.reshape(len(filled), n_bands, rows).transpose(2, 0, 1):
            keys = mix(keys * np.uint64(31) + column)
        bands[filled] = keys.astype(np.int64)
        nibbles = (least & (2**BITS - 1)).astype(np.uint8)
        bits[filled] = nibbles[:, ::2] << BITS | nibbles[:, 1::2]
    return {
        "n_shingles": pa.array(list(map(len, sets)), pa.int64()),
        "digest": pa.array(digests[:, 0]),
        "second": pa.array(digests[:, 1]),
        "bands": pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * n_bands, pa.array(bands.ravel())),
        "bits": pa.array([row.tobytes() for row in bits], pa.binary()),
    }


#: How many of a byte's two packed values are zero, so equal in both sketches after XOR.
_EQUAL = np.array([(x & 15 == 0) + (x >> 4 == 0) for x in range(256)], np.uint8)


def estimate(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity from packed low bits: the part of equal values, corrected for those equal by chance."""
    equal = _EQUAL[one ^ others].sum(axis=1, dtype=np.int64) / (len(one) * 8 // BITS)
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sets share at least `percent` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * both >= percent * (len(a) + len(b) - both)


def link_cluster(ids: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray], bits: np.ndarray, percent: int) -> Iterator[tuple]:
    """Links that join all texts of the tile that are connected in it, at most one fewer than texts.

    Pairs already connected are skipped. With two blocks, only texts of different blocks are compared.
    """
    root = np.arange(len(ids))
    sizes = np.array([len(found) for found in sets])
    two = blocks.min() != blocks.max()
    for i in range(1, len(ids)):
        apart = root[:i] != root[i]
        if two:
            apart &= blocks[:i] != blocks[i]
        close = 100 * np.minimum(sizes[:i], sizes[i]) >= percent * np.maximum(sizes[:i], sizes[i])
        candidates = np.flatnonzero(apart & close)
        guess = estimate(bits[i], bits[candidates])
        order = np.argsort(-guess, kind="stable")
        for j in candidates[order[guess[order] >= percent / 100 - SLACK]]:
            if root[j] != root[i] and similar(sets[i], sets[j], percent):
                yield ids[i], ids[j]
                root[root == root[i]] = root[j]


def tiles(members: DataFrame) -> DataFrame:
    """`members` with tile and block: each pair of blocks of a cluster meets in one tile."""
    sizes = members.groupBy("cluster").agg(F.ceil(F.count("*") / F.lit(TILE)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        members.join(sizes, "cluster")
        .withColumn("block", block)
        .withColumn("other", other)
        .withColumn("tile", F.struct("cluster", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
        .drop("other", "blocks")
    )


def near_copy_components(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for each row of `docs`.

    Two documents are linked if their sets of five-word shingles share at least `percent` of their
    union. component_id is the smallest doc_id that links lead to; only that document is kept. Texts
    that are null or have no words are linked with nothing. Rows that share a doc_id are one node.
    A row without doc_id gets no component and is kept.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"id {kind}, n_shingles long, digest long, second long, bands array<long>, bits binary"
    texts = docs.select(docs["doc_id"].alias("id"), docs["text"].alias("text"))
    bands, rows = banding(percent)
    sketches = checkpoint(map_texts(texts, "text", lambda batch: {"id": batch.column(0)} | sketch(batch.column(1), bands, rows), schema))

    filled = sketches.where("n_shingles > 0 and id is not null")
    equal = filled.groupBy("digest", "second", "n_shingles").agg(F.min("id").alias("first"))
    nodes = filled.join(equal.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
    keys = nodes.select("id", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    clusters = connected_components(keys.join(shared, "band").select(F.col("id").alias("a"), "b"))

    members = clusters.withColumnRenamed("component", "cluster").join(nodes.select("id", "bits"), "id").join(texts, "id")

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.sort_values("id", ignore_index=True)
        bits = np.frombuffer(b"".join(tile["bits"]), np.uint8).reshape(len(tile), -1)
        sets = shingle_sets(pa.array(tile["text"], pa.string()))
        pairs = link_cluster(tile["id"].to_numpy(), tile["block"].to_numpy(), sets, bits, percent)
        return pd.DataFrame(pairs, columns=["a", "b"])

    links = tiles(members).groupBy("tile").applyInPandas(link, f"a {kind}, b {kind}")
    copies = filled.join(equal, ["digest", "second", "n_shingles"]).where("id != first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    found = connected_components(links.unionByName(copies))
    component = F.coalesce("component", "id")
    return sketches.join(found, "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )
