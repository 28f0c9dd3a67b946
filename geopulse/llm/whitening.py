"""Whitening embeddings: their leading principal components by Golub-Kahan-Lanczos bidiagonalisation.

An entry c counts as the whole number floor(256 c), so equal vectors stay equal and sums are exact.
The components are fitted to each distinct vector once. X is the matrix of these vectors, less their mean.
Every step is one pass over X, which multiplies it by a direction v and its transpose by the result. The
left vectors are as long as X and are therefore kept as combinations of X's columns: u = X c.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geopulse.llm.words import text_bytes
from geopulse.plans.context import fresh_dir

SCALE = 256
#: Vectors are stored in packs of about so many bytes, which costs less for each than a row of its own.
PACK_BYTES = 8192
#: Rows of X that a task multiplies at once.
SLICE = 8192
#: Lengths below this part of the largest count as 0.
TINY = 1e-12


class Components(NamedTuple):
    """`directions` has a column for each component, by falling variance.

    `n` and `sums` are the number of distinct vectors and their sums by dimension. `explained` is each
    variance's part of the whole. `identity_error` tells how far the whitened vectors' covariance is
    from the identity, for components that have any variance.
    """

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float | None


def whole_numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which vectors are usable, the length of each of these, and all their entries as whole numbers.

    Null vectors and those with null, infinite or NaN entries aren't usable. Numbers stop at 32 bits.
    """
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(sizes)
    wrong = np.r_[0, np.cumsum(~np.isfinite(values))]
    usable = (wrong[ends] == wrong[ends - sizes]) & column.is_valid().to_numpy(zero_copy_only=False)
    limits = np.iinfo(np.int32)
    numbers = np.clip(np.floor(values[np.repeat(usable, sizes)] * SCALE), limits.min, limits.max)
    return np.flatnonzero(usable), sizes[usable], numbers.astype(np.int32)


def distinct_vectors(vectors: DataFrame, column: str) -> DataFrame:
    """Each distinct usable vector once, as (size, pack): packs of vectors of `size` entries. Stored."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, sizes, numbers = whole_numbers(batch.column(0))
            offsets = pa.py_buffer(np.r_[0, np.cumsum(sizes * 4)].astype(np.int32))
            yield pa.RecordBatch.from_pydict({"x": pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, pa.py_buffer(numbers)])})

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_size: dict[int, list[bytes]] = {}
            for x in batch.column(0).to_pylist():
                by_size.setdefault(len(x), []).append(x)
            for size, found in by_size.items():
                step = max(1, PACK_BYTES // max(1, size))
                packs = [b"".join(found[i : i + step]) for i in range(0, len(found), step)]
                yield pa.RecordBatch.from_pydict({"size": pa.array([size // 4] * len(packs), pa.int32()), "pack": pa.array(packs, pa.binary())})

    stored = fresh_dir(vectors.sparkSession, "whitening")
    distinct = vectors.select(column).mapInArrow(read, "x binary").distinct()
    distinct.mapInArrow(pack, "size int, pack binary").write.parquet(stored)
    return vectors.sparkSession.read.parquet(stored)


def sum_over(packs: DataFrame, size: int, make: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of `make(rows)`, an array of one shape, over slices of all vectors. Whole sums are exact below 2**53."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for batch in batches:
            rows = text_bytes(batch.column(0))[0].view(np.int32).reshape(-1, size)
            for start in range(0, len(rows), SLICE):
                part = make(rows[start : start + SLICE].astype(np.float64))
                total = total + part if total.size else part
        yield pa.RecordBatch.from_pydict({"at": np.arange(total.size, dtype=np.int32), "value": total.astype(np.float64)})

    parts = packs.select("pack").mapInArrow(run, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    return parts.column("value").to_numpy()[np.argsort(parts.column("at").to_numpy())]


def _clear(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """`vector` less its parts along the orthonormal columns of `basis`; the second time removes rounding errors."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector


def bidiagonalise(
    multiply: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, wanted: int, tolerance: float = 0.0, seed: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """(V, B) with orthonormal columns V, so that the singular values and right vectors of X are those of B, turned by V.

    `multiply(q)` gives the square length of Xq and its product with the transpose of X. B has two
    diagonals. By default the steps go through all directions, which also tells apart components of
    equal variance. With a `tolerance` they end when the `wanted` largest values are known to that part.
    """
    random = np.random.default_rng(seed)
    v, b = np.zeros((size, size)), np.zeros((size, size))
    lefts, images = np.zeros((size, size)), np.zeros((size, size))  # u = X c for columns c, and the transpose of X times u
    turned = random.standard_normal(size)
    largest = 0.0
    for j in range(size):
        v[:, j] = turned / np.linalg.norm(turned)
        q = v[:, j] - (b[j - 1, j] * lefts[:, j - 1] if j else 0)
        square, image = multiply(q)
        overlap = lefts.T @ image
        length = np.sqrt(max(0.0, square - overlap @ overlap))
        largest = max(largest, length)
        if length > TINY * largest:
            b[j, j] = length
            lefts[:, j] = (q - lefts @ overlap) / length
            images[:, j] = (image - images @ overlap) / length
        if j + 1 == size:
            break
        turned = _clear(images[:, j], v[:, : j + 1])
        follows = np.linalg.norm(turned)
        if follows > TINY * largest:
            b[j, j + 1] = follows
            if tolerance and j + 1 >= wanted:
                left, values, _ = np.linalg.svd(b[: j + 1, : j + 1])
                if follows * np.abs(left[j, :wanted]).max() <= tolerance * values[0]:
                    return v[:, : j + 1], b[: j + 1, : j + 1]
        else:  # these directions are complete; go on in a new one
            turned = _clear(random.standard_normal(size), v[:, : j + 1])
    return v, b


def fit(vectors: DataFrame, wanted: int = 4, column: str = "embedding", tolerance: float = 0.0) -> Components | None:
    """The `wanted` leading components of the distinct vectors; None if no vector is usable.

    If vectors differ in length, those of the most common length count (of the longer one in a tie).
    """
    packs = distinct_vectors(vectors, column)
    found = packs.where("size > 0").groupBy("size").agg(F.sum(F.octet_length("pack") / (4 * F.col("size"))).cast("long").alias("n"))
    common = found.orderBy(F.desc("n"), F.desc("size")).first()
    if common is None:
        return None
    size, n = common
    packs = packs.where(F.col("size") == size)
    sums = sum_over(packs, size, lambda x: x.sum(axis=0))
    mean = sums / n

    def multiply(q: np.ndarray) -> tuple[float, np.ndarray]:
        def products(x: np.ndarray) -> np.ndarray:
            x -= mean
            u = x @ q
            return np.r_[u @ u, u @ x]

        done = sum_over(packs, size, products)
        return float(done[0]), done[1:]

    v, b = bidiagonalise(multiply, size, wanted, tolerance)
    _, values, turned = np.linalg.svd(b)
    wanted = min(wanted, len(values))
    directions, variances = v @ turned[:wanted].T, values[:wanted] ** 2 / n
    variances = np.where(variances > TINY * variances[0], variances, 0.0)
    spread = directions[:, variances > 0] / np.sqrt(variances[variances > 0])

    def check(x: np.ndarray) -> np.ndarray:
        x -= mean
        white = x @ spread
        return np.r_[np.square(x).sum(), (white.T @ white).ravel()]

    whole, *covariance = sum_over(packs, size, check) / n
    off = np.reshape(covariance, (spread.shape[1],) * 2) - np.eye(spread.shape[1])
    return Components(n, sums.astype(np.int64), directions, variances, variances / (whole or 1.0), float(np.abs(off).max()) if off.size else None)


def whiten(vectors: DataFrame, model: Components, column: str = "embedding", key: str = "vec_id") -> DataFrame:
    """(`key`, component, deviation, whitened) for each usable vector and component, numbered from 1.

    `whitened` is the vector, less the mean, along the component in standard deviations; null for a
    component without variance. `deviation` is the sum over dimensions of (n x - sum)**2, exact; null if
    it needs over 64 bits. Vectors of another length than the model's have no rows. Repeated rows stay.
    """
    wanted, limit = len(model.variances), 2**63

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(divide="ignore"):
            spread = np.where(model.variances > 0, model.directions / np.sqrt(model.variances), np.nan)
        squares = sum(int(s) ** 2 for s in model.sums)
        for batch in batches:
            rows, sizes, numbers = whole_numbers(batch.column(1))
            same = sizes == len(model.sums)
            x = numbers[np.repeat(same, sizes)].reshape(-1, len(model.sums)).astype(np.int64)
            parts = zip(np.square(x).sum(axis=1).tolist(), (x @ model.sums).tolist(), strict=True)
            deviations = [model.n**2 * own - 2 * model.n * shared + squares for own, shared in parts]
            at = np.repeat(rows[same], wanted)
            yield pa.RecordBatch.from_pydict(
                {
                    key: batch.column(0).take(pa.array(at)),
                    "component": np.tile(np.arange(1, wanted + 1, dtype=np.int32), len(x)),
                    "deviation": pa.array([d if d < limit else None for d in deviations], pa.int64()).take(pa.array(np.repeat(np.arange(len(x)), wanted))),
                    "whitened": pa.array(((x - model.sums / model.n) @ spread).ravel(), pa.float64(), from_pandas=True),
                }
            )

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(run, f"`{key}` {kind}, component int, deviation long, whitened double")
