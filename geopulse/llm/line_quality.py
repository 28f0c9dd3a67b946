"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its features are its own and those of the lines next to it; neighbouring
lines also influence each other through the chain. A document's quality is the mean chance of its
lines to be good, weighted by length.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from geopulse.llm.words import hash_words, pieces, text_bytes, text_function

#: Lines of a chain in training; longer documents are cut into several chains there.
CHAIN = 64
CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", "#*$%&|<>", "!?", ".,;:", "\"'()[]{}=_/\\+-~^`@"]


class Lines(NamedTuple):
    """`features` and `sizes` (bytes) of lines; `bounds[i]:bounds[i + 1]` are the lines of text i."""

    features: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray


def read_lines(texts: pa.Array) -> Lines:
    """Every line of every text; a text without a line break, even an empty one, is one line."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10) + 1
    starts = np.sort(np.r_[offsets[:-1], breaks])
    # A text's own start comes before the breaks inside it, also where texts are empty.
    text_of = np.sort(np.r_[np.arange(len(texts)), np.searchsorted(offsets, breaks - 1, "right") - 1])
    bounds = np.searchsorted(text_of, np.arange(len(texts) + 1))
    ends = np.r_[starts[1:], len(data)]
    sizes = ends - starts

    def inside(mask: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(data) + 1, np.int64)
        np.cumsum(mask, out=sums[1:])
        return sums[ends] - sums[starts]

    words = hash_words(texts)
    line_of = np.searchsorted(starts, words.starts, "right") - 1
    n_words = np.bincount(line_of, minlength=len(starts))
    again = (words.hashes[1:] == words.hashes[:-1]) & (line_of[1:] == line_of[:-1])
    repeated = np.bincount(line_of[1:][again], minlength=len(starts))
    bytes_in = [inside(np.isin(data, np.frombuffer(chars.encode(), np.uint8))) for chars in CLASSES]
    per_word = np.stack([*bytes_in, repeated], axis=1) / np.maximum(n_words, 1)[:, None]
    length = np.log1p(np.stack([sizes, n_words, sizes / np.maximum(n_words, 1)], axis=1))
    own = np.concatenate([np.minimum(per_word, 3), np.sqrt(np.minimum(per_word, 3)), length], axis=1).astype(np.float32)
    first, last = np.zeros(len(starts), bool), np.zeros(len(starts), bool)
    first[bounds[:-1]], last[bounds[1:] - 1] = True, True
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first], after[last] = own[first], own[last]
    return Lines(np.concatenate([own, before, after], axis=1), sizes, bounds)


def marginals(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's chance to be good, and the expected moves between the states of neighbouring lines.

    `scores` are the lines' log odds of being good, `moves` the log weights from bad or good to bad or
    good. All chains go forward and backward together, one line at a time.
    """
    counts = np.diff(bounds)
    order = np.argsort(-counts, kind="stable")
    begins, longest = bounds[:-1][order], int(counts.max(initial=0))
    alive = np.searchsorted(-counts[order], -np.arange(1, longest + 1), "right")
    emit = np.stack([np.zeros_like(scores), scores], axis=1)
    ahead, behind = emit.copy(), np.zeros_like(emit)
    for t in range(1, longest):
        at = begins[: alive[t]] + t
        ahead[at] += np.logaddexp(ahead[at - 1, :1] + moves[0], ahead[at - 1, 1:] + moves[1])
    for t in range(longest - 1, 0, -1):
        at = begins[: alive[t]] + t
        onward = emit[at] + behind[at]
        behind[at - 1] = np.logaddexp(onward[:, :1] + moves[:, 0], onward[:, 1:] + moves[:, 1])
    both = ahead + behind
    whole = np.logaddexp(both[:, 0], both[:, 1])
    later = np.ones(len(scores), bool)
    later[bounds[:-1]] = False
    at = np.flatnonzero(later)
    joint = ahead[at - 1, :, None] + moves + (emit[at] + behind[at])[:, None, :] - whole[at, None, None]
    return np.exp(both[:, 1] - whole), np.exp(joint).sum(axis=0)


class LineModel(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    moves: np.ndarray

    def line_scores(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale).astype(np.float64) @ self.weights[:-1] + self.weights[-1]

    def quality(self, texts: pa.Array) -> np.ndarray:
        lines = read_lines(texts)
        good, _ = marginals(self.line_scores(lines.features), lines.bounds, self.moves)
        sizes = np.maximum(lines.sizes, 1)
        return np.clip(np.add.reduceat(good * sizes, lines.bounds[:-1]) / np.add.reduceat(sizes, lines.bounds[:-1]), 0, 1)


def read_in_pieces(texts: pa.Array) -> Lines:
    """The lines of many texts, with the memory that reading a few of them takes."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    parts = [read_lines(piece.column(0)) for piece in pieces(batch, "text")] or [read_lines(texts)]
    counts = np.concatenate([np.diff(part.bounds) for part in parts])
    return Lines(np.concatenate([part.features for part in parts]), np.concatenate([part.sizes for part in parts]), np.r_[0, np.cumsum(counts)])


def fit(texts: pa.Array, good: np.ndarray, steps: int = 300, rate: float = 0.05, decay: float = 1e-3) -> LineModel:
    """Raise the likelihood of the lines' labels, which are their document's, by gradient steps.

    Without texts the model gives 0.5 to everything.
    """
    lines = read_in_pieces(texts)
    counts = np.diff(lines.bounds)
    bounds = np.unique(np.r_[lines.bounds, *[np.arange(a, a + n, CHAIN) for a, n in zip(lines.bounds, counts, strict=False) if n > CHAIN]])
    labels = np.repeat(good.astype(np.float64), counts)
    width = lines.features.shape[1]
    if not len(labels):
        return LineModel(np.zeros(width), np.ones(width), np.zeros(width + 1), np.zeros((2, 2)))
    mean, scale = lines.features.mean(axis=0), lines.features.std(axis=0) + 1e-3
    x = np.concatenate([(lines.features - mean) / scale, np.ones((len(labels), 1))], axis=1)
    later = np.ones(len(labels), bool)
    later[bounds[:-1]] = False
    seen = np.array([[(later & (labels == 0)).sum(), 0], [0, (later & (labels == 1)).sum()]], np.float64)
    state, slope, square = np.zeros(width + 5), 0.0, 0.0
    for step in range(1, steps + 1):
        weights, moves = state[: width + 1], state[width + 1 :].reshape(2, 2)
        chance, expected = marginals(x @ weights, bounds, moves)
        gradient = np.r_[x.T @ (labels - chance), (seen - expected).ravel()] / len(labels) - decay * state
        slope, square = 0.9 * slope + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        state = state + rate * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(mean, scale, state[: width + 1], state[width + 1 :].reshape(2, 2))


def train(docs: DataFrame, labels: DataFrame, documents: int = 4000, seed: int = 1) -> LineModel:
    """Learn from `documents` labelled documents at most, picked by a hash of doc_id.

    `labels` has doc_id and quality (1 good, 0 bad). The bound keeps the sample small enough for the
    driver, whatever the size of the corpus. Null texts and labels are left out.
    """
    chosen = labels.where("quality is not null").select("doc_id", "quality").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(documents)
    sample = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    return fit(sample["text"].combine_chunks(), sample["quality"].to_numpy() == 1)


def score_documents(docs: DataFrame, model: LineModel) -> DataFrame:
    """(row, score) for each document, from its whole text alone; `row` holds its columns. Null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    quality = text_function(lambda texts: pa.array(shared.value.quality(texts)), DoubleType())
    return docs.select(F.struct("*").alias("row"), quality(docs["text"]).alias("score"))
