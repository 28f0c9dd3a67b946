"""Language identification by word frequencies, with character n-grams for words not seen in training."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from geopulse.llm.words import map_texts

LETTERS = re.compile(r"[^\W\d_]+")
#: Lengths of the n-grams tried for unseen words, in this order. A space marks where a word begins or ends.
GRAMS = (5, 4, 3, 2, 1)
UNKNOWN = "und"
SCHEMA = pa.schema([("size", pa.int32()), ("piece", pa.string()), ("lang", pa.string()), ("n", pa.int64())])


def grams(word: str, length: int) -> list[str]:
    word = f" {word} "
    return [word[i : i + length] for i in range(len(word) - length + 1)]


def sample_by_language(docs: DataFrame, per_language: int, seed: int = 1) -> DataFrame:
    """About `per_language` documents of each language, picked by a hash of doc_id; all where there are fewer.

    The counts, one row for each language, go to every worker, as the model with its column for each
    language does; a join by language would send all texts of one to one task.
    """
    labelled = docs.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    uniform = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) / F.lit(2.0**53)
    return labelled.join(F.broadcast(sizes), "lang").where(uniform * F.col("n") < per_language).select("lang", "text")


def piece_counts(sample: DataFrame) -> DataFrame:
    """(size, piece, lang, n): words, with size 0, and n-grams of each size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: Counter = Counter()
            for lang, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                words.update((lang, word) for word in LETTERS.findall(text.lower()))
            pieces: Counter = Counter()
            for (lang, word), n in words.items():
                pieces[0, word, lang] += n
                for size in GRAMS:
                    for gram in grams(word, size):
                        pieces[size, gram, lang] += n
            rows = [(*key, n) for key, n in pieces.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("size", "piece", "lang", "n"), row, strict=True)) for row in rows], SCHEMA)

    return sample.mapInArrow(count, "size int, piece string, lang string, n long").groupBy("size", "piece", "lang").agg(F.sum("n").alias("n"))



class Scores(dict):
    """Word: its log frequency in each language. An unseen word gets those of its longest known n-grams."""

    #: Unseen words are kept for the next text; so many at most.
    KEEP = 500_000

    def __init__(self, counts: list[tuple[int, str, str, int]], langs: list[str]) -> None:
        self.langs, column = langs, {lang: i for i, lang in enumerate(langs)}
        tables: dict[int, dict[str, np.ndarray]] = {size: {} for size in (0, *GRAMS)}
        totals = {size: np.ones(len(langs)) for size in tables}
        for size, piece, lang, n in counts:
            tables[size].setdefault(piece, np.full(len(langs), 0.1))[column[lang]] += n
            totals[size][column[lang]] += n
        tables = {size: {piece: np.log(n / totals[size]).astype(np.float32) for piece, n in table.items()} for size, table in tables.items()}
        super().__init__(tables.pop(0))
        self.known, self.grams = len(self), tables

    def __missing__(self, word: str) -> np.ndarray:
        found = np.zeros(len(self.langs), np.float32)
        for size in GRAMS:
            if rows := [self.grams[size][gram] for gram in grams(word, size) if gram in self.grams[size]]:
                found = np.mean(rows, axis=0)
                break
        if len(self) < self.known + self.KEEP:
            self[word] = found
        return found

    def __reduce__(self) -> tuple:
        return _restored, (dict(self), self.langs, self.grams)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; `und` and 0 if the text has no letter."""
        words = Counter(LETTERS.findall((text or "").lower()))
        if not self.langs or not any(letter.isalpha() for word in words for letter in word):
            return UNKNOWN, 0.0
        total = np.fromiter(words.values(), np.float64, len(words)) @ np.array([self[word] for word in words])
        chances = np.exp(total - total.max())
        return self.langs[int(total.argmax())], float(1 / chances.sum())


def _restored(words: dict, langs: list[str], tables: dict) -> Scores:
    scores = Scores([], langs)
    scores.update(words)
    scores.known, scores.grams = len(words), tables
    return scores


def train(docs: DataFrame, per_language: int = 1500, least: int = 3) -> Scores:
    """Learn from documents with a language, about `per_language` for each.

    Words and n-grams seen fewer than `least` times in the sample are left out. The sample bounds
    what comes to the driver and goes to the workers. Without a labelled text, every prediction is `und`.
    """
    seen = F.sum("n").over(Window.partitionBy("size", "piece"))
    table = piece_counts(sample_by_language(docs, per_language)).withColumn("seen", seen).where(F.col("seen") >= least).toArrow()
    rows = list(zip(*(table.column(name).to_pylist() for name in ("size", "piece", "lang", "n")), strict=True))
    return Scores(rows, sorted({row[2] for row in rows}))


def predict_languages(docs: DataFrame, model: Scores) -> DataFrame:
    """(doc_id, lang_pred, score) for each document, from its whole text alone."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batch: pa.RecordBatch) -> dict:
        langs, scores = zip(*map(shared.value.predict, batch.column(1).to_pylist()), strict=True)
        return {"doc_id": batch.column(0), "lang_pred": pa.array(langs, pa.string()), "score": scores}

    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(docs.select("doc_id", "text"), "text", predict, f"doc_id {kind}, lang_pred string, score double")
