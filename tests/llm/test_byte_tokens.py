"""Byte-level BPE against the library that the rank files were made for, and back to the texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from geopulse.llm import byte_tokens, queries
from tests.conftest import data_dir

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Made-up text of characters that splitting and byte-wise writing treat in special ways.
ODD = [*" \t\n'sdmlvretABC019!?#", *map(chr, [0, 0x1C, 0x85, 0xA0, 0xE9, 0x301, 0x200D, 0x2003, 0x3000, 0x65E5, 0x1F600]), "  ", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_tokens.ByteVocabulary(byte_tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


@pytest.fixture(scope="module")
def plain(vocabulary):
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def numbers(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_texts_of_odd_characters_get_the_same_ids(vocabulary, plain):
    chosen = random.Random(5)
    texts = ["".join(chosen.choices(ODD, k=chosen.randint(0, 60))) for _ in range(5000)] + ["a" * 50_000, " " * 9000 + "x"]
    ids = vocabulary.encode(texts)
    assert [numbers(found) for found in ids] == [plain.encode_ordinary(text) for text in texts]
    assert [vocabulary.decode(found).decode() for found in ids] == texts


def test_spans_cover_the_characters_of_their_tokens(spark, vocabulary, plain):
    texts = [f"Caf{chr(0xE9)} {chr(0x1F600)}{chr(0x65E5)} isn't  it", "plain words"]
    rows = byte_tokens.encode_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()
    for row in rows:
        _, starts = plain.decode_with_offsets(numbers(row.ids))
        assert numbers(row.starts) == starts and row.n_tokens == len(starts)
        for i, start, end in zip(numbers(row.ids), numbers(row.starts), numbers(row.ends), strict=True):
            assert vocabulary.token_bytes[i] in texts[row.doc_id][start:end].encode()


def test_odd_rows_round_trip(vocabulary, documents, nothing):
    whole = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    back = byte_tokens.decode_ids(byte_tokens.encode_texts(documents, vocabulary), vocabulary)
    back = back.select("doc_id", F.col("decoded").cast("string").alias("text"))
    assert back.exceptAll(whole).count() == whole.exceptAll(back).count() == 0
    assert byte_tokens.decode_ids(byte_tokens.encode_texts(nothing, vocabulary), vocabulary).count() == 0


def test_digests_of_every_document(spark, plain):
    folder = data_dir("odd")
    expected = Counter()
    for doc_id, text in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", F.coalesce("text", F.lit(""))).collect():
        ids = np.array(plain.encode_ordinary(text), "<u4").tobytes()
        expected[doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest()] += 1
    assert Counter(map(tuple, queries.document_tokens(spark, folder).collect())) == expected
