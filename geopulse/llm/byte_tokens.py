"""Byte-level BPE: texts to token ids and back, by the rank file of any such vocabulary.

A token is a run of bytes. The tokenizers library writes each byte as one printable character, so a
vocabulary of byte runs becomes one of strings; decoding reverses that table. Characters whose bytes
fall into several tokens come back whole, because tokens are joined as bytes before they are read as text.

Ids and spans are stored packed, as little-endian unsigned 32-bit integers (`numpy.frombuffer(x, "<u4")`).
"""

from __future__ import annotations

import base64
import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from geopulse.llm.words import map_texts, text_bytes

PACKED = np.dtype("<u4")
#: White space as the split pattern of byte-level BPE sees it.
SPACE = "\t-\r " + "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
#: A word with the white space before it. The split pattern never joins a character to white space after it,
#: so these pieces can be encoded apart.
PIECE = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(spare)) for byte in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteVocabulary:
    """Encoder and decoder of one vocabulary. Only the ranks are sent to workers; each builds the rest once."""

    #: Pieces whose ids are remembered for later texts; so many at most.
    KEEP = 500_000

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks

    def __reduce__(self) -> tuple:
        return ByteVocabulary, (self.ranks,)

    @cached_property
    def tokenizer(self):
        """The library's tokenizer. Any two tokens that join into a third may merge, lower ranks first."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task for each core
        from tokenizers import Tokenizer, models, pre_tokenizers

        written = byte_characters()
        names = {token: "".join(written[byte] for byte in token) for token in self.ranks}
        merges = [
            (names[token[:cut]], names[token[cut:]])
            for token in sorted(self.ranks, key=self.ranks.get)
            for cut in range(1, len(token))
            if token[:cut] in names and token[cut:] in names
        ]
        tokenizer = Tokenizer(models.BPE({names[token]: rank for token, rank in self.ranks.items()}, merges))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
        return tokenizer

    @cached_property
    def token_bytes(self) -> dict[int, bytes]:
        """Each id's bytes, by the reversed byte table."""
        byte = {character: bytes([i]) for i, character in enumerate(byte_characters())}
        return {i: b"".join(map(byte.__getitem__, name)) for name, i in self.tokenizer.get_vocab().items()}

    @cached_property
    def token_sizes(self) -> np.ndarray:
        """How many bytes each id stands for."""
        sizes = np.zeros(max(self.token_bytes, default=-1) + 1, np.int64)
        sizes[list(self.token_bytes)] = [len(token) for token in self.token_bytes.values()]
        return sizes

    @cached_property
    def known(self) -> dict[str, bytes]:
        return {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed ids of each text. Every different piece of the texts goes through the tokenizer once."""
        cut = [PIECE.findall(text) for text in texts]
        pieces = {piece for found in cut for piece in found}
        if len(self.known) + len(pieces) > self.KEEP:
            self.known.clear()
        new = [piece for piece in pieces if piece not in self.known]
        for piece, found in zip(new, self.tokenizer.encode_batch(new, add_special_tokens=False), strict=True):
            self.known[piece] = np.array(found.ids, PACKED).tobytes()
        return [b"".join(map(self.known.__getitem__, found)) for found in cut]

    def decode(self, ids: bytes | None) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids or b"", PACKED).tolist()))

    def spans(self, text: np.ndarray, ids: bytes) -> tuple[bytes, bytes]:
        """Packed first and end characters of each token; tokens inside one character all get that character."""
        sizes = self.token_sizes[np.frombuffer(ids, PACKED)]
        ends = np.cumsum(sizes)
        character = np.cumsum((text & 0xC0) != 0x80) - 1
        return character[ends - sizes].astype(PACKED).tobytes(), (character[ends - 1] + 1).astype(PACKED).tobytes()


def encode_texts(docs: DataFrame, vocabulary: ByteVocabulary, text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, ids, starts, ends) for each row of `docs`, in whole texts and without special tokens.

    `starts` and `ends` tell where each token stands in the text, in characters. A null text counts
    as empty and has no token; the names of special tokens are ordinary text. Rows are never merged,
    and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batch: pa.RecordBatch) -> dict:
        ids = shared.value.encode([text or "" for text in batch.column(1).to_pylist()])
        data, offsets = text_bytes(batch.column(1))
        spans = [shared.value.spans(data[offsets[i] : offsets[i + 1]], found) for i, found in enumerate(ids)]
        starts, ends = zip(*spans, strict=True)
        return {
            "doc_id": batch.column(0),
            "n_tokens": pa.array([len(found) // PACKED.itemsize for found in ids], pa.int64()),
            "ids": pa.array(ids, pa.binary()),
            "starts": pa.array(starts, pa.binary()),
            "ends": pa.array(ends, pa.binary()),
        }

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids binary, starts binary, ends binary"
    return map_texts(docs.select("doc_id", text), text, encode, schema)


def decode_ids(tokens: DataFrame, vocabulary: ByteVocabulary, ids: str = "ids", name: str = "decoded") -> DataFrame:
    """`tokens` with the bytes that its packed `ids` stand for; cast them to string to read them.

    Null counts as no ids. An id that the vocabulary lacks is an error.
    """
    shared = tokens.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = batch.column(batch.schema.get_field_index(ids)).to_pylist()
        return batch.append_column(name, pa.array([shared.value.decode(packed) for packed in found], pa.binary()))

    schema = StructType([*tokens.schema, StructField(name, BinaryType())])
    return map_texts(tokens, ids, decode, schema)
