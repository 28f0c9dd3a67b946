"""Finding credentials in text: keyword search, anchored patterns near the hits, then checksums."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from functools import lru_cache
from itertools import product

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from geopulse.llm.words import map_texts

BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
#: Kind: (keywords in lower case, the pattern tried where a keyword begins, least length, its group).
KINDS = {
    "assign": (
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
        12,
        2,
    ),
    "access": (("akia",), re.compile(r"AKIA[A-Z0-9]+"), 18, 0),
    # A run of hexadecimal digits has no keyword, so each four digits are one.
    "hex": (tuple(map("".join, product("0123456789abcdef", repeat=4))), re.compile(r"[0-9a-f]+"), 16, 0),
    "github": (("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), re.compile(r"gh[pousr]_[A-Za-z0-9]+"), 40, 0),
    "npm": (("npm_",), re.compile(r"npm_[A-Za-z0-9]+"), 40, 0),
}
ORDER = list(KINDS)


@lru_cache(maxsize=1)
def keywords() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, (words, *_) in KINDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def checksum_holds(token: str) -> bool:
    """Tokens of these issuers end with the CRC-32 of their 30 random characters, as six digits to base 62."""
    body, digits = token[4:34], token[34:]
    value = zlib.crc32(body.encode())
    return digits == "".join(BASE62[value // 62**k % 62] for k in range(5, -1, -1))


def find_secrets(text: str | None) -> list[tuple[int, str, int]]:
    """(start, kind, end) of each secret, by start and then by kind, in code points.

    Matches of a kind don't overlap. A match that is too short is dropped, and so is what it covers.
    Null and empty texts hold none.
    """
    found, done = [], dict.fromkeys(KINDS, 0)
    lowered = (text or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    for last, (kind, length) in keywords().iter(lowered):
        start = last + 1 - length
        if start < done[kind]:
            continue
        _, pattern, least, group = KINDS[kind]
        if match := pattern.match(text, start):
            done[kind] = match.end()
            if len(match[group]) >= least and (kind not in ("github", "npm") or checksum_holds(match[0])):
                found.append((start, kind, match.end()))
    return sorted(found, key=lambda x: (x[0], ORDER.index(x[1])))


def joined(spans: list[tuple[int, str, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def scan_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans) for each document, whole texts.

    `spans` lists every secret as kind:start:end; `base_sha256` digests those of the first three kinds.
    """

    def scan(batch: pa.RecordBatch) -> dict:
        spans = [find_secrets(text) for text in batch.column(1).to_pylist()]
        base = [[x for x in found if x[1] in ORDER[:3]] for found in spans]
        counts = {f"n_{kind}": pa.array([sum(x[1] == kind for x in found) for found in base], pa.int64()) for kind in ORDER[:3]}
        digests = [hashlib.sha256(joined(found).encode()).hexdigest() for found in base]
        return {"doc_id": batch.column(0), **counts, "base_sha256": digests, "spans": pa.array(map(joined, spans), pa.string())}

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return map_texts(docs.select("doc_id", "text"), "text", scan, schema)
