"""Text folding and Java-style splitting as Spark column expressions."""

from __future__ import annotations

import functools
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_ASCII = r"[^\x00-\x7F]"


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


@functools.lru_cache(maxsize=1)
def ascii_fold_table() -> tuple[str, str]:
    """(source, target) strings for ``translate``, derived from Unicode data.

    Canonical decomposition (NFD) followed by deletion of every non-ASCII
    character leaves at most one ASCII character per code point. This table
    maps each code point that leaves one to that character; every other
    non-ASCII code point is removed afterwards by a regular expression.
    """
    src, dst = [], []
    for cp in range(0x80, 0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        kept = [c for c in unicodedata.normalize("NFD", ch) if ord(c) < 0x80]
        if len(kept) == 1:
            src.append(ch)
            dst.append(kept[0])
    return "".join(src), "".join(dst)


def fold_ascii(text) -> Column:
    """Canonical decomposition, then every non-ASCII character deleted.

    ``Café`` becomes ``Cafe``; ``ß``, ``ø``, ``Ł`` and emoji vanish. NULL stays NULL.
    """
    src, dst = ascii_fold_table()
    return F.regexp_replace(F.translate(_c(text), src, dst), _NON_ASCII, "")


def fold_lower_ascii(text) -> Column:
    """:func:`fold_ascii`, then lower-cased."""
    return F.lower(fold_ascii(text))


def split_drop_trailing(text, sep: str) -> Column:
    """Split on every occurrence of a one-character separator, Java ``String.split`` style.

    Leading and inner empty pieces stay, trailing empty pieces are dropped; an
    empty string gives one empty piece and a non-empty string made only of
    separators gives an empty list. NULL stays NULL.
    """
    text = _c(text)
    escaped = {" ": " ", "\t": "\\t"}.get(sep)
    if escaped is None:
        raise ValueError("only space and tab separators are supported")
    stripped = F.regexp_replace(text, f"{escaped}+\\z", "")
    return (
        F.when(text.isNull(), F.lit(None).cast("array<string>"))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, escaped, -1))
    )


def space_tokens(text) -> Column:
    """Tokens of a text split on single spaces (see :func:`split_drop_trailing`)."""
    return split_drop_trailing(text, " ")


def tab_fields_drop_trailing(line) -> Column:
    """Tab-separated fields with trailing empty fields dropped."""
    return split_drop_trailing(line, "\t")


def tab_fields(line) -> Column:
    """Tab-separated fields, every empty field kept (including trailing ones)."""
    return F.split(_c(line), "\\t", -1)


def strip_one_cr(line) -> Column:
    """The line without one trailing carriage return, if it has one."""
    return F.regexp_replace(_c(line), "\\r\\z", "")
