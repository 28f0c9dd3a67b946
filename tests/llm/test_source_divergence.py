"""Source audits and term counts against plain SQL and plain counting."""

import re
from collections import Counter

import duckdb
import pytest

from geopulse.llm import chunk_terms, queries
from geopulse.llm.source_divergence import audit_sources
from tests.compare import compare
from tests.conftest import data_dir


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_audit_equals_its_sql(spark, size):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir(size)}/documents.parquet')")
    equal, message = compare(queries.source_divergence(spark, data_dir(size)), con, queries.SOURCE_DIVERGENCE_SQL)
    assert equal, message


@pytest.mark.parametrize("least", [1, 3])
def test_terms_of_odd_documents_are_counted(documents, monkeypatch, least):
    monkeypatch.setattr(chunk_terms, "BLOCK_BYTES", 2000)
    rows = [(row.lang, row.source, row.text or "") for row in documents.collect()]
    groups, counts = chunk_terms.count_terms(documents.select("text", "lang", "source"), "lang", "source", least)
    named = {row.group: (row.lang, row.source) for row in groups.collect()}
    assert len(named) == groups.count() and set(named.values()) == {row[:2] for row in rows}
    found = {(*named[group], row.term): n for row in counts.collect() for group, n in row.n.items()}
    docs, occurrences = Counter(), Counter()
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        terms = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term) for term in terms]
        docs.update((lang, term) for term in set(terms))
        occurrences.update((lang, source, term) for term in terms)
    assert found == {key: n for key, n in occurrences.items() if docs[key[0], key[2]] >= least}


def test_no_documents_and_no_terms(spark, nothing):
    assert audit_sources(nothing).count() == 0
    bare = spark.createDataFrame([(None, "en", "a"), ("1 2 3", "en", "b"), ("", None, None)], "text string, lang string, source string")
    assert sorted(map(tuple, audit_sources(bare).collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
