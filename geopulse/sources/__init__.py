"""Readers: Parquet tables, delivered text lines, line validators and the word-list lexicon."""
