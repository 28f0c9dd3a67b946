"""Preparing text corpora for training language models: filtering, near copies, mixing, sharding."""
