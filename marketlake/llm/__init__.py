"""Operators that prepare text corpora for model training: dedup, filters, mixing, tokens, sharding."""
