"""Preparing text and vectors for model training: dedup, filtering, tokens, packing and search."""
