"""Operators for preparing text corpora: cleaning, deduplication, tokens and packing."""
