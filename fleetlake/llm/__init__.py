"""Operators for preparing text corpora: deduplication, packing, tokenizing, search and scoring."""
