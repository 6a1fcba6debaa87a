"""Operators for preparing training data from raw text: filtering, deduplication, scoring, tokenization and packing."""
