"""Preparation of text corpora for language-model training: deduplication, filtering, scanning and packing."""
