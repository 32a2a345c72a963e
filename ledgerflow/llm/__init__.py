"""Preparing text corpora for language-model training: dedup, filters, mixing, scoring, packing."""
