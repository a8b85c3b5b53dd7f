"""Preparing text corpora for language-model training: filters, deduplication, scoring, sharding and packing."""
