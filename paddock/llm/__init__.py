"""Preparation of text corpora for model training: cleaning, deduplication, scoring, packing."""
