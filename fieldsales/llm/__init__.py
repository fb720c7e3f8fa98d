"""Preparing text corpora for language-model training: cleaning, near-duplicates, packing, token files."""
