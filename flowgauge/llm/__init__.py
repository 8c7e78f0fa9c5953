"""Preparing text corpora for language-model training: cleaning, deduplicating, scanning, mixing and packing."""
