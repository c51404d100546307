"""Preparation of text corpora for language-model training: clean, deduplicate, pack, write."""
