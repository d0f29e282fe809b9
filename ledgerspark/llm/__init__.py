"""Preparing text corpora for language-model training: identify, deduplicate, mask, mix and encode documents."""
