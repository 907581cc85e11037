"""Preparing text corpora for language-model training: archives, tokens, duplicates, quality."""
