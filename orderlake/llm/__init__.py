"""Preparation of language-model training data: deduplication, archives, secret scans,
page text, packing, language identification, vector search and tokenization."""
