"""Operators for preparing large text corpora: de-duplication, packing, language and URL filters,
similarity search and tokenization."""
