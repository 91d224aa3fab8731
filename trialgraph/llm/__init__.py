"""Operators for text corpora: deduplication, language, decontamination, tokens, sharding, chat."""
