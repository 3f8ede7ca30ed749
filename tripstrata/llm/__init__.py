"""Text preparation for LLM training: filtering, deduplication, redaction, data mixing, tokenization and search.

Nothing else in the library imports this package.
"""
