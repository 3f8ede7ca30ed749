"""Incremental updates and maintenance of stored silver tables without a full rebuild."""
