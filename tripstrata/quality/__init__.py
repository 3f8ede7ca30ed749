"""Data quality checks for trips: validation, reconciliation, profiling, delivery monitoring and taximeter audits."""
