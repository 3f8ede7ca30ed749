"""Audits of raw CSV deliveries, and loaders for those that the standard daily load would reject or parse incorrectly."""
