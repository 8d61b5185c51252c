"""Reusable DataFrame operators: validation, deduplication, joins, upserts, checks."""
