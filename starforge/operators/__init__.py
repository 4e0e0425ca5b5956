"""Reusable DataFrame operators: cleaning, dedup and merges, joins, keys, aggregates, checks."""
