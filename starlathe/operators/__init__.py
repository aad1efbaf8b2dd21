"""Reusable DataFrame operators: deduplication, upserts, keys, lookups, sinks, loads and checks."""
