"""Structured Streaming forms of the dedup, arrival counts, alerts and matching."""
