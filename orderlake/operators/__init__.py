"""Reusable DataFrame operators: deduplication, top-k, medians, connected components."""
