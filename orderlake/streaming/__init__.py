"""Structured Streaming over arrived order files: sources and replay-safe jobs."""
