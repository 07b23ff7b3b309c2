"""Readers: the raw-zone tables and the original file formats."""
