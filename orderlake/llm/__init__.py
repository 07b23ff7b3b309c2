"""Preparation of language-model training data: scoring, tokenizing, deduplicating, filtering and mixing text corpora on Spark."""
