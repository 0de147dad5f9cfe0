"""Batch retrieval over a migrated corpus: takes a DataFrame of questions and returns their hits."""
