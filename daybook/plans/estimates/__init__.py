"""Approximate results: sketches of very large tables, and predictions."""
