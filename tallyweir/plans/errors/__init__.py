"""Queries on per-minute ERROR counts."""
