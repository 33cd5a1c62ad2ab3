"""Queries on consumer groups and their offset commits."""
