"""Queries on the words in text records."""
