"""Queries on the offset table used by the exactly-once jobs."""
