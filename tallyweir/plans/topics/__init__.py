"""Payload-agnostic queries on topics and partitions."""
