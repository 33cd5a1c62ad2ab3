"""Queries on log structure, message content and ingestion delay."""
