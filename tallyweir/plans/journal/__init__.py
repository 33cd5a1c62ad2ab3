"""Queries on the journal of offset ranges processed by jobs."""
