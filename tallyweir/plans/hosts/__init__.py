"""Queries on the hosts that produce log lines."""
