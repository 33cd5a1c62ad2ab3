"""Restart-safe counting and monitoring of partitioned text and log streams on PySpark."""
