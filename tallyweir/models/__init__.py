"""Models trained on log records. Records are aggregated to counts in Spark before training."""
