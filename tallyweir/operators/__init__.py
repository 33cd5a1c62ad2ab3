"""DataFrame transformations that work on both stored tables and micro-batches."""
