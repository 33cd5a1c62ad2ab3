"""Built-in streaming jobs, based on the three processing patterns in ``tallyweir.streaming``."""
