"""Three kinds of streaming job, which differ in how they track progress.

``views`` uses a Spark checkpoint, ``at_least_once`` commits consumer group offsets after writing the
output, and ``exactly_once`` commits offsets atomically with the results.
"""
