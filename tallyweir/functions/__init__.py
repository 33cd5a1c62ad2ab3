"""Column expressions. All use Spark's built-in functions, so they run in generated JVM code.

Streaming jobs rebuild their plans for every batch, and each Column API call is a round trip to the JVM. These
functions therefore take a column name or SQL expression string and build a single expression from it.
"""
