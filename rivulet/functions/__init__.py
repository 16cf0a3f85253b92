"""Column expressions: tokenising, strict number parsing, time buckets, event text.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation on the executors and never call back into Python.
"""
