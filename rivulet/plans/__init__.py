"""Jobs over the click-stream and message-log tables.

Each job is a function ``(spark, base_dir) -> DataFrame`` that reads the tables
it needs from ``base_dir`` and returns its result.  Where a job's result can be
stated in SQL, the module keeps that SQL beside it as a constant; the tests run
it on DuckDB over the same files and compare.
"""
