"""Jobs bound to the raw tables: each function takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table (``access_log.parquet`` and so on). Module-level
``*_SQL`` constants state, in DuckDB SQL over the same tables, what a job returns; the test
suite compares both.
"""
