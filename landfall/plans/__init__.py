"""End-to-end jobs, each a function that takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the raw inputs as Parquet tables; see the README for details. Each plan runs
in an isolated ``Workspace``, so it is safe to rerun. The companion ``*_sql.py`` modules define
equivalent DuckDB queries, which the tests use as reference results.
"""
