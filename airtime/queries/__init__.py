"""Entry points for all jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the input tables as ``<table>.parquet`` and is read-only. Queries that write data use their own
scratch lake inside the shared checkpoint directory. Each query group has equivalent reference SQL alongside it,
which the tests run in DuckDB.
"""
