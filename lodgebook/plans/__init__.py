"""Batch jobs.

Each job is called as ``job(spark, tables_dir)`` and returns a DataFrame. Jobs that persist data also take
``data_dir``, the directory described by ``DataFolder``. If it is omitted, they use a temporary directory that lasts
for the lifetime of the application. Each module has a ``*_sql`` counterpart with DuckDB reference queries for the tests.
"""
