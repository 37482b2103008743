"""Batch jobs.

A job takes `(spark, data_dir)`, reads the site's tables from `data_dir` and returns a DataFrame. Jobs that
write tables also take an `output_dir`, which defaults to a new directory under `spark.checkpoint.dir`.
Each module has a companion `_sql` module with DuckDB reference queries that the tests compare its results against.
"""
