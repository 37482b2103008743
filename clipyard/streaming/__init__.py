"""Structured Streaming jobs.

Each job processes all available input in micro-batches and then returns its output table. Rerun it with the
same `output_dir` to resume from the checkpoint or ingest new files, with exactly-once results.
The `_sql` modules define the expected final tables in DuckDB SQL, which the tests use as a reference.
"""
