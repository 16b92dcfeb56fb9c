"""Named queries over a directory of table extracts.

Each query takes a SparkSession and that directory, and returns a DataFrame. Queries that write data
compute their result from what they wrote. Output goes under `out_dir` if provided, otherwise to a
new directory under `spark.checkpoint.dir`. The extracts are never modified.

The `*_sql` modules hold equivalent DuckDB queries, which the tests use as a reference.
"""
