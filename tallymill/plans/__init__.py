"""Batch jobs. Each takes a SparkSession and the directory of the input tables and returns a DataFrame.

Jobs that write output take ``out_dir`` and store their tables in its subdirectories; without ``out_dir`` they use a new
directory under ``spark.checkpoint.dir``. The ``*_sql`` modules contain equivalent DuckDB queries, which the tests use
as a reference for the job results.
"""
