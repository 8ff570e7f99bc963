"""Structured Streaming jobs that incrementally update tables as Parquet files arrive in the input tables' folders.

Each job processes the available files, stops and returns its table. Rerun it with the same ``out_dir`` to ingest new
files or to resume after a failure.
"""
