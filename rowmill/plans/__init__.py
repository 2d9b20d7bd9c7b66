"""Predefined queries and jobs over a directory of input tables.

Each takes a SparkSession and the data directory and returns a DataFrame. Those that write tables or
streaming checkpoints also take a `work_dir`; see `rowmill.sources.folders.resolve_work_folder`.
"""
