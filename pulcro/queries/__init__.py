"""Predefined jobs and reports over a folder of help-desk tables.

Each takes a Spark session and that folder, and returns a DataFrame. Jobs that write also take an
``output_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. Each ``*_sql`` module
holds DuckDB reference queries for its sibling module, as an independent check for the tests.
"""
