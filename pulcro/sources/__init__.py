"""Readers for Parquet tables, delimited files and workbooks."""
