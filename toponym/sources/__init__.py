"""Readers and writers: the Parquet tables, delimited text files and the report."""
