"""Whole jobs and the named queries over the Parquet tables."""
