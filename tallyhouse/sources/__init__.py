"""Readers and writers: Parquet tables, CSV staging files, other file formats, JDBC."""
