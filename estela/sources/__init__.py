"""Readers and writers: Parquet tables and logs, change topics, CSV, JDBC."""
