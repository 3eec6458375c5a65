"""Readers and writers: Parquet tables, day partitions, catalog pages and JDBC."""
