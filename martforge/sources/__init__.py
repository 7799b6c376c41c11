"""Readers and writers: Parquet tables and lakes, CSV exports, JDBC, paged feeds."""
