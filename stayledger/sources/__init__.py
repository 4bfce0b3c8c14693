"""Readers and writers for Parquet tables, snapshots, scratch tables, text exports and JDBC."""
