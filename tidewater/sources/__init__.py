"""Readers and writers: Parquet tables, text and CSV files, JSON payloads, topics, JDBC."""
