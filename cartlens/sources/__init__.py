"""Readers and writers: Parquet tables, delivered CSV lines, stored tables and models."""
