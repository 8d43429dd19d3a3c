"""Readers for the raw tables: Parquet, CSV exports and JSON documents."""
