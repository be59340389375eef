"""Readers and writers for Parquet tables, CSV exports, rating files and model directories."""
