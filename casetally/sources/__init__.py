"""Readers and writers for Parquet tables, spreadsheets and databases."""
