"""Readers and writers for workbooks, CSV files, Parquet tables and relational databases."""
