"""Readers and writers: Parquet source tables, CSV, zip archives, stored pages, JSON reports."""
