"""Readers and writers: Parquet source tables, CSV files, the star store and JDBC."""
