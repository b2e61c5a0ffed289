"""Readers and writers for input datasets, partitioned tables, CSV files and streaming feeds."""
