"""Readers and writers for trip files, zone data, Parquet tables and relational databases."""
