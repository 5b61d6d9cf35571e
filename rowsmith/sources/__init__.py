"""Readers and writers: declared-schema tables, XML dump lines, published Parquet."""
