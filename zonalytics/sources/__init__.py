"""Readers and writers: Parquet tables, raw export lines, polygons, bundles."""
