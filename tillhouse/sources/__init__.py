"""Readers for JSON endpoints, document collections, relational tables, CSV lookups and Parquet extracts."""
