"""Readers and writers for tables, files, the catalog, databases and crash-safe outputs."""
