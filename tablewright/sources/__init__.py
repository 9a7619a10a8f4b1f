"""Readers and writers for files, SQL databases, catalog tables and keyed tables."""
