"""Readers and writers for tables, landed files and intermediate results."""
