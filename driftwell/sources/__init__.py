"""Readers and writers for tables, intermediate CSV datasets and sensor files."""
