"""Readers and writers: tables, delimited and JSON lines, CSV files, whole files."""
