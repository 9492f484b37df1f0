"""Readers and writers: declared raw schemas, CSV files and published marts."""
