"""Whole jobs over a folder of raw tables: each function takes (spark, source_dir)."""
