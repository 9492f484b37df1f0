"""Column-level helpers built from Spark's native functions (no Python UDFs)."""
