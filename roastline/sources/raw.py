"""Raw table readers with declared schemas (no inference)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastline.sources.schemas import RAW_SCHEMAS


def raw_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{source_dir.rstrip('/')}/{name}.{fmt}"


def read_raw(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw feed ``<source_dir>/<name>.<fmt>`` with its declared schema.

    Parquet scans prune columns and push filters down, so callers should select
    only what they use.
    """
    reader = spark.read.schema(RAW_SCHEMAS[name])
    path = raw_path(source_dir, name, fmt)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        from roastline.sources.csv_files import read_csv
        return read_csv(spark, path, RAW_SCHEMAS[name])
    return reader.format(fmt).load(path)
