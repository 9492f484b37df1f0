"""Publishing and reading marts under a warehouse folder.

Every publish of the mart ``<root>/<name>`` writes a new version folder in it. Spark adds the
folder's ``_SUCCESS`` file once all of its data is in place, and readers take the newest
version that has one. So a mart can be rebuilt while it is read, a table that was read
earlier keeps its rows, and a publish that fails leaves the mart as it was. Old versions
stay until someone who knows that nobody reads them any more removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_DONE = "_SUCCESS"


def mart_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def new_version(root: str, name: str) -> str:
    """A folder for the next version of a mart; later ones sort after earlier ones."""
    return f"{mart_path(root, name)}/v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _newest_version(spark: SparkSession, root: str, name: str) -> str | None:
    context = spark.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(mart_path(root, name))
    files = folder.getFileSystem(context._jsc.hadoopConfiguration())
    versions = [s.getPath() for s in files.listStatus(folder)] if files.exists(folder) else []
    for version in sorted(versions, key=lambda v: v.getName(), reverse=True):
        if files.exists(context._jvm.org.apache.hadoop.fs.Path(version, _DONE)):
            return version.toString()
    return None


def has_mart(spark: SparkSession, root: str, name: str) -> bool:
    return _newest_version(spark, root, name) is not None


def current_version(spark: SparkSession, root: str, name: str) -> str:
    """The folder of the newest complete version of a mart."""
    version = _newest_version(spark, root, name)
    if version is None:
        raise FileNotFoundError(f"no complete version of the mart {mart_path(root, name)}")
    return version


def publish_table(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> str:
    """Make the rows of ``df`` the newest version of the mart ``name`` under ``root``.

    ``partition_by`` lays the table out by column values so later readers can
    prune partitions. Returns the version's folder.
    """
    path = new_version(root, name)
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read the newest version of a mart, whole or projected to ``columns``."""
    df = spark.read.format(fmt).load(current_version(spark, root, name))
    return df.select(*columns) if columns else df


def publish_and_reload(spark: SparkSession, df: DataFrame, root: str, name: str,
                       partition_by: list[str] | None = None) -> DataFrame:
    """Publish ``df`` as mart ``name`` and return the rows stored by this publish."""
    return spark.read.parquet(publish_table(df, root, name, partition_by=partition_by)).select(*df.columns)
