"""Join helpers: broadcast only sides whose size has been checked, and split large ones by size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSION_BYTES = 16 << 20
TASK_BYTES = 8 << 20
UNKNOWN_BYTES = 1 << 60


def broadcast_if_bounded(df: DataFrame, max_bytes: int = DIMENSION_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when the files it reads are small enough.

    The size is the optimizer's, from the files as they are now, so no job runs for it. A
    larger table, or one of unknown size, is returned unmarked: Spark then falls back to a
    shuffled join, or broadcasts the side at run time if it turns out small.
    """
    return F.broadcast(df) if _estimated_bytes(df) <= max_bytes else df


def _estimated_bytes(df: DataFrame) -> int:
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def split_by_size(tables: list[DataFrame], key: str, task_bytes: int = TASK_BYTES) -> list[DataFrame]:
    """Hash all ``tables`` by ``key`` into as many partitions as their files need.

    A task then sorts and counts a bounded number of rows, however large the tables are. Where
    the session's own number of shuffle partitions is enough, or a size is unknown, the tables
    are returned as they are. Rows without a key all go to one task, so filter them out.
    """
    size = sum(map(_estimated_bytes, tables))
    tasks = -(-size // task_bytes)
    if size >= UNKNOWN_BYTES or tasks <= int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return tables
    return [table.repartition(tasks, key) for table in tables]


def split_by_keys(df: DataFrame, *keys: str, task_bytes: int = TASK_BYTES) -> DataFrame:
    """Hash ``df`` by ``keys`` into as many partitions as the files behind it need.

    For groups that are nearly as many as the rows: a task then holds a bounded number of them,
    however large the tables are. Joined tables count with their files, not with the optimizer's
    guess for the join. As in ``split_by_size``, small tables and unknown sizes stay as they are.
    """
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    size = sum(int(leaves.apply(k).stats().sizeInBytes()) for k in range(leaves.size()))
    tasks = -(-size // task_bytes)
    if size >= UNKNOWN_BYTES or tasks <= int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df
    return df.repartition(tasks, *keys)
