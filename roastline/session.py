"""Session helpers: a configured SparkSession and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "roastline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    On a cluster, pass no master and let spark-submit decide; size
    ``shuffle_partitions`` to the data (about 128-256 MB of shuffle per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_root(spark: SparkSession) -> str:
    """The cluster's shared table folder (``spark.sql.warehouse.dir``)."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting always wins. Only when it is unset (a bare local session)
    is a folder under the warehouse used, and registered with the context. A cluster
    without the setting is refused, as its executors may not share that folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or \
        spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        root = configured.rstrip("/")
    elif not spark.sparkContext.master.startswith("local") and spark.sparkContext.getCheckpointDir() is None:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    else:
        root = warehouse_root(spark) + "/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def dataset_tag(source_dir: str) -> str:
    """A stable folder name for outputs derived from one source folder."""
    clean = source_dir.rstrip("/")
    digest = hashlib.sha1(clean.encode("utf-8")).hexdigest()[:10]
    base = os.path.basename(clean) or "root"
    safe = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in base)
    return f"{safe}-{digest}"


def output_root(spark: SparkSession, source_dir: str) -> str:
    """Folder under the warehouse holding the marts built from ``source_dir``."""
    return f"{warehouse_root(spark)}/roastline/{dataset_tag(source_dir)}"


def state_root(spark: SparkSession, source_dir: str) -> str:
    """Folder under the checkpoint root holding stream progress for ``source_dir``."""
    return f"{checkpoint_root(spark)}/roastline/{dataset_tag(source_dir)}"


def materialize(df):
    """Cut lineage: write ``df`` once to the shared checkpoint folder and read it back.

    Used where one intermediate table feeds several branches of a plan, so it is
    computed once, and survives executor loss without recomputation.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
