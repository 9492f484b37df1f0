"""Land the ad-exposure log into the exposure mart as files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastline.operators.cleaning import clean_exposures
from roastline.operators.marts import exposures_fact
from roastline.operators.staging import stg_offer_exposures
from roastline.sources.schemas import EXPOSURE_LOG


def exposure_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Streaming read of raw exposure files with the declared schema, staged."""
    raw = (spark.readStream.schema(EXPOSURE_LOG)
                .option("maxFilesPerTrigger", max_files_per_trigger)
                .parquet(source_dir))
    return exposures_fact(clean_exposures(stg_offer_exposures(raw)))


def land_exposures(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int = 1000, available_now: bool = True,
                   max_batches: int | None = None) -> None:
    """Append each arriving exposure row exactly once to the Parquet mart at ``sink_dir``.

    The file sink commits a batch's files and its log entry together, and the
    checkpoint records which source files are done, so a stop at any point followed
    by a restart neither loses nor repeats rows. Late rows are appended like any
    other (there is no watermark: nothing is aggregated). ``max_batches`` stops the
    query after that many micro-batches, for a controlled stop.
    """
    stream = exposure_stream(spark, source_dir, max_files_per_trigger)
    writer = (stream.writeStream.format("parquet").option("path", sink_dir)
                    .option("checkpointLocation", checkpoint_dir).outputMode("append"))
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if max_batches is None:
        query.awaitTermination()
        return
    import time
    while query.isActive and len(query.recentProgress) < max_batches:
        time.sleep(0.2)
    query.stop()
