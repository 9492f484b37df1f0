"""Intermediate tables on disk."""

from pyspark.sql import functions as F

from roastline.llm.storage import store


def test_a_stored_table_leaves_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        names = (files.apply(k).getName() for k in range(files.size()))
        return {name for name in names if name.startswith("shuffle_")}

    before = shuffled()
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    stored = store(counts)
    assert not shuffled() - before
    assert sorted(stored.collect()) == sorted(counts.collect())
