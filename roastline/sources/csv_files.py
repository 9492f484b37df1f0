"""Header CSV ingest and export that keep text exactly as it is.

Spark trims leading and trailing blanks when writing CSV unless told not to, and
an unquoted empty field stands for NULL. Both readers and writers here switch the
trimming off so padded names and blank emails survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_KEEP_TEXT = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "mode": "FAILFAST",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Load header CSV files with a declared schema.

    A UTF-8 byte-order mark at the start of a file sits on the header line, which is
    skipped, so it never reaches a column name or value. Padding is kept, the text
    ``None`` stays text, and an unquoted empty field is NULL.
    """
    reader = spark.read.schema(schema)
    for key, value in _KEEP_TEXT.items():
        reader = reader.option(key, value)
    return reader.option("multiLine", "false").csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of header CSV files, replacing earlier output.

    No index column is added, text is not trimmed, NULL is written as an empty
    unquoted field, dates as yyyy-MM-dd and decimals with their scale.
    """
    writer = df.write.mode(mode)
    for key, value in _KEEP_TEXT.items():
        if key != "mode":
            writer = writer.option(key, value)
    writer.option("quoteAll", "false").csv(path)
