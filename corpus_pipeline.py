"""From raw documents to packed training sequences, one stage after the other.

Each stage takes all documents that the one before it kept, and is written as Parquet
before the next one reads it, so a lost executor costs one stage's work at most. Every
stage but the last returns the columns of the documents table. A stage that keeps one
document of several numbers the rows first, so that it neither needs IDs nor trusts them:
rows that repeat an ID, or have none, are documents like any other.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm import jobs, language
from roastline.llm.decontamination import find_contamination
from roastline.llm.exact_dedup import exact_duplicates
from roastline.llm.packing import pack_documents
from roastline.llm.simhash_dedup import simhash_components
from roastline.llm.storage import store
from roastline.session import checkpoint_root


def _unused(docs: DataFrame) -> str:
    """A name that no column of the documents has."""
    name = "row"
    while name in docs.columns:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents stored with a number for each row, and its column."""
    name = _unused(docs)
    return store(docs.withColumn(name, F.monotonically_increasing_id())), name


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without any letter."""
    prototypes = language.fit_prototypes(docs)
    if not prototypes:  # no document names its language, so there is nothing to compare with
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language.language_of(F.col("text"), prototypes)["lang"] != language.UNDETERMINED)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest original of each group of equal texts, then the smallest ID there is."""
    numbered, row = _numbered(docs)
    key = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col(row).alias("row"))
    found = exact_duplicates(numbered.select(key.alias("key"), "text"), "key")
    kept = found.where("kept").select(F.col("doc_id.row").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    numbered, row = _numbered(docs)
    found = simhash_components(numbered, shingle=3, distance=2, id_col=row)
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias(row))
    return numbered.join(kept, row, "left_semi").select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    row = _unused(docs)  # what is found depends on the text alone, so equal rows can share a key
    keyed = docs.withColumn(row, F.struct(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.xxhash64("text")))
    found = jobs.with_contamination(
        find_contamination(keyed, jobs.table(spark, sf_dir, "benchmark"), id_col=row))
    clean = found.where("NOT contaminated").select(F.col("doc_id").alias(row))
    return keyed.join(clean, row, "left_semi").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and give every piece its place in a sequence."""
    return pack_documents(docs, jobs.tokenizer_path(), jobs.SEQUENCE_TOKENS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``.

    The stages' tables are written to a new folder under the session's checkpoint folder.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = jobs.table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
