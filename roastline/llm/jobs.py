"""The operators with production settings, each applied to a whole table of a folder.

Every job takes ``(spark, source_dir)``, reads Parquet tables such as
``<source_dir>/documents.parquet`` and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastline.llm import language
from roastline.llm.alignment import alignment_scores
from roastline.llm.decontamination import find_contamination
from roastline.llm.exact_dedup import exact_duplicates
from roastline.llm.main_text import extract_main_text
from roastline.llm.manifest import fold, merkle_manifest, row_digest, siblings
from roastline.llm.packing import pack_documents
from roastline.llm.passage_dedup import repeated_passages
from roastline.llm.personal_data import KINDS, find_personal_data
from roastline.llm.quality import quality_scores
from roastline.llm.simhash_dedup import simhash_components
from roastline.llm.substring_dedup import repeated_strings
from roastline.llm.toxicity import fit_toxicity, toxicity_of

SEQUENCE_TOKENS = 1024


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept out of training, by the checksum of its ID."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces with their places in sequences of 1024 tokens."""
    return pack_documents(table(spark, source_dir, "documents"), tokenizer_path(), SEQUENCE_TOKENS)


def exact_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, which one stays of those with the same text."""
    found = exact_duplicates(table(spark, source_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document, how many of its words are in passages of benchmark items."""
    return with_contamination(find_contamination(
        table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark")))


def with_contamination(found: DataFrame) -> DataFrame:
    """Counts, a digest of the items, and the verdict: a twentieth of the words or more."""
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return found.withColumn("n_hit", hit).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near-duplicates."""
    found = simhash_components(table(spark, source_dir, "documents"), shingle=3, distance=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's language, learned from those that are not held out."""
    docs = table(spark, source_dir, "documents").withColumn("held_out", held_out(5, 0))
    prototypes = language.fit_prototypes(docs.where(~F.col("held_out")))
    return docs.withColumn("guess", language.language_of(F.col("text"), prototypes)).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity and toxic spans, learned from labels not held out."""
    docs = table(spark, source_dir, "documents").withColumn("held_out", held_out(4, 2))
    model = fit_toxicity(docs, table(spark, source_dir, "labels").where(~held_out(4, 2)))
    found = docs.select("doc_id", "held_out", toxicity_of(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score",
                        (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.spans")


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's personal data: counts and a digest of fixed forms, and all spans."""
    found = find_personal_data(table(spark, source_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("spans", lambda s: ~s["learned"])
    kinds = F.transform(fixed, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def near_duplicate_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of 50 words or more that resemble one in another document."""
    return repeated_passages(table(spark, source_dir, "documents"), min_words=50, similarity=0.8)


def repeated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the strings of 400 bytes that occur more than once."""
    found = repeated_strings(table(spark, source_dir, "documents"), min_bytes=400)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, x: n + x["end"] - x["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"),
                        F.size("spans").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"), (F.size("spans") > 0).alias("repeats"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality, from its text and the record of its source.

    Documents carry no path, so a source's sections are its languages. A quarter of the
    labels is held out.
    """
    docs = table(spark, source_dir, "documents").select("doc_id", "text", "source", "lang")
    labels = table(spark, source_dir, "labels").where(~held_out(4, 2)).select("doc_id", "quality")
    found = quality_scores(docs, docs.join(labels, "doc_id"), ["source", "lang"])
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "score",
                        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence", "site_share")


def token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the byte-level and the sentence-piece tokens of every document overlap."""
    return alignment_scores(table(spark, source_dir, "documents"), tokenizer_path(),
                            os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def dataset_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in the dataset's Merkle tree, and whether its path leads to the root.

    To show that the manifest notices changes, the length recorded for about a seventh of the
    documents is raised by one before their path is followed.
    """
    docs = table(spark, source_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    altered = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = docs.select("doc_id", "lang", leaf(F.col("n_chars")).alias("leaf"),
                         F.when(altered, leaf(F.col("n_chars") + 1)).alias("altered"))
    folded = fold(F.coalesce("altered", "leaf"), F.col("path"))
    return merkle_manifest(leaves).withColumn("folded_root", folded).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("path")), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(table(spark, source_dir, "pages")).select(
        "page_id", "url", "text", F.char_length("text").cast("bigint").alias("n_chars"), "n_template")
