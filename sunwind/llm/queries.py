"""Corpus queries over a lake folder, each with the settings it runs with in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwind.llm import (
    fingerprints,
    html_text,
    language,
    manifest,
    mixture,
    near_duplicates,
    nearest,
    packing,
    quality,
    repeated_passages,
    sharding,
    toxicity,
)
from sunwind.llm.common import checksum_class
from sunwind.sources.tables import read_table


def document_languages(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones.

    ``held_out`` marks the documents that took no part in training.
    """
    docs = read_table(spark, lake_dir, "documents").select("doc_id", "text", "lang")
    held_out = checksum_class(F.col("doc_id"), 4) == 2
    model = language.train_language_model(docs.where(~held_out))
    found = language.identify_language(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicate_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles are at least 85% alike."""
    docs = read_table(spark, lake_dir, "documents").select("doc_id", "text")
    return near_duplicates.similar_components(docs, n=4, percent=85)


def documents_without_repeats(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every document less its passages of 35 words and more that occur elsewhere, as a digest of what is kept."""
    docs = read_table(spark, lake_dir, "documents").select("doc_id", "text")
    kept = repeated_passages.remove_repeats(docs, length=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


#: Web-like sources fade, reference-like ones grow, the rest stay level.
CURRICULUM = (((0.0, 1.5), (1.0, 0.5)), ((0.0, 0.5), (1.0, 1.5)), mixture.STEADY)


def source_mixture(spark: SparkSession, lake_dir: str) -> DataFrame:
    """What a mix of all sources by the weights 3, 1 and 2 takes of each document, and when."""
    docs = read_table(spark, lake_dir, "documents").select("doc_id", "source", "text")
    return mixture.mix_sources(docs, schedules=CURRICULUM)


def packed_sequences(spark: SparkSession, lake_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens; the tokenizer file lies in the folder ``TOKENIZER_DIR`` names."""
    docs = read_table(spark, lake_dir, "documents").select("doc_id", "text")
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def document_quality(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    described = quality.describe(read_table(spark, lake_dir, "documents").select("doc_id", "text"))
    held_out = checksum_class(F.col("doc_id"), 5) == 0
    model = quality.train_quality_model(described, read_table(spark, lake_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return quality.score_quality(described, model).select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_toxicity(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, lake_dir, "documents").select("doc_id", "text")
    held_out = checksum_class(F.col("doc_id"), 4) == 2
    scored = toxicity.score_toxicity(docs, read_table(spark, lake_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def document_fingerprints(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how they stand up to replacing half of the text."""
    return fingerprints.compare_with_edits(read_table(spark, lake_dir, "documents").select("doc_id", "text"))


def nearest_embeddings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return nearest.top_products(read_table(spark, lake_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, lake_dir, "pages").select("page_id", "url", "html"))


def document_shards(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every document's place in 24 shards by its id, and its shard if there were 25."""
    text = F.col("text").cast("binary")
    docs = read_table(spark, lake_dir, "documents").select(
        "doc_id", (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).alias("text_crc32"), F.lit("key").alias("law"),
    )
    return sharding.assign_shards(docs, "doc_id", 24)


def verified_documents(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Every document's proof in the manifest, tried on a copy in which the capitals of some texts were lost."""
    docs = read_table(spark, lake_dir, "documents")
    values = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    altered = manifest.row_digest([*values[:-1], F.translate("text", capitals, capitals.lower())])
    leaves = docs.select("doc_id", "source", manifest.row_digest(values).alias("digest"),
                         F.when(checksum_class(F.col("doc_id"), 5) == 0, altered).alias("altered"))
    proven = manifest.build_manifest(leaves, "source", "doc_id")
    found = manifest.folded(F.coalesce("altered", "digest"), F.col("proof"))
    out = proven.select("doc_id", F.col("digest").alias("leaf"), "subroot", "root",
                        manifest.proof_digest(F.col("proof")).alias("proof_sha256"), found.alias("folded_root"))
    return out.withColumn("verified", F.col("folded_root") == F.col("root"))
