"""From raw documents to training sequences.

Five stages: drop texts in no known language, keep one document of each group
of near duplicates, cut repeated passages, mix the sources to their weights,
and pack what remains into sequences.  Each stage takes and returns a table
with the columns of ``documents``; the last returns the packed pieces.  Every
stage is written to the shared folder, so a later one never repeats it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunwind.llm import language, mixture, near_duplicates, packing, repeated_passages
from sunwind.llm.common import beside, stored
from sunwind.llm.queries import CURRICULUM
from sunwind.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``dropped``; rows without an id stay."""
    dropped = beside(stored(dropped.select("doc_id").distinct(), name))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def _with_text(docs: DataFrame) -> DataFrame:
    """Bring ``n_chars`` in line with a changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the language model rejects.  Rows of one id go only if all are rejected."""
    found = language.identify_language(docs, language.train_language_model(docs))
    return _without(docs, found.groupBy("doc_id").agg(F.min("rejected").alias("all")).where("all"), "rejected")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group that is at least 80% alike in five-word shingles."""
    groups = near_duplicates.similar_components(docs, n=5, percent=80)
    kept = _without(docs, groups.where("doc_id != component_id"), "duplicates")
    return kept.dropDuplicates(["doc_id", "text"])


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that occur elsewhere, and drop documents of which nothing is left."""
    # The other columns travel as one, as their names may be those of the counts.
    rest = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("_rest")
    cut = repeated_passages.remove_repeats(docs.select("doc_id", "text", rest), length=50, carry=["_rest"], keep_layout=True)
    left = cut.where("n_removed = 0 or n_removed < n_words").select("doc_id", F.col("kept").alias("text"), "_rest.*")
    return _with_text(left.select(*docs.columns))


def mixed_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks, in the order of the curriculum.

    Rows are told apart by a digest of id, source and text, as several may lack an id.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "source", "text"))
    mix = mixture.mix_sources(rows, key="_row", schedules=CURRICULUM).select("_row", "taken", "size", "positions")
    return _with_text(mixture.take_mixture(rows, stored(mix, "mixture"), key="_row").drop("_row"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents in sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("repeated passages", without_repeated_passages),
    ("mixture", mixed_to_weights),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
