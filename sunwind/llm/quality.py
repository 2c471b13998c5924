"""Text quality from counts over the whole text, scored by a sparse rule ensemble."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwind.llm.common import bounded_sample, stored
from sunwind.llm.rules import RuleEnsemble, fit_rules


def text_statistics(text: Column) -> dict[str, Column]:
    """Numbers that describe a whole text; all 0 for a null or empty one."""
    body = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(body, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    chars = F.greatest(F.length(body), F.lit(1))
    n_words = F.greatest(F.size(words), F.lit(1))
    per_char = {"capitals": r"\p{Lu}", "digits": "[0-9]", "points": r"[.,;:]", "symbols": r"[^\p{L}\p{N}\s.,;:]"}
    return {
        "words": F.size(words).cast("double"),
        "word_length": F.length(body) / n_words,
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "lines": F.regexp_count(body, F.lit("\n")) / n_words,
        **{name: F.regexp_count(body, F.lit(pattern)) / chars for name, pattern in per_char.items()},
    }


def describe(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key`` and the statistics of every document, as a stored table, so that texts are read once."""
    return stored(docs.select(key, *[c.alias(n) for n, c in text_statistics(F.col(text)).items()]), "statistics")


def train_quality_model(described: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", most: int = 20_000) -> RuleEnsemble:
    """Fit on a sample of about ``most`` rows of ``described`` at most that have a label of 0 or 1."""
    columns = [c for c in described.columns if c != key]
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("_label"))
    rows = bounded_sample(known, key, most).join(described, key).select(key, "_label", *columns).toPandas()
    rows = rows.sort_values([key, "_label", *columns])
    values = rows[columns].to_numpy(np.float64).reshape(-1, len(columns))
    return fit_rules(values, rows["_label"].to_numpy(np.float64), columns)


def score_quality(described: DataFrame, model: RuleEnsemble, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score``, the probability of good quality, of every described document."""
    return described.select(key, model.score().alias("score"))
