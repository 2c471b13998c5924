"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is the average of one learned vector per character pair and triple,
found by hashing.  A linear layer turns the average into one score per
language.  Both are trained together by stochastic gradient descent.  As the
layers are linear, the trained model folds into one table of scores per hash
slot, and a prediction is a sum over that table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sunwind.llm.common import bounded_sample

UNDETERMINED = "und"
_NOT_LETTERS = re.compile(r"[\W\d_]+")
_EVIDENCE = 10  # calibration texts that a rejection floor must rest on
_PIECE = 1 << 20  # characters hashed at a time, so that memory doesn't follow a text's length


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds one row of language scores per hash slot.

    ``sharpness`` scales mean scores into calibrated probabilities.  A
    prediction whose probability is below ``floor`` is rejected: among
    calibration texts, such predictions were more often wrong than right.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    sharpness: float
    floor: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, probability, and whether the text is rejected."""
        scores, n = np.zeros(len(self.languages)), 0
        letters = plain_letters(text)
        if letters is None or not self.languages:
            return UNDETERMINED, 0.0, True
        for start in range(0, len(letters), _PIECE):
            slots = subword_slots(letters[start : start + _PIECE + 2], len(self.table))
            scores += self.table[slots].sum(axis=0, dtype=np.float64)
            n += len(slots)
        chances = softmax(self.sharpness * scores / max(1, n))
        best = int(chances.argmax())
        return self.languages[best], float(chances[best]), bool(chances[best] < self.floor)


def plain_letters(text: str | None) -> str | None:
    """The text in lower case with one space for all that isn't a letter; null without a letter."""
    letters = _NOT_LETTERS.sub(" ", (text or "").lower())
    return f" {letters.strip()} " if any(map(str.isalpha, letters)) else None


def subword_slots(letters: str, slots: int) -> np.ndarray:
    """Hash slots of all pairs and triples of neighbouring characters."""
    codes = np.frombuffer(letters.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA77)
    triples = (pairs[:-1] ^ (pairs[:-1] >> np.uint32(15))) * np.uint32(0xC2B2AE3D) + codes[2:] * np.uint32(0x27D4EB2F)
    hashes = np.concatenate([pairs, triples])
    return (hashes ^ (hashes >> np.uint32(16))) * np.uint32(0x7FEB352D) >> np.uint32(8) & np.uint32(slots - 1)


def softmax(scores: np.ndarray) -> np.ndarray:
    grown = np.exp(scores - scores.max())
    return grown / grown.sum()


def train_language_model(
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    most: int = 6000,
    slots: int = 1 << 15,
    width: int = 16,
    epochs: int = 4,
    seed: int = 7,
) -> LanguageModel:
    """Learn from a sample of at most about ``most`` labelled rows.

    Rows without text, letters or language are ignored.  ``slots`` must be a
    power of two.  A fifth of the sample calibrates probabilities and the
    rejection floor and takes no part in the descent.  Without usable rows
    the model rejects every text.
    """
    known = labelled.where(labelled[lang].isNotNull())
    rows = bounded_sample(known, key, most).select(key, text, lang).collect()
    rng = np.random.default_rng(seed)
    examples = []
    for _, body, name in sorted(rows, key=lambda r: (str(r[0]), r[2], r[1] or "")):
        letters = plain_letters(body)
        if letters is not None:
            start = int(rng.integers(0, max(1, len(letters) - 40)))
            # A short passage beside the whole text teaches the model to judge short texts too.
            examples.append((letters, letters[start : start + int(rng.integers(40, 400))], name))
    languages = tuple(sorted({name for *_, name in examples}))
    if not languages:
        return LanguageModel((), np.zeros((slots, 0), np.float32), 1.0, 1.0)

    number = {name: i for i, name in enumerate(languages)}
    held = [i % 5 == 4 for i in range(len(examples))]
    taught = [(s, number[n]) for (whole, part, n), out in zip(examples, held) if not out for s in (whole, part)]
    bags = [(*np.unique(subword_slots(s, slots), return_counts=True), y) for s, y in taught]
    vectors = rng.normal(0, 0.1, (slots, width)).astype(np.float32)
    layer = np.zeros((width, len(languages)), np.float32)
    for epoch in range(epochs):
        rate = 2.0 * (1 - epoch / epochs)
        for i in rng.permutation(len(bags)):
            found, counts, y = bags[i]
            shares = (counts / counts.sum()).astype(np.float32)
            mean = shares @ vectors[found]
            error = softmax(mean @ layer)
            error[y] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            vectors[found] -= rate * 10 * shares[:, None] * back
    table = np.ascontiguousarray(vectors @ layer, dtype=np.float32)
    tests = [(whole, number[n]) for (whole, _, n), out in zip(examples, held) if out]
    return LanguageModel(languages, table, *_calibrated(table, tests or taught))


def _calibrated(table: np.ndarray, tests: list[tuple[str, int]]) -> tuple[float, float]:
    """The sharpness of least log loss, and the probability below which errors outnumber hits."""
    means = np.array([table[subword_slots(s, len(table))].mean(axis=0) for s, _ in tests])
    truth = np.array([y for _, y in tests])

    def chances(sharpness: float) -> np.ndarray:
        grown = np.exp(sharpness * (means - means.max(axis=1, keepdims=True)))
        return grown / grown.sum(axis=1, keepdims=True)

    rows = np.arange(len(tests))
    sharpness = min((0.25, 0.5, 1.0, 2.0, 4.0), key=lambda s: -np.log(chances(s)[rows, truth] + 1e-9).mean())
    final = chances(sharpness)
    order = np.argsort(final.max(axis=1))
    balance = np.cumsum(np.where(final.argmax(axis=1) == truth, 1, -1)[order])
    wrong = np.nonzero((balance < 0) & (rows >= _EVIDENCE))[0]
    return sharpness, float(final.max(axis=1)[order[wrong[-1]]]) if len(wrong) else 0.0


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row per document: ``key``, ``lang_pred``, ``score`` and ``rejected``.

    Every text is read whole.  A null text and a text without a letter give
    ``und`` with score 0 and are rejected.  Repeated rows each get a row.
    """
    key_type = docs.select(key).schema[0]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(body.as_py()) for body in batch.column(1)]
            names, scores, rejected = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                names=[key, "lang_pred", "score", "rejected"],
            )

    return docs.select(key, text).mapInArrow(
        predict, f"`{key}` {key_type.dataType.simpleString()}, lang_pred string, score double, rejected boolean"
    )
