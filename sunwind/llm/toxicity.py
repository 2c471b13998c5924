"""Toxicity from a learned lexicon, misspellings included, with each term judged in its context.

The lexicon is a trie of terms and stems that labelled toxic documents use and
clean ones don't.  A word is compared with all terms at once: an automaton that
accepts strings within one edit of the word walks the trie and turns back
where no term can match.  A term inside quotation marks counts less, as text
about abuse is not abuse; terms close to each other count more.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwind.llm.common import bounded_sample, stored

_PUNCTUATION = "\"'`“”„«»‹›‘’()[]{}<>.,;:!?¡¿*_~-–—…|/\\#%&$@+="
_LETTERS = re.compile(r"[^\W\d_]+")
_QUOTES = frozenset("\"“”„«»‹›")
_REMEMBERED = 500_000  # words whose match a task keeps
NONE, EXACT, NEAR = 0, 1, 2


@dataclass(frozen=True)
class Term:
    text: str
    stem: bool  # whether words that go on after the text match too


class LexiconMatcher(dict):
    """Maps words of a text to ``NONE``, ``EXACT`` or ``NEAR``, and remembers them.

    Only terms of five letters and more are matched with an edit: one edit
    turns too many short words into each other.
    """

    def __init__(self, terms: tuple[Term, ...]):
        super().__init__()
        self.trie: dict = {}
        self.ends: set[tuple[int, str]] = set()
        self.inner: set[tuple[int, str]] = set()
        for term in terms:
            node = self.trie
            for letter in term.text:
                node = node.setdefault(letter, {})
            node["stem" if term.stem else "word"] = {}
            if len(term.text) >= 5:
                # One edit leaves the first half of a term as it is, or the second.
                half = len(term.text) // 2
                self.ends.add((0, term.text[:half]))
                if term.stem:
                    # The word goes on after a stem, whose second half has moved by a letter at most.
                    self.inner |= {(len(term.text) - half + moved, term.text[-half:]) for moved in (-1, 0, 1)}
                else:
                    self.ends.add((1, term.text[-half:]))
        self.halves = sorted({len(part) for _, part in self.ends})
        self.spots = sorted({(start, start + len(part)) for start, part in self.inner})

    def __missing__(self, word: str) -> int:
        bare = word.strip(_PUNCTUATION)
        # Terms may be joined by a dash, slash or dots; misspellings may hold digits or symbols.
        parts = {bare, *_LETTERS.findall(bare)}
        found = NONE
        if any(map(self.exact, parts)):
            found = EXACT
        elif any(self._may_be_near(part) and self.near(part) for part in parts):
            found = NEAR
        if len(self) < _REMEMBERED:
            self[word] = found
        return found

    def exact(self, word: str) -> int:
        node = self.trie
        for letter in word:
            node = node.get(letter)
            if node is None:
                return NONE
            if "stem" in node:
                return EXACT
        return EXACT if "word" in node else NONE

    def _may_be_near(self, word: str) -> bool:
        return len(word) >= 4 and (
            any((0, word[:n]) in self.ends or (1, word[-n:]) in self.ends for n in self.halves)
            or any((start, word[start:end]) in self.inner for start, end in self.spots)
        )

    def near(self, word: str) -> bool:
        """Whether a term of five letters or more is one edit away from ``word``, or a stem from a beginning of it.

        A state of the automaton is the edit distance of the trie's path so
        far to each beginning of the word; it is dead once all exceed one.
        """
        front = [(self.trie, tuple(range(len(word) + 1)), 0)]
        while front:
            node, state, depth = front.pop()
            if depth >= 5 and ("stem" in node or "word" in node and state[-1] <= 1):
                return True
            for letter, below in node.items():
                if len(letter) > 1:
                    continue
                after = [depth + 1]
                for i, other in enumerate(word):
                    after.append(min(after[i] + 1, state[i + 1] + 1, state[i] + (letter != other)))
                if min(after) <= 1:
                    front.append((below, tuple(after), depth + 1))
        return False


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "toxic", least: int = 6, lift: float = 100.0) -> tuple[Term, ...]:
    """Terms and stems at least ``lift`` times as frequent in toxic documents as in clean ones.

    ``labelled`` must be a bounded sample.  A term needs ``least`` toxic
    documents and as many different words before it, so that the odd words of
    one much-copied document don't pass for abuse.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0)))
    rows = labelled.select(F.col(label).alias("toxic"), F.explode(words).alias("word"))
    ways = [F.concat("word", F.lit("$")), *[F.when(F.length("word") > n, F.substring("word", 1, n)) for n in (4, 5, 6)]]
    toxic = labelled.where(F.col(label) == 1).select(text).collect()
    clean = max(1, labelled.where(F.col(label) == 0).count())
    heads = (
        rows.select("toxic", "word", F.explode(F.array_compact(F.array(*ways))).alias("head"))
        .groupBy("head")
        .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"), F.min("word").alias("low"), F.max("word").alias("high"))
        .where((F.length("head") >= 4) & (F.col("bad") >= least))
        .where(F.col("bad") / max(1, len(toxic)) >= lift * (F.col("good") + 0.1) / clean)
        .select("low", "high")
        .collect()
    )
    # Words that share a head have their common beginning as the stem.
    terms = {Term(commonprefix([low, high]), low != high) for low, high in heads}
    before: dict[Term, set[str]] = defaultdict(set)
    by_text = {(t.text, t.stem): t for t in terms}
    for (body,) in toxic:
        previous = ""
        for word in (body or "").lower().split():
            bare = word.strip(_PUNCTUATION)
            for key in ((bare, False), *((bare[:n], True) for n in range(4, len(bare)))):
                if key in by_text:
                    before[by_text[key]].add(previous)
            previous = bare
    kept = {t for t in terms if len(before[t]) >= least}
    stems = {t.text for t in kept if t.stem}
    return tuple(sorted((t for t in kept if not any(t.text[:n] in stems for n in range(1, len(t.text)))), key=lambda t: (t.text, t.stem)))


def context_scores(words: list[str], codes: bytes, window: int) -> tuple[float, float]:
    """Summed scores of exact and of near matches.

    A match counts 1, or 0.25 between quotation marks within ``window``
    words on both sides; another match within the window adds a half.
    """
    sums = [0.0, 0.0, 0.0]
    places = [i for i, code in enumerate(codes) if code]
    for number, i in enumerate(places):
        opened = sum(c in _QUOTES for w in words[max(0, i - window) : i] for c in w) + sum(words[i].startswith(q) for q in _QUOTES)
        closed = any(c in _QUOTES for w in words[i + 1 : i + 1 + window] for c in w) or words[i].rstrip(".,;:!?")[-1:] in _QUOTES
        score = 0.25 if opened % 2 and closed else 1.0
        near = [j for j in places[max(0, number - 1) : number + 2] if j != i and abs(j - i) <= window]
        sums[codes[i]] += score * (1.5 if near else 1.0)
    return sums[EXACT], sums[NEAR]


def measure_abuse(docs: DataFrame, terms: tuple[Term, ...], text: str = "text", key: str = "doc_id", window: int = 8) -> DataFrame:
    """``key``, ``exact`` and ``near`` of every document, from its whole text; 0 for a null or empty one."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(terms)
        for batch in batches:
            sums = []
            for body in batch.column(1):
                words = (body.as_py() or "").lower().split()
                codes = bytes(map(matcher.__getitem__, words))
                sums.append(context_scores(words, codes, window) if any(codes) else (0.0, 0.0))
            exact, near = zip(*sums) if sums else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(exact, pa.float64()), pa.array(near, pa.float64())], names=[key, "exact", "near"]
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(measure, f"`{key}` {kind}, exact double, near double")


def score_toxicity(
    docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", most: int = 6000
) -> DataFrame:
    """``key`` and ``score``, the probability that a document is toxic, for every document.

    The lexicon and the two numbers that turn abuse into a probability are
    learned from a sample of about ``most`` rows at most of ``labels`` with a
    label of 0 or 1.  What a misspelled term counts is learned too: the share
    of toxic documents among those that have no other match.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("_label"))
    sample = stored(bounded_sample(known, key, most).join(docs.select(key, text), key), "labelled")
    terms = learn_lexicon(sample, text, "_label")
    measured = stored(measure_abuse(docs, terms, text, key), "abuse")
    rows = measure_abuse(sample, terms, text, key).join(known, key).select("exact", "near", "_label").toPandas()
    exact, near, toxic = (rows[c].to_numpy(np.float64) for c in ("exact", "near", "_label"))
    only = (exact == 0) & (near > 0)
    trust = float((toxic[only].sum() + 1) / (only.sum() + 2))
    base, slope = _logistic(np.log1p(exact + trust * near), toxic)
    abuse = F.log1p(F.col("exact") + trust * F.col("near"))
    return measured.select(key, (1 / (1 + F.exp(-(base + slope * abuse)))).alias("score"), "exact", "near")


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> tuple[float, float]:
    """Intercept and slope of a logistic regression by Newton's method; without examples, even odds at one match."""
    if not len(x):
        return -3.0, 3.0 / float(np.log(2))
    design, weights = np.column_stack([np.ones(len(x)), x]), np.array([-2.0, 1.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (chance - y) + ridge * weights
        curve = (design * (chance * (1 - chance))[:, None]).T @ design + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights = weights - step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])
