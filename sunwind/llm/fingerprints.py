"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over eight bytes ends a chunk wherever it meets a pattern, so an
edit moves only the chunk ends near it.  Each chunk gives one letter.  A
fingerprint holds the letters for a block size and for twice that size:
``size:letters:letters``.  Fingerprints are compared by the edit distance of
letters of the same block size.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sunwind.llm.common import stored
from sunwind.llm.grams import mix, powers

_LETTERS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_LEAST_BLOCK, _WANTED, _COMMON = 3, 64, 7


def fingerprint(text: str) -> str:
    """The fingerprint of a whole text; an empty text has no letters."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    block = _LEAST_BLOCK
    while block * _WANTED < len(data):
        block *= 2
    if not len(data):
        return f"{block}::"
    rolling = data.astype(np.uint32) + np.uint32(1)
    for reach, factor in ((1, 0x01000193), (2, 0x85EBCA6B), (4, 0xC2B2AE35)):
        rolling = rolling[:-reach] * np.uint32(factor) + rolling[reach:] if len(rolling) > reach else rolling[:0]
    rolling = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    rolling ^= rolling >> np.uint32(13)
    ends = np.flatnonzero(rolling % np.uint32(block) == block - 1)
    while len(ends) < _WANTED // 4 and block > _LEAST_BLOCK:  # few patterns at this size: take smaller blocks
        block //= 2
        ends = np.flatnonzero(rolling % np.uint32(block) == block - 1)
    terms = (data.astype(np.uint64) + np.uint64(1)) * powers(_STEP, len(data))
    coarse = ends[rolling[ends] % np.uint32(2 * block) == 2 * block - 1]
    return f"{block}:{_chunk_letters(terms, ends + 8)}:{_chunk_letters(terms, coarse + 8)}"


def _chunk_letters(terms: np.ndarray, ends: np.ndarray) -> str:
    starts = np.concatenate([[0], ends[ends < len(terms)]])
    hashes = mix(np.add.reduceat(terms, starts) * powers(_BACK, len(terms))[starts])
    return _LETTERS[(hashes & np.uint64(63)).astype(np.int64)].tobytes().decode()


def edit_distance(a: str, b: str) -> int:
    """Insertions, deletions and replacements between two strings, a column of the table at a time as bits."""
    if not a or not b:
        return len(a) + len(b)
    full, top = (1 << len(a)) - 1, 1 << (len(a) - 1)
    where: dict[str, int] = {}
    for i, letter in enumerate(a):
        where[letter] = where.get(letter, 0) | 1 << i
    rises, falls, distance = full, 0, len(a)
    for letter in b:
        same = where.get(letter, 0)
        level = (((same & rises) + rises) ^ rises) | same | falls
        up, down = falls | ~(level | rises) & full, rises & level
        distance += bool(up & top) - bool(down & top)
        up = up << 1 | 1
        rises = (down << 1 | ~(level | up)) & full
        falls = up & level & full
    return distance


def likeness(one: str, other: str) -> float:
    """How alike two fingerprints are, from 0 to 1.

    1 for equal fingerprints; 0 when block sizes are too far apart or no run
    of seven letters is shared (any run, where there are fewer letters).
    """
    if one == other:
        return 1.0
    (a, a1, a2), (b, b1, b2) = one.split(":"), other.split(":")
    a, b = int(a), int(b)
    pairs = {a: [(a1, b1), (a2, b2)], 2 * a: [(a2, b1)], a // 2: [(a1, b2)] if a % 2 == 0 else []}.get(b, [])
    return max((_letters_alike(x, y) for x, y in pairs), default=0.0)


def _letters_alike(a: str, b: str) -> float:
    run = min(_COMMON, len(a), len(b))
    if not run or {a[i : i + run] for i in range(len(a) - run + 1)}.isdisjoint(b[i : i + run] for i in range(len(b) - run + 1)):
        return 0.0
    return 1 - edit_distance(a, b) / max(len(a), len(b))


def _compared(text: str, own: str, following: str, next_print: str) -> tuple:
    """The result's columns for a document and the one after it."""
    half = len(text) // 2
    edited = text[: len(text) - half] + following[:half]
    edited_print = fingerprint(edited)
    digest = sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
    return len(text), digest, own, edited_print, likeness(own, edited_print), likeness(own, next_print)


_RESULT = (
    "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def compare_with_edits(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Fingerprint every document, its edited text and its neighbour, to show what an edit does.

    Documents stand in order of ``key`` from high to low, null keys last, and
    the first follows the last.  The edited text has the last half of its
    code points replaced by as many from the start of the next document.  A
    null text counts as empty.  Rows that share a key stand in order of a hash
    of their texts.

    Documents are range-partitioned by key, and each task walks through its
    own in order.  The last document of a task needs the first of the next:
    only these few cross between tasks.
    """
    kind = docs.schema[key].dataType.simpleString()
    body = F.coalesce(F.col(text), F.lit(""))
    order = [F.col(key).desc_nulls_last(), F.xxhash64("text")]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, first = TaskContext.get().partitionId(), None, None
        for batch in batches:
            keys, rows = [], []
            for at, body in zip(batch.column(0), batch.column(1)):
                body = body.as_py()
                own = fingerprint(body)
                if last is None:
                    first = (at, body)
                else:
                    keys.append(last[0])
                    rows.append((*_compared(*last[1:], body, own), None, None, None))
                last = (at, body, own)
            yield packed(keys, rows)
        if last is not None:
            yield packed([last[0]], [(None,) * 6 + (part, last[1], first[1])])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (*_compared(a, fingerprint(a), b, fingerprint(b)), None, None, None)
                for a, b in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            ]
            yield packed(list(batch.column(0)), rows)

    def packed(keys: list[pa.Scalar], rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2, pa.int32(), pa.string(), pa.string()]
        columns = zip(*rows) if rows else [()] * len(kinds)
        names = [key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "part", "last", "first"]
        keys = pa.array([k.as_py() for k in keys], type=_arrow_kind)
        return pa.RecordBatch.from_arrays([keys, *[pa.array(c, k) for c, k in zip(columns, kinds)]], names=names)

    from pyspark.sql.pandas.types import to_arrow_type

    _arrow_kind = to_arrow_type(docs.schema[key].dataType)
    schema = f"`{key}` {kind}, {_RESULT}, part int, last string, first string"
    ordered = docs.select(key, body.alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
    walked = stored(ordered.mapInArrow(walk, schema), "fingerprints")
    ends = walked.where("part is not null").select(key, "part", "last", "first")
    around = Window.orderBy("part")
    whole = around.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.lead("first").over(around), F.first("first").over(whole))
    lasts = ends.select(key, "last", following.alias("following")).mapInArrow(finish, schema)
    return walked.where("part is null").union(lasts).drop("part", "last", "first")
