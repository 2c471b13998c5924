"""Packing documents into training sequences of a fixed number of tokens.

Documents become token ids, long ones are cut into pieces, and pieces are
placed by the sum-of-squares rule: each goes where the squared numbers of
open sequences per free length add up to the least.  This keeps sequences of
every free length at hand, so that later pieces find an exact fit.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwind.llm.common import stored

#: How byte-level BPE cuts a text into words before it merges bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def load_encoding(description: bytes) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level BPE tokenizer file (``tokenizers`` JSON).

    Its ids equal those of the ``tokenizers`` library, special tokens in texts included.
    """
    parts = json.loads(description)
    # The file writes bytes that aren't printable as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {token["content"]: token["id"] for token in parts["added_tokens"]}
    ranks = {bytes(map(byte_of.get, word)): i for word, i in parts["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding("vocabulary", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)


def place_pieces(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, placed in the given order by the sum-of-squares rule."""
    counts = np.zeros(room + 1, np.int64)  # open sequences per free length; 0 and ``room`` stay 0
    open_at: list[list[int]] = [[] for _ in range(room + 1)]
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, size in enumerate(lengths.tolist()):
        # Moving a sequence from free length g to g - size adds 2 * (counts[g - size] - counts[g]) + 2 to the sum.
        change = 2 * (counts[: room + 1 - size] - counts[size:]) + 2
        change[0] -= 2 * counts[0] + 1  # a full sequence leaves the sum
        change[-1] = 2 * counts[room - size] + 1 if size < room else 0  # a new sequence
        change[:-1][counts[size:room] == 0] = np.iinfo(np.int64).max
        free = int(change.argmin()) + size
        if free == room:
            number, made = made, made + 1
        else:
            number = open_at[free].pop()
            counts[free] -= 1
        sequence[i], offset[i] = number, room - free
        if free > size:
            open_at[free - size].append(number)
            counts[free - size] += 1
    return sequence, offset


def token_pieces(docs: DataFrame, vocabulary: bytes, text: str, key: str, room: int, end: int) -> DataFrame:
    """One row per piece of each document: ``key``, ``piece``, ``start``, ``length`` and ``ids_crc32``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(vocabulary)
        for batch in batches:
            owners, rows = [], []
            for i, body in enumerate(batch.column(1)):
                found = encoding.encode_to_numpy(body.as_py() or "", allowed_special="all")
                ids = np.append(found, end).astype("<u4")
                bounds = [0, *range((len(ids) - 1) % room + 1, len(ids) + 1, room)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    owners.append(i)
                    rows.append((piece, a, b - a, zlib.crc32(ids[a:b])))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owners, pa.int64())), pa.array(columns[0], pa.int32()), *map(pa.array, columns[1:])],
                names=[key, "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(cut, f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long")


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    text: str = "text",
    key: str = "doc_id",
    room: int = 2048,
    end: int = 0,
    group: int = 4000,
) -> DataFrame:
    """Place all documents in sequences of at most ``room`` tokens.

    A document is its token ids and the id ``end``; a null text is empty.
    Longer documents are cut into pieces of ``room`` tokens, of which the
    first may be shorter.  The result has a row per piece: ``key``,
    ``piece``, ``start`` in its document, ``length``, ``ids_crc32`` (of the
    ids as little-endian 32-bit numbers), ``sequence_id`` and ``offset``.
    Pieces are dealt to groups of about ``group`` and placed longest first,
    each group in sequences of its own.  Repeated rows are packed like any
    others; an empty table gives no rows.
    """
    with open(tokenizer_file, "rb") as file:
        vocabulary = file.read()
    pieces = stored(token_pieces(docs, vocabulary, text, key, room, end), "pieces")
    groups = max(1, -(-pieces.count() // group))

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("length", "descending"), (key, "ascending"), ("piece", "ascending")])
        sequence, offset = place_pieces(rows["length"].to_numpy(), room)
        first = rows["group"][0].as_py() << 32
        return rows.drop_columns("group").append_column("sequence_id", pa.array(sequence + first)).append_column(
            "offset", pa.array(offset)
        )

    kind = docs.schema[key].dataType.simpleString()
    return (
        pieces.withColumn("group", F.pmod(F.xxhash64(key, "piece", "start", "ids_crc32"), F.lit(groups)))
        .groupBy("group")
        .applyInArrow(
            place,
            f"`{key}` {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, `offset` long",
        )
    )
