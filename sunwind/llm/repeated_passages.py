"""Removal of repeated passages: every word under a window of words that also starts elsewhere.

The search builds suffix trees over words, split by prefixes so that each fits
into memory.  Windows below one node at the depth of the window length are
equal; such a node with two leaves or more is a repeat, and overlapping repeats
add up to the maximal ones.

* A window's **prefix** is its least run of ``stem`` words, by hash.  Equal
  windows have equal prefixes, and neighbouring windows mostly share one, so
  they travel together as one stretch of words.
* A prefix with a single leaf holds no repeat and is pruned.
* A prefix with too many leaves for one tree is lengthened to the whole window.
  Its leaves are then equal, and counting them is enough.
* The suffixes below each other prefix are sorted in memory.  Neighbours that
  have all words of a window in common lie below one deep node.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sunwind.llm.common import beside, stored
from sunwind.llm.grams import gram_hashes, mix, text_pieces, word_hashes

_TREE_ROWS = 10_000  # stretches of words sorted at a time
_SAMPLED = 16  # one document of so many is read to find frequent prefixes

#: A word with the white space before it.
_SPACED = re.compile(rb"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+")


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def prefix_places(words: np.ndarray, length: int, stem: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the place of its prefix's first word; and the hashes of all runs of ``stem`` words."""
    stems = gram_hashes(words, stem)
    low = np.uint64((1 << len(words).bit_length()) - 1)
    ranked = (stems & ~low) | np.arange(len(stems), dtype=np.uint64)
    return (sliding_least(ranked, length - stem + 1) & low).astype(np.int64), stems


def _documents(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of each text of the first column with a window at least."""
    for first, piece in text_pieces(batch.column(0)):
        words, begins = word_hashes(piece, fold_case=False)
        for i in np.flatnonzero(np.diff(begins) >= length):
            yield first + int(i), words[begins[i] : begins[i + 1]]


def _scattered(values: np.ndarray, owners: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values repeat within the batch, and the values by which they meet those of other batches.

    Values that repeat need no other evidence.  All but the first of each get
    a scattered value, so that a passage in very many documents doesn't meet
    in one task.
    """
    _, first, inverse, counts = np.unique(values, return_index=True, return_inverse=True, return_counts=True)
    known = counts[inverse] > 1
    again = known.copy()
    again[first] = False
    return known, np.where(again, mix(owners.view(np.uint64) + places.astype(np.uint64)), values)


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *parts]).astype(kind)


def _runs(starts: np.ndarray, apart: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each run of consecutive ``starts`` with the same value in ``apart``."""
    first = np.flatnonzero((np.diff(starts, prepend=-2) != 1) | (np.diff(apart, prepend=apart[:1]) != 0))
    return first, np.append(first[1:], len(starts))[: len(first)] - 1


def repeated_suffixes(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the suffixes at ``starts`` share their first ``length`` words with another one.

    These are the leaves below the internal nodes at that depth of the suffix
    tree: neighbours in sorted order with so long a common prefix.
    """
    if not len(starts):
        return np.zeros(0, bool)
    paths = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(words, length)[starts]).view(f"S{4 * length}").ravel()
    order = np.argsort(paths)
    paths = paths[order]
    alike = np.concatenate([[False], paths[1:] == paths[:-1], [False]])
    found = np.empty(len(starts), bool)
    found[order] = alike[1:] | alike[:-1]
    return found


def _tree_runs(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The repeated windows of whole prefix groups, as runs of their starts."""
    column = rows["words"].combine_chunks().cast(pa.large_binary())
    words = np.frombuffer(b"".join(column.to_pylist()), np.uint32)
    sizes = np.diff(np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]) // 4
    windows = sizes - length + 1
    owner = np.repeat(np.arange(len(sizes)), windows)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    found = repeated_suffixes(words, (np.cumsum(sizes) - sizes)[owner] + inside, length) | rows["known"].to_numpy()[owner]
    owner, inside = owner[found], inside[found]
    first, last = _runs(inside, owner)
    start = rows["start"].to_numpy()[owner[first]]
    return pa.RecordBatch.from_arrays(
        [pa.array(rows["doc"].to_numpy()[owner[first]]), pa.array((start + inside[first]).astype(np.int32)), pa.array((start + inside[last]).astype(np.int32))],
        names=["doc", "start", "stop"],
    )


def remove_repeats(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    length: int = 50,
    stem: int = 8,
    carry: Sequence[str] = (),
    keep_layout: bool = False,
    most_leaves: int = 10_000,
) -> DataFrame:
    """One row per document: ``key``, ``n_words``, ``n_removed``, ``kept`` and the columns named in ``carry``.

    ``kept`` has the remaining words, joined by single spaces or, with
    ``keep_layout``, with the white space that stood before each.

    Words are runs without ASCII white space, taken as they are.  A word goes
    when a window of ``length`` words covers it whose words also start
    anywhere else, in the same document or another; repeated rows count as
    elsewhere.  All windows are judged on the input.  A null or empty text
    has no words and keeps the empty string.  ``stem`` must be below
    ``length``.  It affects speed only, as does ``most_leaves``, about the most
    leaves that a prefix may have before it is lengthened.
    """
    # One exchange of the texts, by ``doc``, serves both joins below.
    body = F.coalesce(F.col(text), F.lit(""))
    named = docs.select(
        F.struct(key, *carry).alias("key"), body.alias("text"), F.xxhash64(F.col(key), body).alias("doc")
    )

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, found, docs, spots = batch.column(1).to_numpy(), [], [], []
            for i, words in _documents(batch, length):
                places, stems = prefix_places(words, length, stem)
                places = places[np.flatnonzero(np.diff(places, prepend=-1))]
                found.append(stems[places])
                docs.append(np.full(len(places), owners[i]))
                spots.append(places)
            values, docs, spots = _joined(found, np.uint64), _joined(docs, np.int64), _joined(spots, np.int32)
            known, meet = _scattered(values, docs, spots)
            columns = [values.view(np.int64), meet.view(np.int64), known, docs, spots]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["prefix", "meet", "known", "doc", "place"])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Runs of windows with one prefix and their words; windows of a frequent prefix alone, by a digest and without words."""
        for batch in batches:
            owners, parts, bodies = batch.column(1).to_numpy(), [], []
            for i, words in _documents(batch, length):
                places, stems = prefix_places(words, length, stem)
                windows = gram_hashes(words, length)
                starts = np.flatnonzero(np.isin(places, batch.column(2)[i].values.to_numpy()))
                frequent = np.isin(places[starts], batch.column(3)[i].values.to_numpy())
                alone, starts = starts[frequent], starts[~frequent]
                first, last = _runs(starts, places[starts])
                first, last = starts[first], starts[last]
                same = mix(windows[first] + mix(windows[last] + (last - first).astype(np.uint64)))
                parts.append((np.concatenate([windows[alone], same]), np.concatenate([windows[alone], stems[places[first]]]),
                              np.full(len(alone) + len(first), owners[i]), np.concatenate([alone, first]), np.concatenate([alone, last])))
                codes = (words >> np.uint64(32)).astype(np.uint32)
                bodies += [None] * len(alone) + [codes[a : b + length].tobytes() for a, b in zip(first, last)]
            kinds = (np.uint64, np.uint64, np.int64, np.int32, np.int32)
            same, values, docs, first, last = (_joined(c, k) for c, k in zip(zip(*parts) if parts else [()] * 5, kinds))
            known, meet = _scattered(same, docs, first)
            # What repeats within the batch is told to others once; the rest needs no words.
            again = meet != same
            columns = [pa.array(c) for c in (np.where(again, meet, values).view(np.int64), known, docs, first, last)]
            bodies = [None if known_before else body for known_before, body in zip(again, bodies)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(bodies, pa.binary())], names=["prefix", "known", "doc", "start", "stop", "words"])

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by prefix; the last prefix waits until all its rows are there.  Rows without words are repeats already."""
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            bare = batch["words"].is_null()
            yield batch.filter(bare).select(["doc", "start", "stop"])
            waiting.append(batch.filter(pc.invert(bare)))
            if sum(map(len, waiting)) >= _TREE_ROWS:
                rows = pa.Table.from_batches(waiting)
                # Compared as signed numbers, like the order that Spark gives them.
                whole = int(np.searchsorted(rows["prefix"].to_numpy(), rows["prefix"][-1].as_py()))
                if whole:
                    yield _tree_runs(rows.slice(0, whole), length)
                waiting = rows.slice(whole).combine_chunks().to_batches()
        if waiting:
            yield _tree_runs(pa.Table.from_batches(waiting), length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for body, places in zip(batch.column(1), batch.column(2)):
                whole = body.as_py().encode()
                words = _SPACED.findall(whole) if keep_layout and places.is_valid else whole.split()
                total.append(len(words))
                if places.is_valid:
                    starts, stops = (places.values.field(name).to_numpy() for name in ("start", "stop"))
                    depth = np.bincount(starts, minlength=len(words) + 1) - np.bincount(stops + length, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)]
                removed.append(total[-1] - len(words))
                if keep_layout:
                    kept.append((b"".join(words) if places.is_valid else whole).decode())
                else:
                    kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                names=["key", "n_words", "n_removed", "kept"],
            )

    prefix_row = "prefix long, meet long, known boolean, doc long, place int"
    sample = named.where(F.pmod("doc", F.lit(_SAMPLED)) == 0).select("text", "doc").mapInArrow(prefixes, prefix_row)
    frequent = sample.groupBy("prefix").count().where(F.col("count") > most_leaves / _SAMPLED).select("prefix", F.lit(True).alias("frequent"))
    forks = (
        named.select("text", "doc").mapInArrow(prefixes, prefix_row)
        .withColumn("leaves", F.count("*").over(Window.partitionBy("meet")))
        .where("known or leaves > 1")
        .join(beside(stored(frequent, "frequent-prefixes")), "prefix", "left")
        .groupBy("doc")
        .agg(F.collect_list("place").alias("places"), F.collect_list(F.when(F.col("frequent"), F.col("place"))).alias("crowded"))
    )
    # The key goes along unused, so that both joins read the same exchange.
    rows = named.join(forks, "doc").select("text", "doc", "places", "crowded", "key").mapInArrow(
        stretches, "prefix long, known boolean, doc long, start int, stop int, words binary"
    )
    alike = rows.withColumn("leaves", F.count("*").over(Window.partitionBy("prefix"))).where("known or leaves > 1").drop("leaves")
    runs = alike.sortWithinPartitions("prefix").mapInArrow(trees, "doc long, start int, stop int")
    repeats = runs.groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("places"))
    kind = named.schema["key"].dataType.simpleString()
    return (
        named.join(repeats, "doc", "left")
        .select("key", "text", "places")
        .mapInArrow(cut, f"key {kind}, n_words long, n_removed long, kept string")
        .select("key.*", "n_words", "n_removed", "kept")
    )
