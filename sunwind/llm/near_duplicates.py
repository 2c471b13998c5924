"""Similarity join on word n-grams: documents whose n-gram sets have a Jaccard similarity of at least a bound.

The join is a product of the sparse document by n-gram incidence matrix with
its own transpose: an entry counts the n-grams that two documents share.
Three steps keep it small and still exact:

1. **Signatures.**  If two sets are similar enough, their symmetric difference
   is at most D elements.  Hash the elements into more than D slices, and some
   slice must be the same in both.  Documents that share the digest of a slice
   are compared with one of them by small sketches.  Where some have little
   else in common with it, they and those that may be like them are grouped
   anew by where they differ from it.
2. **Blocks.**  Candidates that hang together form a family.  A large family is
   cut into blocks, and each pair of blocks is one task of bounded size.
3. **Product.**  A task accumulates overlap counts over slices of columns and
   discards every pair whose count is below the bound that its sizes imply.
   It returns links that span what it found, at most one per document.

Documents with equal sets count as one node throughout.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sunwind.llm.common import beside, stored
from sunwind.llm.components import connected_components
from sunwind.llm.grams import gram_hashes, mix, text_pieces, word_hashes

_RANGES = np.arange(64, dtype=np.uint64) << np.uint64(58)
_COLUMNS = 1 << 15  # n-grams multiplied at a time
_PLACES = 6  # up to so many differing places, partners are sought by pairs of places
#: A fixed random number for each place and byte of a sketch; those of empty ranges are the highest.
_MARKS = mix(np.arange(64 * 256, dtype=np.uint64) + np.uint64(1)).reshape(64, 256) >> np.uint64(1)
_MARKS[:, 0] |= np.uint64(1 << 63)
_SEEN = 1 << 18  # digests of sets that a task remembers, to emit copies once


@dataclass(frozen=True)
class Level:
    """Sets of ``low`` to ``high`` elements are cut into ``slices``."""

    low: int
    high: int
    slices: int
    certain: bool  # whether partners agree in a slice for sure, or but for odds below one in ten million


def size_levels(percent: int) -> list[Level]:
    """Levels of set sizes; partners are in the same level or in neighbouring ones.

    Large slices are rarely the same by chance.  Sets with many elements can
    afford them: of many large slices, some escape all differences.
    """
    levels, low = [], 1
    while low < 1 << 40:
        high = int(low * max(1.4, 120 / percent))
        differences = (100 - percent) * high // percent
        level = Level(low, high, max(differences + 1, int(1.25 * differences)), True)
        for mean in (8.0, 7.0, 6.0, 5.5, 5.0, 4.5, 4.0):
            agree = math.exp(-mean * (100 - percent) / percent)
            if 0.8 * high / mean * math.log1p(-agree) < -16:
                level = Level(low, high, int(high / mean), False)
                break
        levels.append(level)
        low = high + 1
    return levels


def slice_digests(grams: np.ndarray, percent: int, levels: list[Level]) -> np.ndarray:
    """Digests of the slices of a set, for its own level and for the one below if a partner may be there.

    Small slices are left out where enough others must agree with any partner's.
    """
    n, out = len(grams), []
    own = bisect_right(levels, n, key=lambda level: level.low) - 1
    for number in {own, own - 1 if own and n * percent < 100 * levels[own].low else own}:
        level = levels[number]
        slices = ((grams >> np.uint64(20)) % np.uint64(level.slices)).astype(np.int64)
        order = np.argsort(slices, kind="stable")
        firsts = np.flatnonzero(np.diff(slices[order], prepend=-1))
        sizes = np.diff(firsts, append=n)
        digests = np.add.reduceat(mix(grams[order]), firsts)
        if not level.certain:
            digests = digests[sizes >= 3]
        elif (sizes >= 2).sum() > (100 - percent) * min(n, level.high) // percent:
            digests = digests[sizes >= 2]
        out.append(mix(digests + np.uint64(number * 0xD6E8FEB86659FD93 % (1 << 64))))
    return np.concatenate(out)


def sketch(grams: np.ndarray) -> bytes:
    """A byte of the least element in each of 64 ranges, 0 for an empty range; ``grams`` must be sorted."""
    places = np.searchsorted(grams, _RANGES)
    filled = np.diff(places, append=len(grams)) > 0
    return np.where(filled, grams[np.minimum(places, len(grams) - 1)] % np.uint64(255) + np.uint64(1), 0).astype(np.uint8).tobytes()


def signatures(docs: DataFrame, text: str, key: str, n: int, percent: int) -> DataFrame:
    """Per document: ``key``, ``node`` (a digest of its n-gram set), ``size`` and ``sketch`` of the set and its slice ``digests``."""
    levels = size_levels(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for first, piece in text_pieces(batch.column(1)):
                words, begins = word_hashes(piece, fold_case=True)
                nodes, sizes, sketches, digests = [], [], [], []
                for i in range(len(piece)):
                    grams = np.unique(gram_hashes(words[begins[i] : begins[i + 1]], n))
                    node = int((mix(grams).sum() + np.uint64(len(grams))).view(np.int64)) if len(grams) else None
                    new = node is not None and node not in seen
                    digests.append(slice_digests(grams, percent, levels) if new else np.zeros(0, np.uint64))
                    if len(seen) >= _SEEN:
                        seen.clear()
                    if new:
                        seen.add(node)
                    nodes.append(node)
                    sizes.append(len(grams))
                    sketches.append(sketch(grams) if new else None)
                ends = np.cumsum([0, *map(len, digests)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(piece)),
                        pa.array(nodes, pa.int64()),
                        pa.array(sizes, pa.int64()),
                        pa.array(sketches, pa.binary()),
                        pa.ListArray.from_arrays(ends, np.concatenate(digests).view(np.int64)),
                    ],
                    names=[key, "node", "size", "sketch", "digests"],
                )

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(sign, f"`{key}` {kind}, node long, size long, sketch binary, digests array<long>")


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of positions that connect the sets with a similarity of ``percent`` or more, at most one per set.

    Overlaps are counted by multiplying slices of the incidence matrix with
    their transposes.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    rows = np.repeat(np.arange(len(sets)), sizes)
    grams, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    number = np.cumsum(uses > 1) - 1  # a gram of one set adds to no overlap
    kept = uses[columns] > 1
    rows, columns = rows[kept], number[columns[kept]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    overlap = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, _COLUMNS):
        lo, hi = np.searchsorted(columns, [first, first + _COLUMNS])
        block = np.zeros((len(sets), min(_COLUMNS, int(columns[-1]) + 1 - first)), np.float32)
        block[rows[lo:hi], columns[lo:hi] - first] = 1
        overlap += block @ block.T
    alike = (100 + percent) * overlap >= percent * (sizes[:, None] + sizes[None, :])
    links, left = [], np.ones(len(sets), bool)
    while left.any():
        front = [int(left.argmax())]
        left[front[0]] = False
        while front:
            at = front.pop()
            found = np.flatnonzero(alike[at] & left)
            left[found] = False
            links += [(at, int(x)) for x in found]
            front += found.tolist()
    return links


def similar_components(
    docs: DataFrame,
    text: str = "text",
    key: str = "doc_id",
    n: int = 5,
    percent: int = 80,
    block: int = 128,
) -> DataFrame:
    """One row per document: ``key``, ``n_shingles`` and ``component_id``.

    Words are runs without ASCII white space, with A-Z folded.  A document's
    set holds its distinct ``n``-word shingles; a shorter text is one shingle.
    Two documents are linked when their sets' Jaccard similarity is at least
    ``percent`` hundredths, decided in whole numbers.  ``component_id`` is the
    least key reachable over links.  Null texts and texts without a word have
    no shingles and are linked with nothing.  Repeated rows are linked like
    any equal texts.  ``block`` bounds how many documents of a family meet in
    one task; results don't depend on it.
    """
    signed = stored(signatures(docs, text, key, n, percent), "signatures")
    members = signed.select(key, "node", "size")
    shared = Window.partitionBy("digest")
    pairs = (
        signed.select("node", F.explode("digests").alias("digest"))
        .select("node", F.min("node").over(shared).alias("first"))
        .where("node != first")
        .select(F.col("node").alias("a"), F.col("first").alias("b"))
        .distinct()
    )
    families = _families(pairs, signed, percent)
    roots = connected_components(_links_in_families(docs, text, key, members, families, n, percent, block))

    nodes = members.where("node is not null").groupBy("node").agg(F.min(key).alias("least"))
    linked = stored(
        nodes.join(roots, "node", "left").select("node", "least", F.coalesce("root", "node").alias("root")), "linked"
    )
    least = stored(linked.groupBy("root").agg(F.min("least").alias("component_id")), "least")
    named = stored(linked.select("node", "root").join(least, "root").select("node", "component_id"), "named")
    return members.join(named, "node", "left").select(
        key, F.col("size").alias("n_shingles"), F.coalesce("component_id", key).alias("component_id")
    )


def differing_marks(own: np.ndarray, other: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Marks of places where sketches differ from ``other``, and which of them count.

    Two partners that are both unlike ``other`` have a mark in common.  Small
    sets differ in at most d places, so the least d + 2 places of both have two
    in common; each pair of these is a mark.  For large sets a mark is three
    places, of which two at least differ from ``other``; of 21 such marks,
    partners share some but for small odds.  Sizes near the limit have both.
    """
    differs = own != other
    places = np.where(differs, _MARKS[np.arange(64), own], np.uint64(2**64 - 1))
    places = np.sort(places, axis=1)[:, : _PLACES + 2]
    few = (sizes * (100 - percent) // percent)[:, None]
    one, two = np.triu_indices(_PLACES + 2, 1)
    pairs = mix(places[:, one]) + places[:, two]
    small = (two < few + 2) & (few > 0) & (few <= _PLACES) & (places[:, two] != np.uint64(2**64 - 1))
    threes = _MARKS[np.arange(63), own[:, :63]].reshape(-1, 21, 3).sum(axis=2)
    large = (differs[:, :63].reshape(-1, 21, 3).sum(axis=2) >= 2) & (100 * sizes * (100 - percent) > _PLACES * percent * percent)[:, None]
    return np.hstack([pairs, threes]), np.hstack([small, large])


def _families(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """``node`` and ``root`` of documents that hang together by likely pairs; similar documents share a root.

    ``pairs`` link the documents of a group with its first.  Those whose
    sketches agree in at least half of what the bound asks for are likely.  A
    passage that many documents share makes groups that have little else in
    common, and without such links families stay small.  But a document that
    is unlike the first may be like another of the group.  Where a group still
    spans several families, those that may have a partner in another family go
    on to smaller groups, of documents that differ from the first in the same
    way, until no such group is left.
    """
    of_node = signed.where("sketch is not null").groupBy("node")
    sketches = stored(of_node.agg(F.first("sketch").alias("sketch"), F.first("size").alias("size")), "sketches")
    apart = (100 - percent) / 100
    usual = int(64 * apart + 3 * math.sqrt(64 * apart * (1 - apart)))  # places in which sketches of large partners differ

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, 64) for c in (3, 4))
            sizes = batch.column(5).to_numpy()
            used = ((a > 0) | (b > 0)).sum(axis=1)
            same = ((a == b) & (a > 0)).sum(axis=1)
            # A partner of the document agrees with the first in at least so many places.
            least = same - np.minimum((100 - percent) * sizes // percent, usual)
            marks, real = differing_marks(a, b, sizes, percent)
            # Any partner of a document this close to the first is linked with the first as well.
            real &= ((200 * least < percent * used) & (batch.column(6).to_numpy() > 1))[:, None]
            groups = mix(marks ^ mix(batch.column(2).to_numpy().view(np.uint64))[:, None])[real].view(np.int64)
            ends = np.cumsum([0, *real.sum(axis=1)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    *batch.columns[:3],
                    batch.column(5),
                    pa.array(same, pa.int64()),
                    pa.array(least, pa.int64()),
                    pa.array(200 * same >= percent * used),
                    pa.ListArray.from_arrays(ends, groups),
                ],
                names=["a", "b", "of", "size", "same", "least", "alike", "groups"],
            )

    ends = [sketches.select(F.col("node").alias("a"), F.col("sketch").alias("sketch_a"), "size")]
    ends.append(sketches.select(F.col("node").alias("b"), F.col("sketch").alias("sketch_b")))
    pairs, families = stored(pairs.withColumn("group", F.col("b")), "pairs"), None
    members = Window.partitionBy("group")
    kinds = "a long, b long, of long, size long, same long, least long, alike boolean, groups array<long>"
    while True:
        counted = pairs.withColumn("others", F.count("*").over(members))
        sides = counted.join(ends[0], "a").join(ends[1], "b")
        sides = sides.select("a", "b", "group", "sketch_a", "sketch_b", "size", "others")
        compared = stored(sides.mapInArrow(compare, kinds), "compared")
        families = _joined(families, compared.where("alike").select("a", "b"))

        rows = stored(_with_roots(compared.where("size(groups) > 0"), families), "open")
        stranger = F.col("root_a") != F.col("root_b")
        strangers = rows.where(stranger).groupBy("of").agg(
            F.max("same").alias("most"), F.min("size").alias("low"), F.max("size").alias("high")
        )
        # A document of the first's family goes on only if a stranger can be its partner, by agreement and by size.
        reached = (F.col("least") <= F.col("most")) & (100 * F.col("size") >= percent * F.col("low"))
        reached &= percent * F.col("size") <= 100 * F.col("high")
        pairs = stored(
            rows.join(beside(stored(strangers, "strangers")), "of").where(stranger | reached)
            .select("a", "root_a", F.explode("groups").alias("group"))
            .select("a", F.min("a").over(members).alias("b"), "group", (F.min("root_a").over(members) != F.max("root_a").over(members)).alias("mixed"))
            .where("a != b and mixed")
            .drop("mixed")
            .distinct(),
            "pairs",
        )
        if pairs.isEmpty():
            return families


def _with_roots(pairs: DataFrame, families: DataFrame) -> DataFrame:
    """``pairs`` with the roots of both ends; a node without a family is its own."""
    for end in "ab":
        roots = families.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
        pairs = pairs.join(roots, end, "left").withColumn(f"root_{end}", F.coalesce(f"root_{end}", end))
    return pairs


def _joined(families: DataFrame | None, links: DataFrame) -> DataFrame:
    """Families after further links ``(a, b)``."""
    if families is None:
        return connected_components(links)
    across = stored(_with_roots(links, families).where("root_a != root_b").select("a", "b", "root_a", "root_b"), "across")
    if across.isEmpty():
        return families
    moves = connected_components(across.select(F.col("root_a").alias("a"), F.col("root_b").alias("b")))
    # Nodes that had no family yet are roots of their own.
    new = moves.select("node").join(families, "node", "left_anti").select("node", F.col("node").alias("root"))
    further = moves.select(F.col("node").alias("root"), F.col("root").alias("top"))
    return stored(families.union(new).join(further, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "families")


def _links_in_families(docs, text, key, members, families, n, percent, block) -> DataFrame:
    """Links ``(a, b)`` between nodes that span every set of similar documents."""
    blocks = families.groupBy("root").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    carriers = members.groupBy("node").agg(F.min(key).alias(key))
    family = stored(families.join(blocks, "root").join(carriers, "node"), "families")
    mine = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, piece in text_pieces(batch.column(0)):
                words, begins = word_hashes(piece, fold_case=True)
                grams = [np.unique(gram_hashes(words[a:b], n)).tobytes() for a, b in zip(begins[:-1], begins[1:])]
                rest = batch.slice(first, len(piece))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams, pa.binary()), *rest.columns[1:]], names=["grams", "node", "root", "blocks"]
                )

    texts = docs.select(key, text).join(beside(family), key).select(text, "node", "root", "blocks")
    dealt = (
        texts.mapInArrow(gather, "grams binary, node long, root long, blocks int")
        .withColumn("mine", mine)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )

    def multiply(group: pa.Table) -> pa.Table:
        found = {}
        for node, grams in zip(group["node"].to_pylist(), group["grams"]):
            grams = np.frombuffer(grams.as_py(), np.uint64)
            # Rows that share a key may carry other texts than the node's.
            if int((mix(grams).sum() + np.uint64(len(grams))).view(np.int64)) == node:
                found[node] = grams
        nodes = sorted(found)
        links = spanning_links([found[x] for x in nodes], percent) if nodes else []
        return pa.table(
            {"a": pa.array([nodes[a] for a, _ in links], pa.int64()), "b": pa.array([nodes[b] for _, b in links], pa.int64())}
        )

    return (
        dealt.withColumns({"low": F.least("mine", "other"), "high": F.greatest("mine", "other")})
        .select("root", "low", "high", "node", "grams")
        .groupBy("root", "low", "high")
        .applyInArrow(multiply, "a long, b long")
    )
