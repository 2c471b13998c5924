"""Shards and manifests against plain Python versions; all rows are made up for the tests."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from sunwind.llm import manifest, sharding


def _jump(key, shards):
    shard, ahead = -1, 0
    while ahead < shards:
        shard = ahead
        key = (key * 2862933555777941757 + 1) % 2**64
        ahead = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jump_hash_equals_its_plain_form_and_moves_little():
    keys = np.random.default_rng(1).integers(0, 2**64, 3000, np.uint64)
    for shards in (1, 2, 24, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [_jump(int(k), shards) for k in keys]
    before, after = sharding.jump_hash(keys, 24), sharding.jump_hash(keys, 25)
    assert set(after[before != after]) == {24}
    assert 60 < (before != after).sum() < 180


def test_slots_have_no_gaps(spark):
    rows = [(i, "x") for i in range(500)] + [(7, "x")] * 300 + [(None, None)] * 20
    table = spark.createDataFrame(rows, "id long, slot string").repartition(5)
    got = sharding.assign_shards(table, "id", 6).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 6)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.id for r in got) == Counter(i for i, _ in rows)
    assert {r.id: r.shard for r in sharding.assign_shards(table.limit(100), "id", 6).collect()}.items() <= {r.id: r.shard for r in got}.items()
    assert sharding.assign_shards(table.limit(0), "id", 6).count() == 0


def test_written_shards_hold_their_rows(spark, scratch):
    table = spark.range(1000).withColumn("text", F.concat(F.lit("t"), "id"))
    sharding.write_shards(table, f"{scratch}/shards", "id", 4)
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.select("id", "text").exceptAll(table).isEmpty() and back.count() == 1000
    assert back.where(F.col("shard") != sharding.shard_of(F.col("id"), 4)).isEmpty()


def _sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(nodes, width):
    """The top digest, and for each leaf its siblings level by level."""
    beside, where = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(where):
            start = at // width * width
            beside[leaf].append((nodes[start:at], nodes[at + 1 : start + width]))
            where[leaf] = at // width
        nodes = [_sha(*nodes[i : i + width]) for i in range(0, len(nodes), width)]
    return nodes[0], beside


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 3}, {"a": 70, "b": 1, None: 2}, {f"s{i:02}": i % 4 + 1 for i in range(11)} | {"": 30}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(n * 1000 - i, s, None if i % 5 == 0 else f"Text é {i}") for n, (s, size) in enumerate(sizes.items()) for i in range(size)]
    table = spark.createDataFrame(rows, "id long, source string, text string").repartition(3)
    digest = manifest.row_digest([F.col("id"), F.col("text")])
    built = manifest.build_manifest(table.withColumn("digest", digest), "source", "id", width=3)
    got = {r.id: r for r in built.withColumns({
        "fold": manifest.folded(F.col("digest"), F.col("proof")), "siblings": manifest.proof_digest(F.col("proof")),
        "wrong": manifest.folded(F.sha2("digest", 256), F.col("proof"))}).collect()}
    assert len(got) == len(rows)
    groups = defaultdict(list)
    for key, source, text in sorted(rows):
        coded = [f"{len(t.encode())}:{t}" if t is not None else "-" for t in (str(key), text)]
        groups[source].append((key, _sha(*coded)))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    tops = {s: _tree([d for _, d in groups[s]], 3) for s in order}
    root, above = _tree([tops[s][0] for s in order], 3)
    for n, source in enumerate(order):
        for (key, leaf), beside in zip(groups[source], tops[source][1]):
            siblings = [x for before, after in beside + above[n] for x in before + after]
            r = got[key]
            assert (r.digest, r.subroot, r.root, r.fold, r.siblings) == (leaf, tops[source][0], root, root, _sha(*siblings))
            assert r.wrong != root and r.text in {t for k, _, t in rows if k == key}


def test_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a", "d")] * 20 + [(None, "a", "e")], "id long, source string, digest string")
    rows = manifest.build_manifest(table, "source", "id").withColumn("fold", manifest.folded(F.col("digest"), F.col("proof"))).collect()
    assert len(rows) == 21 and all(r.fold == r.root for r in rows)
    assert manifest.build_manifest(table.limit(0), "source", "id").count() == 0
