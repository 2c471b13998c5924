"""A manifest of a dataset: one digest for all rows, and a short proof for each.

Rows are leaves of a hash tree per source, and the trees' tops are leaves of
one more tree.  A leaf's proof are the digests beside its path to the root.
With them anyone can check that a row belongs to the dataset as it was.

Proofs grow by pointer jumping.  At first every node knows the siblings in
its own run and points to its parent.  Then the table is joined with itself:
each node takes over what the node it points to knows, and where that one
points.  The distance doubles each time, so few joins reach the root however
many rows there are.  Leaves come last, as runs: only their parents, a small
part of the nodes, take part in the jumps.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunwind.llm.common import beside, numbered, stored

_STEPS = "array<struct<before: string, after: string>>"
_NODE = "struct<tree: bigint, level: int, place: bigint>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as its length in UTF-8 bytes, a colon and its text, or a dash if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _beside(members: Column, place: Column) -> Column:
    """The digests before and after one of a run's members."""
    before, after = F.slice(members, F.lit(1), place), F.slice(members, place + 2, F.size(members))
    return F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))


def _node(tree: Column, level: int, place: Column) -> Column:
    return F.struct(tree.alias("tree"), F.lit(level).alias("level"), place.alias("place")).cast(_NODE)


def _above(level: int, width: int, top: Column) -> Column:
    """What the nodes of a run point to: their parent, or ``top`` where that is the tree's only node."""
    more = F.col("nodes") > width
    return F.when(more, _node(F.col("tree"), level + 1, F.col("run"))).otherwise(top)


def _grow(nodes: DataFrame, level: int, width: int, top: Column, name: str) -> tuple[list[DataFrame], DataFrame, int]:
    """Build trees upwards from ``nodes`` (``tree``, ``place``, ``digest``, and ``nodes`` of that tree on this level).

    Returns what each node knows, the trees' top digests and the last level.
    """
    known, tops = [], []
    while True:
        tops.append(nodes.where("nodes = 1").select("tree", "digest"))
        wide = nodes.where("nodes > 1")
        if wide.isEmpty():
            return known, reduce(DataFrame.union, tops), level
        members = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda m: m.digest)
        grouped = wide.groupBy("tree", F.floor(F.col("place") / width).alias("run"), "nodes").agg(members.alias("members"))
        runs = stored(grouped, f"{name}-{level}")
        each = runs.select("*", F.explode(F.sequence(F.lit(0), F.size("members") - 1)).alias("i"))
        known.append(each.select(
            _node(F.col("tree"), level, F.col("run") * width + F.col("i")).alias("node"),
            _above(level, width, top).alias("up"), F.array(_beside(F.col("members"), F.col("i"))).alias("steps"),
        ))
        digest = F.sha2(F.array_join("members", ""), 256)
        nodes = runs.select("tree", F.col("run").alias("place"), digest.alias("digest"), F.ceil(F.col("nodes") / width).alias("nodes"))
        level += 1


def _jumped(known: list[DataFrame], levels: int) -> DataFrame:
    """``node`` and its ``steps`` all the way to the root."""
    pointers = stored(reduce(DataFrame.union, known), "pointers-1")
    distance = 1
    while distance < levels:
        # Nodes this far up are few; only they can be pointed to.
        high = pointers.where((F.col("node.tree") < 0) | (F.col("node.level") > distance))
        further = high.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        steps = F.concat("steps", F.coalesce("more", F.array().cast(_STEPS)))
        distance *= 2
        pointers = stored(pointers.join(further, "up", "left").select("node", F.col("next").alias("up"), steps.alias("steps")), f"pointers-{distance}")
    return pointers.select("node", "steps")


def build_manifest(leaves: DataFrame, group: str, key: str, width: int = 16) -> DataFrame:
    """Every leaf with the ``subroot`` of its group, the ``root`` and its ``proof``.

    ``leaves`` holds a ``digest`` per row.  In each group (null is one) they
    ascend by ``key``, then by digest, and every ``width`` consecutive nodes
    become the digest of their digests.  The groups' tops, ordered by group,
    go on likewise.  ``proof`` lists for each run on the way up the digests
    before and after the path, joined; it is empty for the only row of a
    table.  Other columns are kept, but for ones named like the new ones.
    An empty table gives no rows.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof", "position")]
    placed = numbered(leaves.select(*kept), [group], [key, "digest"], "leaves")
    sizes = placed.groupBy(F.col(group).alias("_group")).agg(F.count(F.lit(1)).alias("nodes"))
    trees = stored(numbered(sizes, [], ["_group"], "groups").withColumnRenamed("position", "tree"), "trees")
    rows = placed.select("position", F.struct(*kept).alias("row")).join(beside(trees), F.col(f"row.{group}").eqNullSafe(F.col("_group")))
    members = F.array_sort(F.collect_list(F.struct("position", "row")), lambda a, b: (a.position - b.position).cast("int"))
    runs = stored(rows.groupBy("tree", "nodes", F.floor(F.col("position") / width).alias("run")).agg(members.alias("members")), "runs")

    digests = F.transform("members", lambda m: m.row.digest)
    digest = F.when(F.col("nodes") == 1, digests[0]).otherwise(F.sha2(F.array_join(digests, ""), 256))
    parents = runs.select("tree", F.col("run").alias("place"), digest.alias("digest"), F.ceil(F.col("nodes") / width).alias("nodes"))
    top = _node(F.lit(-1).cast("long"), 0, F.col("tree"))
    known, subroots, levels = _grow(parents, 1, width, top, "nodes")
    subroots = stored(subroots, "subroots")
    tops = subroots.select(F.lit(-1).cast("long").alias("tree"), F.col("tree").alias("place"), "digest", F.lit(subroots.count()).cast("long").alias("nodes"))
    known_above, root, levels_above = _grow(tops, 0, width, F.lit(None).cast(_NODE), "groups")
    found = root.first()

    each = runs.select("tree", "nodes", _above(0, width, top).alias("node"), digests.alias("digests"), "members")
    if known or known_above:
        each = each.join(_jumped(known + known_above, levels + levels_above), "node", "left")
    else:
        each = each.withColumn("steps", F.lit(None).cast(_STEPS))
    each = each.join(beside(subroots.select("tree", F.col("digest").alias("subroot"))), "tree")
    one = each.select("nodes", "digests", "steps", "subroot", F.posexplode("members").alias("i", "member"))
    own = F.when(F.col("nodes") > 1, F.array(_beside(F.col("digests"), F.col("i")))).otherwise(F.array().cast(_STEPS))
    proof = F.concat(own, F.coalesce("steps", F.array().cast(_STEPS)))
    return one.select("member.row.*", "subroot", F.lit(found and found.digest).cast("string").alias("root"), proof.alias("proof"))


def folded(digest: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step.before, below, step.after), 256))


def proof_digest(proof: Column) -> Column:
    """One digest for all siblings of a proof, from the leaf's run up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)
