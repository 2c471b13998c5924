"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunwind.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it reaches) for every node of the links ``(a, b)``.

    In each round every node moves to its least neighbour, and on to that one's
    least neighbour.  Nodes that meet become one, links within one node
    vanish, and the rest make a smaller graph for the next round.  Rounds are
    written to the shared folder; nothing but a count comes to the driver.
    Links of a node with itself are ignored; repeated links do no harm.
    """
    links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a != b").distinct(), "links")
    roots = None
    while True:
        both = links.union(links.select("b", "a"))
        near = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("near")), "near")
        onward = near.select(F.col("node").alias("near"), F.col("near").alias("top"))
        moves = stored(near.join(onward, "near").select("node", "top"), "moves")
        if roots is None:
            roots = moves.select("node", F.col("top").alias("root"))
        else:
            further = moves.select(F.col("node").alias("root"), "top")
            roots = roots.join(further, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
        roots = stored(roots, "roots")
        a, b = (moves.select(F.col("node").alias(c), F.col("top").alias(f"top_{c}")) for c in "ab")
        moved = links.join(a, "a").join(b, "b").where("top_a != top_b")
        links = stored(moved.select(F.least("top_a", "top_b").alias("a"), F.greatest("top_a", "top_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            return roots
