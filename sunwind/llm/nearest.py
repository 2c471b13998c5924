"""Exact top-k search by inner product, with bounds from segment statistics.

Vectors are cut into segments.  With the mean and the deviation of each
segment, the Cauchy-Schwarz inequality bounds an inner product from above,
which bounds the distance from below.  A few long segments give a first bound
for all pairs, many short ones a closer bound for those that are left, and
only what survives both is computed in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sunwind.llm.common import stored

_BLOCK = 4096  # vectors compared in one step


def segment_statistics(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Weighted means and deviations per segment: the product of two rows is at least that of their vectors."""
    parts = np.array_split(vectors.astype(np.float64), segments, axis=1)
    roots = np.sqrt([p.shape[1] for p in parts])
    means = np.column_stack([p.mean(axis=1) for p in parts])
    spread = np.column_stack([p.std(axis=1) for p in parts])
    return np.hstack([means * roots, spread * roots])


def block_top(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, levels: Sequence[int]) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Per query: its row, and ids and scores of its ``k`` best vectors of the block (more when the last ones tie)."""
    coarse, *finer = [(segment_statistics(queries, n), segment_statistics(vectors, n)) for n in levels if n <= vectors.shape[1]]
    bounds, found = coarse[0] @ coarse[1].T + 1e-6, []
    exact_queries, exact = queries.astype(np.float64), vectors.astype(np.float64)
    for i in range(len(queries)):
        bound = bounds[i]
        bound[ids == own[i]] = -np.inf
        first = np.argpartition(-bound, min(k, len(ids) - 1))[: k + 1] if len(ids) > k else np.arange(len(ids))
        first = first[np.isfinite(bound[first])]
        scores = np.sort(exact[first] @ exact_queries[i])[::-1]
        least = scores[k - 1] if len(scores) >= k else -np.inf
        left = np.flatnonzero((bound >= least) & np.isfinite(bound))
        for query_part, vector_part in finer:
            left = left[vector_part[left] @ query_part[i] + 1e-6 >= least]
        scores = exact[left] @ exact_queries[i]
        if len(scores) > k:
            best = scores >= np.partition(scores, -k)[-k]
            left, scores = left[best], scores[best]
            order = np.lexsort((ids[left], -scores))[:k]
            left, scores = left[order], scores[order]
        found.append((i, ids[left], scores.astype(np.int64)))
    return found


def _blocks(vectors: DataFrame, name: str, size: int) -> DataFrame:
    """Vectors packed into rows of up to ``size``: ``{name}_ids`` and ``{name}_parts``, one array after the other."""
    groups = max(1, -(-vectors.count() // size))
    group = F.pmod(F.xxhash64("id", "parts"), F.lit(groups))
    rows = vectors.groupBy(group.alias(f"{name}_block")).agg(F.collect_list(F.struct("id", "parts")).alias("rows"))
    return rows.select(f"{name}_block", F.col("rows.id").alias(f"{name}_ids"), F.flatten("rows.parts").alias(f"{name}_parts"))


def top_products(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    vector: str = "embedding",
    key: str = "vec_id",
    scale: float = 64.0,
    levels: Sequence[int] = (4, 16),
) -> DataFrame:
    """The ``k`` vectors of the highest inner product for each query, every row but the query's own a candidate.

    Components become ``floor(scale * x)``, so scores are whole numbers.
    ``query_id``, ``rank`` from 1, ``key`` and ``score``; ties go to the
    smaller key.  Rows whose vector is null, empty or holds a null or a
    non-finite component take no part, nor do rows without a key.  All
    vectors must have the same length.  Rows that share a key count as the
    query's own.
    """
    value = F.col(vector)
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = stored(
        vectors.where(value.isNotNull() & (F.size(value) > 0) & sound & F.col(key).isNotNull()).select(
            F.col(key).cast("long").alias("id"),
            F.transform(value, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("parts"),
            is_query.alias("asks"),
        ),
        "vectors",
    )
    asked = stored(_blocks(whole.where("asks").select("id", "parts"), "query", _BLOCK // 4), "queries")
    searched = _blocks(whole.select("id", "parts"), "vector", _BLOCK)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own, ids = (batch.column(c)[row].values.to_numpy() for c in ("query_ids", "vector_ids"))
                queries, others = (batch.column(c)[row].values.to_numpy() for c in ("query_parts", "vector_parts"))
                found = block_top(queries.reshape(len(own), -1), own, others.reshape(len(ids), -1), ids, k, levels)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(own, [len(x) for _, x, _ in found])),
                        pa.array(np.concatenate([x for _, x, _ in found])),
                        pa.array(np.concatenate([s for *_, s in found])),
                    ],
                    names=["query_id", "id", "score"],
                )

    # Each block of queries meets each block of vectors once: rows here are blocks, not vectors.
    last = asked.agg(F.max("query_block")).first()[0]
    meeting = searched.withColumn("query_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last or 0).cast("long"))))
    found = meeting.join(asked, "query_block").mapInArrow(search, "query_id long, id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(key), "score"
    )
