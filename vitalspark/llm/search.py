"""Exact search for the vectors with the highest inner products.

Vectors are cut into segments.  A segment's mean and deviation from it bound
its part of any inner product, so a few numbers per vector rule out most
candidates, first with few long segments, then with more short ones; exact
scores are computed for what is left.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vitalspark.session import materialize

# Queries sent to the executors at a time: what bounds each broadcast.
QUERIES = 8192
# Candidates scored at a time.
CANDIDATES = 1024
# Segments per vector, from coarse to fine.
LEVELS = (4, 16)


def whole(vectors: DataFrame, id_col: str, vec_col: str, scale: int) -> DataFrame:
    """(``id``, ``v``): vectors as floor(scale * x), without those that are
    null or hold null or non-finite components."""
    x = F.transform(vec_col, lambda c: c.cast("double"))
    good = F.col(vec_col).isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(good & (F.size(vec_col) > 0)).select(
        F.col(id_col).alias("id"), F.transform(x, lambda c: F.floor(c * scale).cast("double")).alias("v")
    )


def summary(v: np.ndarray, segments: int) -> np.ndarray:
    """Numbers whose inner product is at least that of the vectors.

    With m, s the mean and root sum of squared deviations of a segment of n
    numbers, x * y sums to at most n * m_x * m_y + s_x * s_y.
    """
    parts = np.array_split(v, min(segments, v.shape[1]), axis=1)
    means = [p.mean(axis=1) * np.sqrt(p.shape[1]) for p in parts]
    spread = [np.sqrt(((p - p.mean(axis=1, keepdims=True)) ** 2).sum(axis=1)) for p in parts]
    return np.stack(means + spread, axis=1)


def best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Places of each query's k highest scores, ties to smaller ids."""
    order = np.lexsort((ids, -score, query))
    ranked = query[order]
    start = np.concatenate([[0], np.flatnonzero(np.diff(ranked)) + 1]) if len(ranked) else np.empty(0, dtype=int)
    nth = np.arange(len(ranked)) - np.repeat(start, np.diff(np.append(start, len(ranked))))
    return order[nth < k]


def search_block(candidates: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The k best candidates per partition for a block of queries."""
    sent = candidates.sparkSession.sparkContext.broadcast((ids, queries, [summary(queries, n) for n in LEVELS]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries, levels = sent.value
        # Each query's k-th best score so far, which no better match is below.
        floor = np.full(len(ids), -np.inf)
        none = np.empty(0, dtype=np.int64)
        query, found, score = none, none, none
        for b in batches:
            for at in range(0, b.num_rows, CANDIDATES):
                part = b.slice(at, CANDIDATES)
                names = np.asarray(part.column(0))
                v = np.asarray(part.column(1).flatten()).reshape(len(names), -1)
                alive, open_ = np.arange(len(names)), np.arange(len(ids))
                for n, asked in zip(LEVELS, levels, strict=True):
                    # One unit covers rounding of sums that are whole numbers.
                    bound = summary(v[alive], n) @ asked[open_].T
                    may = bound + 1 + 1e-9 * np.abs(bound) >= floor[open_]
                    alive, open_ = alive[may.any(axis=1)], open_[may.any(axis=0)]
                exact = v[alive] @ queries[open_].T
                exact[names[alive][:, None] == ids[open_][None, :]] = -np.inf
                if len(alive) >= k:
                    floor[open_] = np.maximum(floor[open_], np.partition(exact, -k, axis=0)[-k])
                c, q = np.nonzero((exact >= floor[open_]) & (exact > -np.inf))
                query = np.concatenate([query, open_[q]])
                found = np.concatenate([found, names[alive][c]])
                score = np.concatenate([score, exact[c, q].astype(np.int64)])
                keep = best(query, found, score, k)
                query, found, score = query[keep], found[keep], score[keep]
                full = np.bincount(query, minlength=len(ids)) == k
                last = np.full(len(ids), np.inf)
                np.minimum.at(last, query, score)
                floor = np.where(full, np.maximum(floor, last), floor)
        yield pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(score)], names=["query_id", "id", "score"])

    return candidates.mapInArrow(scan, "query_id long, id long, score long")


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id", vec_col: str = "embedding") -> DataFrame:
    """Each query's ``k`` vectors with the highest inner product.

    Returns ``query_id``, ``rank`` from 1, ``id_col`` and the whole-number
    ``score`` of vectors taken as floor(scale * x); ties go to smaller ids.  A
    query's own id is no candidate.  Only vectors of the same length are
    compared; null vectors and those with null or non-finite components take
    no part.  Ids are whole numbers; of a repeated query id the smallest vector
    counts.  Scores are exact below 2**53.
    """
    candidates = materialize(whole(vectors, id_col, vec_col, scale).withColumn("d", F.size("v")), "vectors")
    asked = whole(queries, id_col, vec_col, scale).groupBy("id").agg(F.min("v").alias("v"))
    asked = materialize(asked.withColumn("d", F.size("v")), "queries")
    found = []
    for (size,) in asked.select("d").distinct().collect():
        same = candidates.where(F.col("d") == size).select("id", "v")
        # Queries pass the driver in blocks of bounded size.
        for block in batched(asked.where(F.col("d") == size).select("id", "v").toLocalIterator(), QUERIES):
            ids = np.array([r["id"] for r in block], dtype=np.int64)
            found.append(materialize(search_block(same, ids, np.array([r["v"] for r in block]), k), "found"))
    if not found:
        return vectors.sparkSession.createDataFrame([], f"query_id long, rank int, `{id_col}` long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
