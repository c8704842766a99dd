"""Nearest neighbours by counting collisions of one-dimensional projections.

Every vector is projected onto ``projections`` random directions, and each
direction keeps its projections in a sorted array. A query opens a window
around its own projection in every array. Vectors that fall into the window
of enough directions are likely near and are verified with the exact measure.
If too few pass, all windows widen (virtual rehashing: nothing is hashed
anew, the window only takes in more of the same array) and the counts go on
from where they were.

The measure is the inner product. Vectors get one more coordinate that makes
them all equally long, after which the largest inner product is the smallest
distance and the windows apply to vectors of any length.

Vectors and queries are dealt into blocks of bounded size and every block of
queries meets every block of vectors once, so a task's memory does not depend
on the table's size or on how many equal vectors it holds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Search:
    """Parameters of the index.

    ``verified_share`` is the least share of a block that must pass the
    collision threshold before a query stops widening its windows: more gives
    higher recall for more work. It is never less than ``least_verified``
    vectors, so small tables are searched exactly. ``threshold`` is the share of
    directions in which a vector has to collide.
    """

    neighbours: int = 20
    projections: int = 64
    threshold: float = 0.45
    verified_share: float = 0.45
    least_verified: int = 1_000
    widen: float = 1.1
    first_share: float = 0.43
    block_vectors: int = 10_000
    block_queries: int = 8_000
    seed: int = 7


class CollisionIndex:
    """Sorted projections of one block of vectors, made equally long for the given largest length."""

    def __init__(self, vectors: np.ndarray, longest: float, search: Search):
        self.search, self.vectors = search, vectors
        self.rough = vectors.astype(np.float32)
        self.slack = 1e-5 * longest
        size = vectors.shape[1]
        self.directions = np.random.default_rng(search.seed).standard_normal((size + 1, search.projections))
        missing = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0.0))
        projected = (np.hstack([vectors, missing[:, None]]) @ self.directions).T / longest
        self.order = np.argsort(projected, axis=1, kind="stable")
        self.sorted = np.take_along_axis(projected, self.order, axis=1)

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Positions of the vectors that collide with the query often enough."""
        search, n = self.search, self.sorted.shape[1]
        own = (query / np.linalg.norm(query)) @ self.directions[:-1]
        need = max(1, math.ceil(search.threshold * search.projections))
        enough = min(n, max(search.least_verified, 2 * search.neighbours, math.ceil(search.verified_share * n)))
        counts = np.zeros(n, np.int64)
        reach = np.quantile(np.abs(self.sorted[:, :: max(1, n // 64)] - own[:, None]), search.first_share)
        reach = max(float(reach), 1e-6)
        low = high = [int(np.searchsorted(row, x)) for row, x in zip(self.sorted, own, strict=True)]
        while True:
            new_low = [int(row.searchsorted(x - reach)) for row, x in zip(self.sorted, own, strict=True)]
            new_high = [int(row.searchsorted(x + reach, "right")) for row, x in zip(self.sorted, own, strict=True)]
            reached = [row[a:b] for row, a, b in zip(self.order, new_low, low, strict=True)]
            reached += [row[a:b] for row, a, b in zip(self.order, high, new_high, strict=True)]
            counts += np.bincount(np.concatenate(reached), minlength=n)
            low, high = new_low, new_high
            found = np.flatnonzero(counts >= need)
            if len(found) >= enough:
                return found
            reach *= search.widen


    def nearest(self, query: np.ndarray, near: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best of the positions ``near`` with their exact scores, ties to the smaller id.

        Single precision sorts out those that are too far by more than its
        rounding error; the others are measured in double precision.
        """
        most = self.search.neighbours
        if len(near) > most:
            rough = self.rough[near] @ query.astype(np.float32)
            least = np.partition(rough, -most)[-most] - self.slack * np.linalg.norm(query)
            near = near[rough >= least]
        score = (self.vectors[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -score))[:most]
        return near[best], score[best]


def _nearest_in_block(queries: pd.DataFrame, rows: pd.DataFrame, longest: float, search: Search) -> pd.DataFrame:
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    if len(rows) and len(queries):
        ids = rows["vec_id"].to_numpy()
        index = CollisionIndex(np.array(rows["vector"].tolist(), np.float64), longest, search)
        for query_id, query in zip(queries["query_id"], queries["vector"], strict=True):
            query = np.asarray(query, np.float64)
            near = index.candidates(query)
            near, score = index.nearest(query, near[ids[near] != query_id], ids)
            out["query_id"].append(np.full(len(near), query_id))
            out["vec_id"].append(ids[near])
            out["score"].append(score)
    kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
    return pd.DataFrame({c: np.concatenate([np.zeros(0, kinds[c]), *v]) for c, v in out.items()})


def nearest(vectors: DataFrame, is_query: Column, search: Search = Search()) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's nearest other rows by inner product.

    ``vectors`` has ``vec_id`` and ``embedding``. Equal scores go to the smaller
    ``vec_id``; a query never finds its own id. Rows without an id, and vectors
    that are null, empty, zero or hold null or non-finite components, take no
    part; neither do those of another length than the most frequent one.
    Repeated ids count once, with the least of their vectors.
    """
    usable = (
        "vec_id is not null and size(vector) > 0 and exists(vector, x -> x != 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks")
    ).filter(F.expr(usable))
    if vectors.groupBy(F.col("vec_id").cast("long").alias("vec_id")).count().filter("vec_id is not null and count > 1").take(1):
        rows = rows.groupBy("vec_id", F.size("vector")).agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
        rows = rows.select("vec_id", "vector", "asks")
    length = F.sqrt(F.expr("aggregate(vector, 0D, (a, x) -> a + x * x)"))
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("asks").cast("long")).alias("asking"), F.max(length).alias("longest")
    )
    main = sizes.orderBy(F.desc("n"), "size").first()
    if main is None:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.filter(F.size("vector") == main["size"])
    vector_blocks = math.ceil(main["n"] / search.block_vectors)
    query_blocks = max(1, math.ceil((main["asking"] or 0) / search.block_queries))
    longest = main["longest"] * (1 + 1e-12)

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def dealt(blocks: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")

    candidates = rows.select("vec_id", "vector", dealt(vector_blocks).alias("vb"), every(query_blocks).alias("qb"))
    queries = rows.filter("asks").select(
        F.col("vec_id").alias("query_id"), "vector", dealt(query_blocks).alias("qb"), every(vector_blocks).alias("vb")
    )
    partial = (
        queries.groupBy("vb", "qb")
        .cogroup(candidates.groupBy("vb", "qb"))
        .applyInPandas(
            lambda q, v: _nearest_in_block(q, v, longest, search), "query_id long, vec_id long, score double"
        )
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        partial.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= search.neighbours)
        .select("query_id", "rank", "vec_id", "score")
    )
