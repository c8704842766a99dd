"""Exact k-means in whole numbers, with distances ruled out by Ptolemy's inequality.

For any four points the products of opposite sides bound the product of the
diagonals. With two fixed pivots p and s, a vector x is therefore at least
``|d(c,p) d(x,s) - d(c,s) d(x,p)| / d(p,s)`` from a centroid c. The distances
``d(x,.)`` never change and are stored with the vectors, so each round measures
only centroids against pivots. Centroids whose bound, rounded down, exceeds the
distance of the most promising one are ruled out; the others are measured
exactly.

Each round is one scan that sends a sum per centroid, task and component.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import stored, whole_vectors

#: Vectors, first in the order of starting centroids, among which pivots are chosen.
PIVOT_SAMPLE = 256


@dataclass(frozen=True)
class Pivots:
    """Pairs of far-apart vectors: ``points[2 * i]`` and ``points[2 * i + 1]`` are ``apart[i]`` from each other."""

    points: np.ndarray
    apart: np.ndarray

    @classmethod
    def chosen_from(cls, sample: np.ndarray, pairs: int) -> Pivots:
        """The farthest pairs of a sample, no vector twice; fewer if the sample has no more different vectors."""
        apart = lengths(sample[:, None, :] - sample[None, :, :])
        picked, distance = [], []
        while len(distance) < pairs and apart.size and apart.max() > 0:
            i, j = np.unravel_index(apart.argmax(), apart.shape)
            picked += [sample[i], sample[j]]
            distance.append(apart[i, j])
            apart[[i, j], :] = apart[:, [i, j]] = 0
        return cls(np.array(picked, np.int64).reshape(len(picked), sample.shape[1]), np.array(distance))

    def distances(self, vectors: np.ndarray) -> np.ndarray:
        return np.stack([lengths(vectors - p) for p in self.points], axis=1) if len(self.points) else np.zeros((len(vectors), 0))

    def least(self, vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
        """Lower bounds of all distances from vectors to centroids, both given by their distances to the pivots."""
        bound = np.zeros((len(vectors), len(centroids)))
        for i, apart in enumerate(self.apart):
            a = vectors[:, 2 * i + 1, None] * centroids[None, :, 2 * i]
            b = vectors[:, 2 * i, None] * centroids[None, :, 2 * i + 1]
            # The products' rounding errors are far below this part of them.
            np.maximum(bound, (np.abs(a - b) - 1e-12 * (a + b)) / apart, out=bound)
        return bound


def lengths(differences: np.ndarray) -> np.ndarray:
    return np.sqrt((differences * differences).sum(axis=-1).astype(np.float64))


def assign(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: Pivots) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroid and squared distance of each vector, and how many distances were measured."""
    bound = pivots.least(to_pivots, pivots.distances(centroids))
    guess, rows = bound.argmin(axis=1), np.arange(len(vectors))
    squared = np.full(bound.shape, np.iinfo(np.int64).max)
    squared[rows, guess] = ((vectors - centroids[guess]) ** 2).sum(axis=1)
    open_ = bound * (1 - 1e-9) <= np.sqrt(squared[rows, guess].astype(np.float64))[:, None]
    open_[rows, guess] = False
    for c, centroid in enumerate(centroids):
        left = np.flatnonzero(open_[:, c])
        squared[left, c] = ((vectors[left] - centroid) ** 2).sum(axis=1)
    nearest = squared.argmin(axis=1)
    return nearest, squared[rows, nearest], int(open_.sum()) + len(rows)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3, pairs: int = 4
) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of the vectors of ``size`` components.

    ``vectors`` has ``vec_id`` and ``embedding``. Components are scaled and
    rounded down to whole numbers (at most 2**27 in size; larger ones count as
    that). Centroids start as the vectors whose ids have the least hashes under
    ``seed``; each round moves them to the rounded-down mean of their vectors.
    Equal distances go to the smaller number, and an empty centroid stays.

    Vectors that are null, of another size or hold null or non-finite components
    take no part. Repeated rows count each; a null id hashes as an empty one. A
    table of fewer vectors than ``clusters`` has as many centroids as vectors.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, scale, 1 << 27).filter(F.size("vector") == size).select("vec_id", "vector")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    sample = [r["vector"] for r in rows.orderBy(order, "vector").limit(max(clusters, PIVOT_SAMPLE)).collect()]
    sample = np.array(sample, np.int64).reshape(len(sample), size)
    centroids, pivots = sample[:clusters], Pivots.chosen_from(sample[:PIVOT_SAMPLE], pairs)
    kind = vectors.schema["vec_id"].dataType.simpleString()

    def measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(to_pivots=list(pivots.distances(np.stack(batch["vector"]).astype(np.int64))))

    table = stored(rows.mapInPandas(measured, f"vec_id {kind}, vector array<int>, to_pivots array<double>"), "pivot-distances")

    def matrices(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        return np.stack(batch["vector"]).astype(np.int64), np.stack(batch["to_pivots"])

    for _ in range(rounds if len(centroids) else 0):

        def sums(batches: Iterator[pd.DataFrame], centroids: np.ndarray = centroids) -> Iterator[pd.DataFrame]:
            # Column 0 counts vectors, the others sum components.
            total = np.zeros((len(centroids), size + 1), np.int64)
            for batch in batches:
                if len(batch):
                    own, to_pivots = matrices(batch)
                    nearest = assign(own, to_pivots, centroids, pivots)[0]
                    for c in range(len(centroids)):
                        total[c] += [int((nearest == c).sum()), *own[nearest == c].sum(axis=0)]
            c, column = np.divmod(np.arange(total.size), size + 1)
            yield pd.DataFrame({"cluster": c, "column": column, "total": total.reshape(-1)})

        moved = np.zeros((len(centroids), size + 1), object)
        parts = table.mapInPandas(sums, "cluster int, column int, total long")
        for r in parts.groupBy("cluster", "column").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
            moved[r["cluster"], r["column"]] = int(r["total"])
        means = [[x // row[0] for x in row[1:]] if row[0] else old.tolist() for row, old in zip(moved, centroids, strict=True)]
        centroids = np.array(means, np.int64)

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                cluster, distance, _ = assign(*matrices(batch), centroids, pivots)
                yield pd.DataFrame({"vec_id": batch["vec_id"], "cluster": cluster, "distance": distance})

    assigned = stored(table.mapInPandas(nearest, f"vec_id {kind}, cluster int, distance long"), "assigned-vectors")
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    found = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    summary = [(c, found[c], sum(found.values()), digests[c]) for c in sorted(found)]
    summary = spark.createDataFrame(summary, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", *summary.columns[1:])
