"""Hard negatives by a multiway hyperplane tree with distance ranges.

Every node of the tree has some split points, far from each other, and each row
goes to the subtree of the nearest one. For every split point and every subtree
the node stores the range of their distances. An anchor looks for rows whose
score lies in a window, which is a ring around the anchor. A subtree is left
out if some split point's range shows that none of its rows can lie in the
ring. Rows of the leaves are scored exactly, and the best found so far narrow
the ring.

Scores are inner products. One more coordinate makes all rows equally long, so
that a higher score is a smaller distance.

The root lies in Spark: its subtrees are cut into blocks of bounded size, each
searched by one task, and an anchor is sent only to blocks its ring can meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import stored, whole_vectors

#: Scores stay below 2**52, so that double precision holds them exactly.
MOST_SCORE = 1 << 52


@dataclass(frozen=True)
class Tree:
    """Sizes of the tree and of the blocks that tasks search."""

    ways: int = 16
    leaf: int = 1024
    root_ways: int = 64
    root_sample: int = 4096
    block_rows: int = 10_000
    block_anchors: int = 50_000


@dataclass(frozen=True)
class Sphere:
    """Distances between points lifted onto a sphere by one more coordinate."""

    squared_radius: float

    @property
    def slack(self) -> float:
        """More than the rounding error of any distance."""
        return 1e-6 * (1 + self.squared_radius**0.5)

    def lift(self, rows: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self.squared_radius - (rows * rows).sum(axis=1), 0))

    def between(self, rows: np.ndarray, points: np.ndarray) -> np.ndarray:
        products = rows @ points.T + self.lift(rows)[:, None] * self.lift(points)[None, :]
        return np.sqrt(np.maximum(2 * (self.squared_radius - products), 0))

    def from_anchors(self, anchors: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Distance at which rows have ``score`` for each anchor; anchors aren't lifted."""
        own = (anchors * anchors).sum(axis=1)
        return np.sqrt(np.maximum((own + self.squared_radius).reshape(-1, *[1] * (score.ndim - 1)) - 2.0 * score, 0))


@dataclass(frozen=True)
class Split:
    """Split points of a node, and the least and greatest distance of point i to rows of subtree j."""

    points: np.ndarray
    least: np.ndarray
    most: np.ndarray

    def reach(self, sphere: Sphere, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest distance that each anchor can have to rows of each subtree."""
        away = sphere.from_anchors(anchors, anchors @ self.points.T)[:, :, None]
        nearest = np.maximum(away - self.most, self.least - away).max(axis=1)
        return nearest - sphere.slack, (away + self.most).min(axis=1) + sphere.slack


def far_apart(rows: np.ndarray, ways: int, sphere: Sphere) -> np.ndarray:
    """Up to ``ways`` different rows, each the farthest from those before it."""
    picked = [0]
    nearest = sphere.between(rows, rows[:1])[:, 0]
    while len(picked) < ways and nearest.max() > sphere.slack:
        picked.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, sphere.between(rows, rows[picked[-1:]])[:, 0])
    return rows[picked]


class Best:
    """The highest scores found for every anchor and window, ties to the smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, most: int):
        self.low, self.high = low.copy(), high
        self.score = np.full((*low.shape, most), -MOST_SCORE)
        self.ids = np.zeros((*low.shape, most), np.int64)

    def ring(self, sphere: Sphere, anchors: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest distance of rows still of use to each of ``anchors``; nothing lies within if none is."""
        low, high = self.low[anchors], self.high[anchors]
        least, most = (np.where(low <= high, x, -MOST_SCORE * s) for x, s in ((high, 1), (low, -1)))
        inner, outer = sphere.from_anchors(vectors, least.max(axis=1)), sphere.from_anchors(vectors, most.min(axis=1))
        none = (low > high).all(axis=1)
        return np.where(none, np.inf, inner), np.where(none, -np.inf, outer)

    def add(self, anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``scores[i, j]`` of anchor ``anchors[i]`` and row ``ids[j]``; ids ascend."""
        n, most = len(ids), self.score.shape[2]
        # A score and its row's place in one number: higher scores first, then smaller ids.
        ranked = scores * n + np.arange(n - 1, -1, -1)
        for w in range(self.low.shape[1]):
            fits = (scores >= self.low[anchors, w, None]) & (scores <= self.high[anchors, w, None])
            some = np.flatnonzero(fits.any(axis=1))
            if not len(some):
                continue
            key = np.where(fits[some], ranked[some], -MOST_SCORE * n)
            if n > most:
                key = -np.partition(-key, most - 1, axis=1)[:, :most]
            score, place = np.divmod(key, n)
            at = anchors[some]
            score = np.concatenate([self.score[at, w], score], axis=1)
            found = np.concatenate([self.ids[at, w], ids[n - 1 - place]], axis=1)
            order = np.lexsort((found, -score), axis=1)[:, :most]
            self.score[at, w] = np.take_along_axis(score, order, axis=1)
            self.ids[at, w] = np.take_along_axis(found, order, axis=1)
            self.low[at, w] = np.maximum(self.low[at, w], self.score[at, w, -1])


class Block:
    """The tree over one block of rows."""

    def __init__(self, rows: pd.DataFrame, sphere: Sphere, tree: Tree):
        rows = rows.sort_values("vec_id")
        self.ids, self.labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        self.vectors = np.stack(rows["vector"]).astype(np.float64)
        self.sphere, self.tree = sphere, tree
        self.random = np.random.default_rng(7)
        self.scored = 0
        self.root = self._grow(np.arange(len(rows)))

    def _grow(self, own: np.ndarray):
        """A leaf's positions, or a split with its subtrees."""
        if len(own) <= self.tree.leaf:
            return own
        sample = self.random.choice(own, min(len(own), 8 * self.tree.ways), replace=False)
        points = far_apart(self.vectors[sample], self.tree.ways, self.sphere)
        away = self.sphere.between(self.vectors[own], points)
        nearest = away.argmin(axis=1)
        parts = [np.flatnonzero(nearest == j) for j in range(len(points))]
        if max(map(len, parts)) == len(own):
            return own
        least = np.stack([away[p].min(axis=0, initial=np.inf) for p in parts], axis=1)
        most = np.stack([away[p].max(axis=0, initial=-np.inf) for p in parts], axis=1)
        return Split(points, least, most), [self._grow(own[p]) for p in parts]

    def search(self, anchors: pd.DataFrame, same_label: bool, most: int) -> Best:
        ids, labels = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
        vectors = np.stack(anchors["vector"]).astype(np.float64)
        best = Best(*(np.stack(anchors[c]).astype(np.int64) for c in ("low", "high")), most)

        def visit(node, asking: np.ndarray) -> None:
            if isinstance(node, tuple):
                split, subtrees = node
                nearest, farthest = split.reach(self.sphere, vectors[asking])
                for j, subtree in enumerate(subtrees):
                    inner, outer = best.ring(self.sphere, asking, vectors[asking])
                    meets = (nearest[:, j] <= outer) & (farthest[:, j] >= inner)
                    if meets.any():
                        visit(subtree, asking[meets])
                return
            for at in range(0, len(node), self.tree.leaf):
                rows = node[at : at + self.tree.leaf]
                scores = (vectors[asking] @ self.vectors[rows].T).astype(np.int64)
                usable = (labels[asking, None] == self.labels[rows]) == same_label
                usable &= ids[asking, None] != self.ids[rows]
                self.scored += scores.size
                best.add(asking, np.where(usable, scores, -MOST_SCORE), self.ids[rows])

        for at in range(0, len(ids), 2048):
            visit(self.root, np.arange(at, min(at + 2048, len(ids))))
        return best


@dataclass(frozen=True)
class Forest:
    """Rows dealt into blocks below the root, and how many blocks each of the root's subtrees has."""

    rows: DataFrame
    root: Split
    blocks: list[int]
    sphere: Sphere
    tree: Tree

    @classmethod
    def planted(cls, rows: DataFrame, tree: Tree) -> Forest:
        """Build the root for ``rows(vec_id, label, vector)``, which must not be empty."""
        squares = F.expr("aggregate(vector, 0D, (a, x) -> a + double(x) * x)")
        total = rows.agg(F.count(F.lit(1)).alias("n"), F.max(squares).alias("most")).first()
        sphere = Sphere(total["most"])
        ways = max(1, min(tree.root_ways, total["n"] // tree.block_rows))
        sample = rows.orderBy(F.xxhash64("vec_id")).limit(tree.root_sample if ways > 1 else 1).select("vector").collect()
        points = far_apart(np.array([r["vector"] for r in sample], np.float64), ways, sphere)

        def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    away = sphere.between(np.stack(batch["vector"]).astype(np.float64), points)
                    yield batch.assign(subtree=away.argmin(axis=1))

        def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            least, most = np.full((2, len(points), len(points)), np.inf)
            held = np.zeros(len(points), np.int64)
            for batch in batches:
                if len(batch):
                    away = sphere.between(np.stack(batch["vector"]).astype(np.float64), points)
                    for j, part in batch.reset_index(drop=True).groupby("subtree"):
                        least[j] = np.minimum(least[j], away[part.index].min(axis=0))
                        most[j] = np.minimum(most[j], -away[part.index].max(axis=0))
                        held[j] += len(part)
            j, i = np.indices(least.shape).reshape(2, -1)
            yield pd.DataFrame({"i": i, "j": j, "least": least.reshape(-1), "most": -most.reshape(-1), "n": held[j]})

        divided = stored(rows.mapInPandas(divide, "vec_id long, label long, vector array<int>, subtree int"), "subtrees")
        least, most, held = np.zeros((3, len(points), len(points)))
        parts = divided.mapInPandas(ranges, "i int, j int, least double, most double, n long")
        for r in parts.groupBy("i", "j").agg(F.min("least"), F.max("most"), F.sum("n")).collect():
            least[r[0], r[1]], most[r[0], r[1]], held[r[0], r[1]] = r[2:]
        return cls(divided, Split(points, least, most), [max(1, -(-int(n) // tree.block_rows)) for n in held[0]], sphere, tree)

    def search(self, anchors: DataFrame, same_label: bool, most: int, where: str = "all") -> DataFrame:
        """``anchor_id, window, score, vec_id``: the best rows in each window ``low[w]`` to ``high[w]`` of each anchor.

        ``anchors`` has ``anchor_id, label, vector, subtree, low, high``. Rows have the anchor's label, or
        another one, as ``same_label`` tells. ``where`` can be ``own``, the anchor's subtree, or ``others``.
        """
        first = np.cumsum([0, *self.blocks])
        root, blocks, sphere, tree = self.root, self.blocks, self.sphere, self.tree

        def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    vectors = np.stack(batch["vector"]).astype(np.float64)
                    windows = Best(*(np.stack(batch[c]).astype(np.int64) for c in ("low", "high")), 1)
                    inner, outer = windows.ring(sphere, np.arange(len(batch)), vectors)
                    nearest, farthest = root.reach(sphere, vectors)
                    meets = (nearest <= outer[:, None]) & (farthest >= inner[:, None])
                    own = np.arange(len(blocks)) == batch["subtree"].to_numpy()[:, None]
                    meets &= {"all": True, "own": own, "others": ~own}[where]
                    yield batch.assign(subtrees=[np.flatnonzero(m) for m in meets])

        n = anchors.count()
        copies = max(1, -(-n // tree.block_anchors))
        kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in anchors.schema)
        bounds = F.array(*[F.array(F.lit(int(a)), F.lit(int(b) - 1)) for a, b in zip(first, first[1:], strict=False)])
        sent = anchors.mapInPandas(send, f"{kinds}, subtrees array<int>")
        sent = sent.withColumn("bounds", F.explode(F.transform("subtrees", lambda j: F.element_at(bounds, j + 1))))
        sent = sent.withColumn("block", F.explode(F.expr("sequence(bounds[0], bounds[1])")))
        sent = sent.withColumn("copy", F.pmod(F.hash("anchor_id"), F.lit(copies))).drop("subtrees", "subtree", "bounds")
        start, parts = (F.element_at(F.array(*[F.lit(int(x)) for x in v]), F.col("subtree") + 1) for v in (first[:-1], blocks))
        rows = self.rows.withColumn("block", start + F.pmod(F.xxhash64("vec_id"), parts).cast("int"))
        rows = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))).drop("subtree")

        def search(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            if not len(asking) or not len(held):
                return pd.DataFrame(np.zeros((0, 4), np.int64), columns=["anchor_id", "window", "score", "vec_id"])
            best = Block(held, sphere, tree).search(asking, same_label, most)
            anchor, window, place = np.nonzero(best.score > -MOST_SCORE)
            return pd.DataFrame(
                {
                    "anchor_id": asking["anchor_id"].to_numpy()[anchor],
                    "window": window,
                    "score": best.score[anchor, window, place],
                    "vec_id": best.ids[anchor, window, place],
                }
            )

        found = sent.groupBy("block", "copy").cogroup(rows.groupBy("block", "copy"))
        return found.applyInPandas(search, "anchor_id long, window int, score long, vec_id long")


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def mine(
    vectors: DataFrame,
    every: int = 100,
    positives: int = 5,
    negatives: int = 10,
    low: int = 30,
    high: int = 90,
    scale: int = 256,
    tree: Tree = Tree(),
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. Anchors are the rows
    whose id is divisible by ``every``. Their positives are the highest-scoring
    other rows of the same label; the negatives of a positive are the
    highest-scoring rows of other labels from ``low`` to ``high`` percent of its
    score. A score is the inner product of the components, scaled and rounded
    down to whole numbers; ties go to the smaller id.

    Rows with a null id, label or vector, or with null or non-finite components,
    take no part; nor do vectors of another length than the most frequent one.
    Repeated ids count once, with the least of their labels and vectors.
    Components too large for exact scores count as the largest that is not.
    Without anchors, or in an empty table, the result is empty.
    """
    spark = vectors.sparkSession
    empty = spark.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    named = vectors.filter("vec_id is not null and label is not null and size(embedding) > 0")
    size = named.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return empty
    most = int(((MOST_SCORE - 1) / size["size"]) ** 0.5)
    rows = whole_vectors(named.filter(F.size("embedding") == size["size"]), scale, most).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector"
    )
    if named.groupBy("vec_id").count().filter("count > 1").take(1):
        rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    if not rows.take(1):
        return empty
    forest = Forest.planted(rows, tree)

    anchors = forest.rows.filter(F.col("vec_id") % every == 0).withColumnRenamed("vec_id", "anchor_id")
    anchors = stored(anchors, "anchors")
    open_ = anchors.withColumn("low", F.array(F.lit(1 - MOST_SCORE))).withColumn("high", F.array(F.lit(MOST_SCORE)))
    near = forest.search(open_, True, positives, "own" if len(forest.blocks) > 1 else "all")
    if len(forest.blocks) > 1:
        # What an anchor finds in its own subtree narrows its ring in the others.
        near = stored(_ranked(near, positives).drop("rank"), "near-positives")
        least = near.groupBy("anchor_id").agg(F.min("score").alias("least"), F.count(F.lit(1)).alias("n"))
        narrowed = F.when(F.col("n") == positives, F.array("least")).otherwise(F.col("low"))
        rest = open_.join(least, "anchor_id", "left").withColumn("low", narrowed).drop("least", "n")
        near = near.unionByName(forest.search(rest, True, positives, "others"))
    found = stored(
        _ranked(near, positives)
        .groupBy("anchor_id")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("positives")),
        "positives",
    )

    def percent(share: int) -> str:
        """Rounded-down share of a positive's score."""
        return f"({share} * p.score - pmod({share} * p.score, 100)) div 100"

    asking = anchors.join(found, "anchor_id").select(
        *anchors.columns,
        F.expr(f"transform(positives, p -> -({percent(-low)}))").alias("low"),
        F.expr(f"transform(positives, p -> {percent(high)})").alias("high"),
    )
    hard = _ranked(forest.search(asking, False, negatives), negatives)
    return hard.join(found, "anchor_id").withColumn("positive", F.col("positives")[F.col("window")]).select(
        "anchor_id",
        F.col("positive.vec_id").alias("positive_id"),
        "rank",
        F.col("vec_id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
