"""Shards, hard negatives and clusters against direct computation, on small rows made up for the tests."""

import hashlib
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from kestrel.llm import centroids, hard_negatives, shards


def test_best_fit_takes_the_tightest_bin():
    sizes = np.random.default_rng(1).integers(1, 120, 400).tolist()
    placed, room = shards.into_fixed_bins(sizes, 100), {}
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tightest = min((left for left in room.values() if left >= sizes[i]), default=None)
        if placed[i] in room:
            assert room[placed[i]] == tightest
        else:
            assert tightest is None
        room[placed[i]] = room.get(placed[i], max(100, sizes[i])) - sizes[i]
    assert min(room.values()) >= 0


def test_a_size_above_an_equal_share_is_alone():
    placed = shards.into_equal_bins([1000, 400, *[1] * 300], 5)
    held = defaultdict(int)
    for size, number in zip([1000, 400, *[1] * 300], placed, strict=True):
        held[number] += size
    assert sorted(held.values()) == [100, 100, 100, 400, 1000]
    assert shards.into_equal_bins([], 3) == [] and len(set(shards.into_equal_bins([5, 5], 8))) == 2


@pytest.mark.parametrize("block_groups", [shards.BLOCK_GROUPS, 150])
def test_shards(spark, monkeypatch, block_groups):
    monkeypatch.setattr(shards, "BLOCK_GROUPS", block_groups)
    rng = np.random.default_rng(3)
    texts = ["é" * int(n) for n in rng.integers(1, 900, 1500)] + ["copied text"] * 700 + [None, "", None]
    rows = [(i if i % 50 else None, t, 0, "x") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows + rows[:3], "doc_id long, text string, shard int, same string").repartition(5)
    found = shards.assign_shards(table, 6).collect()
    assert len(found) == len(rows) + 3
    size, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in found:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        homes[r["size"], r["text_crc32"]].add(r["shard"])
        if r["doc_id"]:
            text = (texts[r["doc_id"]] or "").encode()
            assert (r["size"], r["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
    assert all(len(h) == 1 for h in homes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(size) == 6 and max(size.values()) - min(size.values()) < 0.02 * sum(size.values()) / 6
    assert shards.assign_shards(table.limit(0), 6).count() == 0


def directly_mined(rows, every=100, positives=5, negatives=10):
    ids = np.array([i for i, _, _ in rows])
    labels = np.array([x for _, x, _ in rows])
    whole = np.floor(np.array([v for _, _, v in rows]) * 256).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        score = whole @ whole[a]
        order = np.lexsort((ids, -score))
        near = [i for i in order if labels[i] == labels[a] and i != a][:positives]
        for p in near:
            window = [i for i in order if labels[i] != labels[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]]
            out |= {
                (int(ids[a]), int(ids[p]), k, int(ids[n]), int(score[p]), int(score[n]))
                for k, n in enumerate(window[:negatives], 1)
            }
    return out


SMALL = hard_negatives.Tree(ways=4, leaf=30, root_ways=8, block_rows=200, block_anchors=20)


@pytest.mark.parametrize("tree", [hard_negatives.Tree(), SMALL])
def test_hard_negatives(spark, tree):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((12, 8)) * 2
    rows = [(i, i % 3, (centres[i % 12] + rng.standard_normal(8) * 0.3).tolist()) for i in range(1500)]
    rows += [(i, i % 2, rows[7][2]) for i in range(1500, 2100)]
    odd = [(2200, None, [1.0] * 8), (2300, 1, None), (2400, 1, [None] * 8), (2500, 1, [float("nan")] * 8), (2600, 1, [1.0]), (None, 1, [1.0] * 8)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:5]], "vec_id long, label int, embedding array<double>, rank string")
    found = [tuple(r) for r in hard_negatives.mine(table, tree=tree).collect()]
    assert set(found) == directly_mined(rows) and len(found) == len(set(found)) > 500
    assert hard_negatives.mine(table.limit(0)).count() == 0


def test_tree_leaves_out_subtrees():
    import pandas as pd

    rng = np.random.default_rng(5)
    centres = rng.standard_normal((40, 16)) * 100
    vectors = np.floor(centres[np.arange(4000) % 40] + rng.standard_normal((4000, 16)))
    held = pd.DataFrame({"vec_id": range(4000), "label": 0, "vector": list(vectors)})
    sphere = hard_negatives.Sphere(float((vectors**2).sum(axis=1).max()))
    block = hard_negatives.Block(held, sphere, hard_negatives.Tree(leaf=64))
    asking = held.head(40).assign(anchor_id=range(40), low=[[1 - (1 << 52)]] * 40, high=[[1 << 52]] * 40)
    best = block.search(asking, True, 5)
    assert block.scored < 0.5 * 40 * 4000
    for i in range(40):
        score = vectors @ vectors[i]
        assert best.ids[i, 0].tolist() == [j for j in np.lexsort((np.arange(4000), -score)) if j != i][:5]


def directly_clustered(rows, clusters=8, rounds=10):
    whole = np.floor(np.array([v for _, v in rows]) * 1024).astype(np.int64)
    start = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest())[:clusters]
    centres = whole[start]
    for last in range(rounds + 1):
        squared = ((whole[:, None] - centres[None]) ** 2).sum(axis=2)
        nearest = squared.argmin(axis=1)
        if last < rounds:
            centres = np.array([whole[nearest == c].sum(axis=0) // max(1, (nearest == c).sum()) if (nearest == c).any() else centres[c] for c in range(len(centres))])
    distance = squared.min(axis=1)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    return {
        (r[0], int(c), int(d), int(distance[nearest == c].sum()), int(distance.sum()), digest[c])
        for r, c, d in zip(rows, nearest, distance, strict=True)
    }


def test_clusters(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.standard_normal(64).tolist()) for i in range(900)]
    rows += [(i, rows[3][1]) for i in range(900, 1300)]
    odd = [(2000, None), (2001, [1.0] * 63), (2002, [None] * 64), (2003, [float("inf")] * 64), (2004, [])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, cluster int").repartition(4)
    found = [tuple(r) for r in centroids.cluster_vectors(table).collect()]
    assert set(found) == directly_clustered(rows) and len(found) == len(rows)
    assert {tuple(r) for r in centroids.cluster_vectors(table.filter("vec_id < 5")).collect()} == directly_clustered(rows[:5])
    assert centroids.cluster_vectors(table.limit(0)).count() == 0


def test_pivots_rule_out_distances():
    rng = np.random.default_rng(6)
    centres = rng.integers(-9000, 9000, (8, 64))
    vectors = centres[np.arange(2000) % 8] + rng.integers(-50, 50, (2000, 64))
    pivots = centroids.Pivots.chosen_from(vectors[:256], 4)
    nearest, squared, measured = centroids.assign(vectors, pivots.distances(vectors), centres, pivots)
    every = ((vectors[:, None] - centres[None]) ** 2).sum(axis=2)
    assert np.array_equal(nearest, every.argmin(axis=1)) and np.array_equal(squared, every.min(axis=1))
    assert measured < every.size / 2
