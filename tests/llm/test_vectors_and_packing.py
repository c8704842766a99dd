"""Nearest vectors and packed tokens against direct computation, on small rows made up for the tests."""

import os

import numpy as np
import pytest
from kestrel.llm import mixture_packing, neighbours, token_matrices
from kestrel.llm.token_ids import read_vocabulary
from pyspark.sql import functions as F
from tokenizers import Tokenizer

TEXTS = {1: "one two three", 2: None, 3: "", 4: "word " * 3000, 5: "one two three", 6: "é 漢字 <|endoftext|>"}
TEXTS |= {i: f"text number {i} " * (i % 9) for i in range(10, 200)}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, ids string").repartition(4).cache()


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in TEXTS.items()}


def test_mixture_holds_every_token_once(documents, expected):
    rows = mixture_packing.pack_mixture(documents, read_vocabulary(), length=64).collect()
    found, sequences = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] and r["doc_tokens"] == len(expected[r["doc_id"]])
        found.setdefault(r["doc_id"], {})[r["start"]] = ids
        sequences.setdefault(r["sequence_id"], {})[r["offset"]] = (r["length"], TEXTS[r["doc_id"]], r["doc_id"])
    assert {i: sum((p[s] for s in sorted(p)), []) for i, p in found.items()} == expected
    sizes = []
    for pieces in sequences.values():
        at = 0
        for offset in sorted(pieces):
            assert offset == at
            at += pieces[offset][0]
        sizes.append(at)
    assert all(s == 64 or s & (s - 1) == 0 for s in sizes) and sum(s != 64 for s in sizes) <= 6
    shares = [
        sum(n for n, _, i in pieces.values() if i % 7 and i % 3 == 1)
        for pieces in sequences.values()
        if sum(n for n, _, _ in pieces.values()) == 64
    ]
    assert max(shares) - min(shares) <= 2
    assert mixture_packing.pack_mixture(documents.limit(0), read_vocabulary()).count() == 0


def test_every_window_holds_each_of_many_sources(spark):
    """A hundred equal sources, and thirty too small for a share of every window."""
    rows = [(s * 100 + i, "word " * 99, f"s{s}") for s in range(100) for i in range(20)]
    rows += [(20_000 + s * 10 + i, "word " * 9, f"t{s}") for s in range(30) for i in range(4)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    packed = mixture_packing.pack_mixture(table, read_vocabulary()).cache()
    source = {i: s for i, _, s in rows}
    shares, small, tokens = {}, {}, 0
    for r in packed.select("doc_id", "length", "sequence_id").collect():
        name, tokens = source[r["doc_id"]], tokens + r["length"]
        if name[0] == "s":
            shares[r["sequence_id"], name] = shares.get((r["sequence_id"], name), 0) + r["length"]
        else:
            small.setdefault(name, []).append(r["sequence_id"])
    windows = tokens // 2048
    held = [shares.get((w, f"s{s}"), 0) for w in range(windows) for s in range(100)]
    assert min(held) >= 18 and max(held) - min(held) <= 3
    assert all(min(s) < windows / 3 and max(s) >= windows * 2 / 3 - 1 for s in small.values())


def test_matrix_rows_hold_every_token_once(documents, expected):
    found = {}
    for r in token_matrices.pack_rows(documents, read_vocabulary(), length=128).collect():
        ids, positions = np.frombuffer(r["input_ids"], "<u2"), np.frombuffer(r["position_ids"], "<u2")
        assert len(ids) == 128 and not ids[r["n_tokens"] :].any()
        for doc_id, start, a, b in zip(r["doc_ids"], r["doc_starts"], r["cu_seqlens"], r["cu_seqlens"][1:], strict=False):
            assert positions[a:b].tolist() == list(range(b - a))
            found.setdefault(doc_id, {})[start] = ids[a:b].tolist()
    assert {i: sum((p[s] for s in sorted(p)), []) for i, p in found.items()} == expected
    assert token_matrices.pack_rows(documents.limit(0), read_vocabulary()).count() == 0


def test_best_fit_takes_the_tightest_row():
    sizes = np.random.default_rng(1).integers(1, 101, 500).tolist()
    rows, space = token_matrices.best_fit(sizes, 100), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fitting = [s for s in space if s >= sizes[i]]
        if fitting:
            space.remove(min(fitting))
        space.append((min(fitting) if fitting else 100) - sizes[i])
    assert len(rows) == len(space) and sorted(i for r in rows for i in r) == list(range(500))


def test_nearest_vectors(spark):
    rng = np.random.default_rng(4)
    vectors = {i: (rng.standard_normal(16) * rng.uniform(0.5, 2)).tolist() for i in range(3000)}
    vectors |= {i: vectors[7] for i in range(3000, 3050)}
    odd = {4000: None, 4020: [0.0] * 16, 4040: [None] + [1.0] * 15, 4060: [float("nan")] * 16, 4080: [1.0], 4100: []}
    table = spark.createDataFrame([(i, v, 1) for i, v in (vectors | odd).items()], "vec_id long, embedding array<double>, rank int")
    search = neighbours.Search(block_vectors=1600, block_queries=100)
    found = neighbours.nearest(table, F.col("vec_id") % 20 == 0, search).toPandas()
    ids, matrix = np.array(list(vectors)), np.array(list(vectors.values()))
    hits = 0
    for query, rows in found.groupby("query_id"):
        score = (matrix * matrix[query]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -score)) if i != query][:20]
        rows = rows.sort_values("rank")
        assert np.array_equal(rows["score"], score[rows["vec_id"]]) and rows["rank"].tolist() == list(range(1, 21))
        hits += len(set(rows["vec_id"]) & set(order))
    assert found["query_id"].nunique() == 153 and hits >= 0.9 * 20 * 153
    assert neighbours.nearest(table.limit(0), F.lit(True)).count() == 0


def test_repeated_rows_take_no_neighbours_place(spark):
    rows = [(i, [1.0, float(i)]) for i in range(40)]
    table = spark.createDataFrame(rows + rows[30:] * 4, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, F.col("vec_id") == 5).orderBy("rank").collect()
    assert [r["vec_id"] for r in found] == list(range(39, 19, -1))
