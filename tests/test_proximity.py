"""Closeness to confirmed fraud, against a direct solution of its equations on made-up links."""

import datetime as dt

import numpy as np
import pytest

from kestrel.operators.proximity import fraud_proximity

CASE = "case_id string, transaction_id string, is_fraud boolean, reviewed_at timestamp_ntz"
USES = [(f"k{i}", f"t{(i * j) % 7}") for i in range(12) for j in (1, 2, 5)]
USES += [("k0", "t0"), ("far", "t0"), ("far", "end"), ("apart", "alone"), (None, "t1"), ("k1", None)]


@pytest.mark.parametrize("frauds", [(0, 7), ()])
def test_scores_solve_their_equations(spark, frauds):
    facts = spark.createDataFrame([(str(n), *use) for n, use in enumerate(USES)], "trans_id string, card_num string, terminal string")
    cases = spark.createDataFrame([(str(n), str(n), True, dt.datetime(2024, 3, 1)) for n in frauds], CASE)
    got = {(r["kind"], r["id"]): r for r in fraud_proximity(facts, cases).collect()}

    links = {(("card", c), ("terminal", t)) for c, t in USES if c and t}
    nodes = sorted({n for link in links for n in link})
    linked = np.array([[(a, b) in links or (b, a) in links for b in nodes] for a in nodes], dtype=float)
    seeds = {("card", USES[n][0]) for n in frauds}
    start = np.array([(n in seeds) / max(len(seeds), 1) for n in nodes])
    degree = linked.sum(axis=0)
    expected = np.linalg.solve(np.eye(len(nodes)) - 0.85 * linked / degree, 0.15 * start)

    assert sorted(got) == nodes and {n for n in got if got[n]["is_seed"]} == seeds
    for node, score, n in zip(nodes, expected, degree):
        assert got[node]["n_links"] == n
        assert got[node]["score"] == pytest.approx(score, rel=0.01, abs=1e-15)
        assert got[node]["lift"] == pytest.approx(score * degree.sum() / n, rel=0.01, abs=1e-15)
    assert got["card", "apart"]["score"] == 0
    assert sum(r["score"] for r in got.values()) == pytest.approx(1 if seeds else 0)
