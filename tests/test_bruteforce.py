"""Window-based rules against brute-force versions over random rows built here.

Rows crowd a few keys into a few hours, with ties, NULL cities and amounts,
so bucket edges, peers at one instant and NULL handling all come up.
"""

import datetime as dt
import random
from decimal import Decimal

from kestrel.operators import fraud
from kestrel.operators.identity import connected_components
from kestrel.operators.sessions import card_sessions

T0 = dt.datetime(2024, 3, 10, 22, 0)


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = T0 + dt.timedelta(seconds=rnd.randrange(0, 6 * 3600, 30))
        rows.append(
            (
                f"{i:05d}",
                rnd.choice(["k1", "k2", "k3", None]),
                t,
                rnd.choice(["A", "B", "C", None]),
                rnd.choice(["WITHDRAW", "PAYMENT", "DEPOSIT"]),
                rnd.choice(["REJECT", "REJECT", "SUCCESS"]),
                None if rnd.random() < 0.05 else Decimal(rnd.randrange(1, 500)),
            )
        )
    return rows


def brute_city(rows, window, k):
    hits = {}
    for tid, key, t, _, *_ in rows:
        if key is None:
            continue
        back = {c for _, k2, t2, c, *_ in rows if k2 == key and c is not None and t - window <= t2 <= t}
        ahead = {c for _, k2, t2, c, *_ in rows if k2 == key and c is not None and t <= t2 <= t + window}
        if len(back) >= k or len(ahead) >= k:
            hits[tid] = (len(back), len(ahead))
    return hits


def test_city_rule_matches_pairwise(spark):
    for seed in (1, 2):
        rows = random_rows(seed)
        df = spark.createDataFrame(
            [(r[0], r[1], r[2], r[3]) for r in rows],
            "trans_id string, client_id string, trans_date timestamp_ntz, terminal_city string",
        )
        for window, k, bucket in [(dt.timedelta(hours=1), 2, dt.timedelta(hours=1)), (dt.timedelta(minutes=30), 3, dt.timedelta(hours=2))]:
            hits = fraud.multi_city(df, window=window, min_cities=k, bucket=bucket).collect()
            got = {r["trans_id"]: (r["n_before"], r["n_after"]) for r in hits}
            assert len(hits) == len(got)
            assert got == brute_city(rows, window, k)


def brute_guess(rows, limit=dt.timedelta(minutes=20)):
    by_card = {}
    for r in rows:
        if r[4] in ("WITHDRAW", "PAYMENT"):
            by_card.setdefault(r[1], []).append(r)
    hits = set()
    for seq in by_card.values():
        seq.sort(key=lambda r: (r[2], r[0]))
        for i in range(3, len(seq)):
            a, b, c, s = seq[i - 3], seq[i - 2], seq[i - 1], seq[i]
            if [a[5], b[5], c[5], s[5]] != ["REJECT", "REJECT", "REJECT", "SUCCESS"]:
                continue
            amts = [a[6], b[6], c[6], s[6]]
            if any(x is None for x in amts):
                continue
            if amts[0] > amts[1] > amts[2] > amts[3] and s[2] - a[2] <= limit:
                hits.add(s[0])
    return hits


def test_amount_rule_matches_scan(spark):
    for seed in (3, 4, 5):
        rows = random_rows(seed, n=600)
        df = spark.createDataFrame(
            [(r[0], r[1], r[2], r[4], r[5], r[6]) for r in rows],
            "trans_id string, card_num string, trans_date timestamp_ntz, oper_type string, oper_result string, amt decimal(18,2)",
        )
        got = {r["trans_id"] for r in fraud.amount_guessing(df, bucket=dt.timedelta(minutes=30)).collect()}
        assert got == brute_guess(rows)
        runs = {r["trans_id"] for r in fraud.amount_guessing_runs(df, bucket=dt.timedelta(minutes=30)).collect()}
        assert got <= runs


def test_sessions_match_scan(spark):
    rows = [r for r in random_rows(6, n=300) if r[1] is not None]
    df = spark.createDataFrame(
        [(r[1], r[2], r[5], r[3], r[6]) for r in rows],
        "card_num string, trans_date timestamp_ntz, oper_result string, terminal_city string, amt decimal(18,2)",
    )
    got = sorted((r["card_num"], r["session_start"], r["session_end"], r["n_txn"]) for r in card_sessions(df, bucket=dt.timedelta(hours=1)).collect())
    expected = []
    for card in {r[1] for r in rows}:
        times = sorted(r[2] for r in rows if r[1] == card)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > dt.timedelta(minutes=30):
                expected.append((card, start, last, n))
                start, n = t, 0
            last, n = t, n + 1
        expected.append((card, start, last, n))
    assert got == sorted(expected)


def test_identity_rings_match_union_find(spark):
    rnd = random.Random(7)
    clients = [(f"c{i:03d}", rnd.choice([f"+7 {j}" for j in range(30)] + [None]), rnd.choice([f"P{j}" for j in range(40)] + [None])) for i in range(120)]
    df = spark.createDataFrame(clients, "client_id string, phone string, passport_num string")
    parent = {c[0]: c[0] for c in clients}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for col in (1, 2):
        owner = {}
        for c in clients:
            if c[col] is None:
                continue
            if c[col] in owner:
                a, b = find(owner[c[col]]), find(c[0])
                parent[max(a, b)] = min(a, b)
            else:
                owner[c[col]] = c[0]
    groups = {}
    for c in parent:
        groups.setdefault(find(c), []).append(c)
    expected = {c: (min(g), len(g)) for g in groups.values() for c in g}
    got = {r["client_id"]: (r["component"], r["size"]) for r in connected_components(df).collect()}
    assert got == expected
