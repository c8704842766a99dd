"""Sessions, recent activity and purchase points against brute-force versions over made-up facts."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from kestrel.operators.sessions import terminal_sessions
from kestrel.operators.velocity import WIDTHS, card_velocity, common_purchase_points
from kestrel.schemas import FACT_SCHEMA

START = dt.datetime(2024, 3, 30, 21, 0)


@pytest.fixture(scope="module")
def rows():
    """One busy card and terminal, gaps of exactly the limits, ties, and NULLs."""
    rng = random.Random(5)
    out = []
    for i in range(600):
        at = START + dt.timedelta(minutes=10 * rng.randrange(120), seconds=rng.choice([0, 0, 1, 400]))
        out.append(
            (
                f"{i:04d}",
                rng.choice([at, at, at, at + dt.timedelta(days=7), None]) if i % 9 == 0 else at,
                rng.choice(["busy", "busy", "c1", "c2", "c3", None]),
                "PAYMENT",
                rng.choice([Decimal("1.10"), Decimal("20.00"), None]),
                rng.choice(["SUCCESS", "REJECT", None]),
                rng.choice(["t0", "t0", "t1", "t2", None]),
            )
        )
    return out


def test_terminal_sessions(spark, rows):
    gap = dt.timedelta(minutes=10)
    by_terminal = defaultdict(list)
    for r in rows:
        if r[6] is not None and r[1] is not None:
            by_terminal[r[6]].append(r)
    want = set()
    for terminal, used in by_terminal.items():
        used.sort(key=lambda r: r[1])
        sessions = []
        for r in used:
            if not sessions or r[1] - sessions[-1][-1][1] > gap:
                sessions.append([])
            sessions[-1].append(r)
        for s in sessions:
            peak = max(len({o[2] for o in s if r[1] <= o[1] <= r[1] + gap} - {None}) for r in s)
            cards = len({r[2] for r in s} - {None})
            want.add((terminal, s[0][1], s[-1][1], len(s), sum(r[5] == "REJECT" for r in s), cards, peak))
    got = terminal_sessions(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_card_velocity(spark, rows):
    want = {}
    for r in rows:
        figures = []
        for width in WIDTHS.values():
            near = [o for o in rows if r[1] and r[2] and o[1] and o[2] == r[2] and r[1] - width <= o[1] < r[1]]
            amounts = [o[4] for o in near if o[4] is not None]
            figures += [len(near), sum(o[5] == "REJECT" for o in near), sum(amounts) if amounts else None]
        want[r[0]] = tuple(figures)
    got = card_velocity(spark.createDataFrame(rows, FACT_SCHEMA)).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(rows)


def test_common_purchase_points(spark, rows):
    cases = [(1, "0003", START, True), (2, "0003", START + dt.timedelta(1), False), (3, "0040", START, False)]
    cases += [(10 + i, f"{i:04d}", START, True) for i in range(300, 310)] + [(90, "0301", START, None)]
    verdict = {}
    for case, trans, at, fraud in sorted(cases, key=lambda c: (c[2], c[0])):
        verdict[trans] = fraud
    used = [r for r in rows if r[1] and r[2]]
    first = {}
    for r in used:
        if verdict.get(r[0]):
            first[r[2]] = min(first.get(r[2], r[1]), r[1])
    want = {}
    for terminal in {r[6] for r in used} - {None}:
        cards = {r[2] for r in used if r[6] == terminal}
        hit = {r[2] for r in used if r[6] == terminal and r[2] in first and r[1] < first[r[2]]}
        if hit:
            want[terminal] = (len(hit), len(cards), len(hit) / len(cards), min(first[c] for c in hit))
    schema = "case_id long, transaction_id string, reviewed_at timestamp_ntz, is_fraud boolean"
    got = common_purchase_points(spark.createDataFrame(rows, FACT_SCHEMA), spark.createDataFrame(cases, schema))
    assert want and {r[0]: tuple(r)[1:] for r in got.collect()} == want
