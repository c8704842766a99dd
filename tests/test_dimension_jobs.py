"""Dimensions, blacklist and batch checks over three made-up days, as the jobs return them."""

import datetime as dt
import random

import pytest

from kestrel.plans import jobs
from kestrel.plans.dimensions import run_dimensions
from kestrel.plans.warehouse import scd1_table, scd2_table
from kestrel.schemas import CARDS
from kestrel.sources.feeds import load_inputs

OLD = dt.datetime(2020, 1, 1)
OPEN = dt.date(9999, 12, 31)
BORN, UNTIL = dt.date(1990, 1, 1), dt.date(2030, 1, 1)
STAMPS = "create_dt timestamp_ntz, update_dt timestamp_ntz"


def day(d):
    return dt.date(2024, 3, d)


def at(d, hour=0):
    return dt.datetime(2024, 3, d, hour)


def client(key, phone, update=None, create=OLD):
    return (key, "L", None, "P", BORN, f"p-{key}", UNTIL, phone, create, update)


TABLES = {
    "txn_feed": (
        "file_name string, transaction_id string, transaction_date string, amount string, card_num string, "
        "oper_type string, oper_result string, terminal string",
        [
            ("transactions_01032024.txt", "x1", None, "1", "k2", "PAYMENT", "SUCCESS", "t1"),
            ("transactions_02032024.txt", "x2", None, "1", "k2", "PAYMENT", "SUCCESS", "t9"),
            ("transactions_03032024.txt", "x3", None, "1", None, "PAYMENT", "SUCCESS", "t2"),
        ],
    ),
    "terminal_feed": (
        "file_name string, terminal_id string, terminal_type string, terminal_city string, terminal_address string",
        [
            ("terminals_01032024.xlsx", "t1", "POS", "X", "x"),
            ("terminals_02032024.xlsx", "t1", "POS", "Y", "x"),
            ("terminals_02032024.xlsx", "t2", "ATM", None, "y"),
            ("terminals_03032024.xlsx", "t1", "POS", "Y", "x"),
        ],
    ),
    "blacklist_feed": (
        "file_name string, date date, passport string",
        [
            ("passport_blacklist_01032024.xlsx", dt.date(2024, 2, 10), "p1"),
            ("passport_blacklist_01032024.xlsx", dt.date(2024, 2, 11), "p2"),
            ("passport_blacklist_01032024.xlsx", dt.date(2024, 1, 31), "p0"),
            ("passport_blacklist_02032024.xlsx", dt.date(2024, 3, 1), "p4"),
            ("passport_blacklist_02032024.xlsx", dt.date(2024, 3, 2), "p4"),
            ("passport_blacklist_03032024.xlsx", dt.date(2024, 2, 1), "p3"),
            ("passport_blacklist_03032024.xlsx", dt.date(2024, 2, 5), "p1"),
        ],
    ),
    "bank_clients": (
        "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
        f"passport_num string, passport_valid_to date, phone string, {STAMPS}",
        [
            client("c1", "1"),
            client("c1", "2", at(2, 12)),
            client("c2", "1"),
            client("c2", "1", at(3, 8)),
            client("never", "1", create=None),
        ],
    ),
    "bank_accounts": (
        f"account string, valid_to date, client string, {STAMPS}",
        [
            ("a1", UNTIL, "c1", OLD, None),
            ("a1", None, "c1", OLD, at(2, 12)),
            ("a2", UNTIL, "c9", OLD, None),
            ("a3", UNTIL, None, at(2, 1), None),
        ],
    ),
    "bank_cards": (
        f"card_num string, account string, {STAMPS}",
        [
            ("k1", "a1", OLD, None),
            ("k3", "a3", OLD, None),
            ("k2", "a2", at(2, 9), None),
            ("k2", "a1", at(2, 9), at(3, 10)),
            ("k2", "a3", at(2, 9), at(3, 10)),
            ("k1", "a2", OLD, at(3, 10)),
        ],
    ),
    "case_outcomes": ("case_id long, transaction_id string, reviewed_at timestamp_ntz, is_fraud boolean", []),
}


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("bank"))
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return lambda job: sorted((tuple(r) for r in job(spark, folder).collect()), key=str)


def test_current_state(rows_of):
    changed = client("c1", "2", at(2))
    assert rows_of(jobs.scd1_clients) == [changed, client("c2", "1")]
    assert rows_of(jobs.scd1_accounts) == [
        ("a1", None, "c1", OLD, at(2)),
        ("a2", UNTIL, "c9", OLD, None),
        ("a3", UNTIL, None, at(2, 1), None),
    ]
    # the third day repeats a card, so none of its card rows count
    assert rows_of(jobs.scd1_cards) == [("k1", "a1", OLD, None), ("k2", "a2", at(2, 9), None), ("k3", "a3", OLD, None)]
    assert rows_of(jobs.scd1_terminals) == [("t1", "POS", "Y", "x", at(1), at(2)), ("t2", "ATM", None, "y", at(2), None)]


def test_history(rows_of):
    assert rows_of(jobs.scd2_clients) == [
        (*client("c1", "1"), day(1), False),
        (*client("c1", "2", at(2, 12)), OPEN, True),
        (*client("c2", "1"), OPEN, True),
    ]
    assert rows_of(jobs.scd2_accounts) == sorted(
        [
            ("a1", UNTIL, "c1", OLD, None, day(1), False),
            ("a1", None, "c1", OLD, at(2, 12), OPEN, True),
            ("a2", UNTIL, "c9", OLD, None, OPEN, True),
            ("a3", UNTIL, None, at(2, 1), None, OPEN, True),
        ],
        key=str,
    )
    assert [r[:2] for r in rows_of(jobs.scd2_cards)] == [("k1", "a1"), ("k2", "a2"), ("k3", "a3")]
    assert rows_of(jobs.scd2_terminals) == [
        ("t1", "POS", "X", "x", at(1), day(1), False),
        ("t1", "POS", "Y", "x", at(2), OPEN, True),
        ("t2", "ATM", None, "y", at(2), OPEN, True),
    ]


def test_blacklist_month_is_replaced(rows_of):
    assert rows_of(jobs.blacklist_refresh) == [
        ("p0", dt.date(2024, 1, 31)),
        ("p1", dt.date(2024, 2, 5)),
        ("p3", dt.date(2024, 2, 1)),
    ]


def test_batch_checks(rows_of):
    assert rows_of(jobs.check_primary_key) == [(day(2), "blacklist", "p4", 2), (day(3), "cards", "k2", 2)]
    assert rows_of(jobs.check_foreign_key) == [
        (day(1), "accounts", "a2", "client", "c9"),
        (day(1), "cards", "k3", "account_num", "a3"),
        (day(1), "transactions", "x1", "card_num", "k2"),
        (day(2), "accounts", "a2", "client", "c9"),
        (day(2), "transactions", "x2", "terminal", "t9"),
        (day(3), "accounts", "a2", "client", "c9"),
    ]
    assert rows_of(jobs.check_required_columns) == []


def test_extracts_follow_the_mark(rows_of):
    assert [r[:3] for r in rows_of(jobs.incremental_extract)] == [
        (day(1), "k1", "a1"),
        (day(1), "k3", "a3"),
        (day(2), "k2", "a2"),
        (day(3), "k1", "a2"),
        (day(3), "k2", "a1"),
        (day(3), "k2", "a3"),
    ]
    assert [(r[0], r[7]) for r in rows_of(jobs.source_snapshot)] == [("c1", "2"), ("c2", "1")]


def merged_one_by_one(states, days):
    """Cards after each day, current and with history, by merging day after day in plain Python."""
    current, history, mark, found = {}, [], dt.datetime.min, {}
    for d in days:
        seen = {s for s in states if mark < (s[3] or s[2]) < d + dt.timedelta(days=1)}
        last = {k: max(s[3] or s[2] for s in seen if s[0] == k) for k in {s[0] for s in seen}}
        staged = [s for s in seen if (s[3] or s[2]) == last[s[0]]]
        if staged and len(staged) == len(last):
            mark = max(last.values())
            for key, account, create, update in staged:
                if key not in current:
                    current[key] = (key, account, create, update)
                elif current[key][1] != account:
                    current[key] = (key, account, current[key][2], d)
                    closed = next(v for v in history if v[0] == key and v[5])
                    closed[4:] = [d.date() - dt.timedelta(days=1), False]
                else:
                    continue
                history.append([key, account, create, update, OPEN, True])
        found[d.date()] = set(current.values()), {tuple(v) for v in history}
    return found


def test_all_dates_at_once_equal_one_by_one(spark, tmp_path):
    """Made-up cards change accounts often, and some days repeat a card."""
    rnd = random.Random(8)
    days = [at(d) for d in (1, 2, 4, 5, 6, 9, 10)]
    states = {(f"k{rnd.randrange(12)}", rnd.choice(["a1", "a2", None]), OLD, at(rnd.randrange(1, 12), rnd.randrange(24))) for _ in range(90)}
    states |= {("k1", a, OLD, at(d, 23)) for a in ("a1", "a2") for d in (2, 5)}
    for name, (schema, rows) in TABLES.items():
        if name == "terminal_feed":
            rows = [(f"terminals_{d:%d%m%Y}.xlsx", "t1", "POS", "X", "x") for d in days]
        elif name == "bank_cards":
            rows = [(k, a, c, u) for k, a, c, u in states]
        else:
            rows = []
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    run = run_dimensions(spark, load_inputs(spark, str(tmp_path)), f"{tmp_path}/run")
    expected = merged_one_by_one(states, days)
    assert len({len(history) for _, history in expected.values()}) > 3
    for d, (current, history) in expected.items():
        assert {tuple(r) for r in run.at(scd1_table(CARDS), d).collect()} == current
        assert {tuple(r) for r in run.at(scd2_table(CARDS), d).collect()} == history
