"""Edge cases of the time-series rules, on small rows built here."""

import datetime as dt

from kestrel.operators import fraud

D = dt.datetime(2024, 3, 10)
ENRICHED = "trans_id string, client_id string, trans_date timestamp_ntz, terminal_city string"
FACTS = "trans_id string, card_num string, trans_date timestamp_ntz, oper_type string, oper_result string, amt decimal(18,2)"


def at(h, m=0, s=0, day=D):
    return day.replace(hour=h, minute=m, second=s)


def city_hits(spark, rows, **kw):
    df = spark.createDataFrame(rows, ENRICHED)
    return {r["trans_id"] for r in fraud.multi_city(df, **kw).collect()}


def test_city_change_within_the_hour(spark):
    assert city_hits(spark, [("1", "c", at(10), "A"), ("2", "c", at(11), "B")]) == {"1", "2"}
    assert city_hits(spark, [("1", "c", at(10), "A"), ("2", "c", at(11, 0, 1), "B")]) == set()
    assert city_hits(spark, [("1", "c", at(10), "A"), ("2", "c", at(10), "B")]) == {"1", "2"}


def test_city_windows_are_judged_separately(spark):
    rows = [("1", "c", at(9, 10), "A"), ("2", "c", at(10), None), ("3", "c", at(10, 50), "B")]
    assert city_hits(spark, rows) == set()
    rows = [("1", "c", at(10), None), ("2", "c", at(10, 10), "A"), ("3", "c", at(10, 20), "B")]
    assert city_hits(spark, rows) == {"1", "2", "3"}
    rows = [("1", "c", at(10), "A"), ("2", "c", at(10, 50), "A"), ("3", "c", at(11, 40), "B")]
    assert city_hits(spark, rows) == {"2", "3"}


def test_city_rule_ignores_missing_clients_and_crosses_midnight(spark):
    assert city_hits(spark, [("1", None, at(10), "A"), ("2", None, at(10, 10), "B")]) == set()
    prev = D - dt.timedelta(days=1)
    rows = [("1", "c", at(23, 30, day=prev), "A"), ("2", "c", at(0, 10), "B")]
    assert city_hits(spark, rows) == {"1", "2"}


def test_city_rule_across_bucket_edges(spark):
    # rows straddle a 6-hour bucket edge at 12:00; a tiny bucket forces many edges
    rows = [("1", "c", at(11, 40), "A"), ("2", "c", at(12, 20), "B")]
    assert city_hits(spark, rows) == {"1", "2"}
    assert city_hits(spark, rows, bucket=dt.timedelta(hours=1)) == {"1", "2"}


def guess_hits(spark, rows):
    df = spark.createDataFrame(rows, FACTS)
    return {r["trans_id"] for r in fraud.amount_guessing(df).collect()}


BASE = [
    ("1", "K", at(10, 0), "WITHDRAW", "REJECT", 400),
    ("2", "K", at(10, 5), "WITHDRAW", "REJECT", 300),
    ("3", "K", at(10, 10), "WITHDRAW", "REJECT", 200),
    ("4", "K", at(10, 20), "WITHDRAW", "SUCCESS", 100),
]


def _rows(rows):
    from decimal import Decimal

    return [r[:5] + (None if r[5] is None else Decimal(r[5]),) for r in rows]


def test_amount_guessing_chain(spark):
    assert guess_hits(spark, _rows(BASE)) == {"4"}
    late = BASE[:3] + [("4", "K", at(10, 20, 1), "WITHDRAW", "SUCCESS", 100)]
    assert guess_hits(spark, _rows(late)) == set()
    equal = BASE[:3] + [("4", "K", at(10, 20), "WITHDRAW", "SUCCESS", 200)]
    assert guess_hits(spark, _rows(equal)) == set()
    assert guess_hits(spark, _rows(BASE[1:])) == set()


def test_amount_guessing_ignores_other_types(spark):
    extra = BASE + [("5", "K", at(9, 59), "WITHDRAW", "REJECT", 50)]
    assert guess_hits(spark, _rows(extra)) == {"4"}
    deposit = BASE + [("5", "K", at(10, 7), "DEPOSIT", "SUCCESS", 10)]
    assert guess_hits(spark, _rows(deposit)) == {"4"}
    payment = BASE + [("5", "K", at(10, 7), "PAYMENT", "SUCCESS", 10)]
    assert guess_hits(spark, _rows(payment)) == set()
    missing = BASE[:1] + [("2", "K", at(10, 5), "WITHDRAW", "REJECT", None)] + BASE[2:]
    assert guess_hits(spark, _rows(missing)) == set()


def test_amount_guessing_across_midnight(spark):
    prev = D - dt.timedelta(days=1)
    rows = [
        ("1", "K", at(23, 50, day=prev), "PAYMENT", "REJECT", 400),
        ("2", "K", at(23, 55, day=prev), "PAYMENT", "REJECT", 300),
        ("3", "K", at(0, 5), "PAYMENT", "REJECT", 200),
        ("4", "K", at(0, 10), "PAYMENT", "SUCCESS", 100),
    ]
    assert guess_hits(spark, _rows(rows)) == {"4"}


def test_runs_contain_fixed_rule_hits(spark):
    early = BASE[:3] + [("4", "K", at(10, 17), "WITHDRAW", "SUCCESS", 100)]
    rows = _rows(early + [("0", "K", at(9, 58), "WITHDRAW", "REJECT", 500)])
    df = spark.createDataFrame(rows, FACTS)
    runs = {r["trans_id"]: r for r in fraud.amount_guessing_runs(df).collect()}
    assert set(runs) == {"4"} == {r["trans_id"] for r in fraud.amount_guessing(df).collect()}
    assert runs["4"]["n_rejects"] == 4 and runs["4"]["first_dt"] == at(9, 58)
    # a rejection more than the limit before the success ends the walk
    rows = _rows(BASE + [("0", "K", at(9, 58), "WITHDRAW", "REJECT", 500)])
    runs = {r["trans_id"]: r for r in fraud.amount_guessing_runs(spark.createDataFrame(rows, FACTS)).collect()}
    assert runs["4"]["n_rejects"] == 3 and runs["4"]["first_dt"] == at(10, 0)
