"""Document rules, reports and the fraud classifier over six made-up transactions."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from kestrel.operators import fraud, reports
from kestrel.operators.learning import score, train_classifier

D1, D2, FAR = dt.date(2024, 3, 1), dt.date(2024, 3, 2), dt.date(2030, 1, 1)
MIDNIGHT = dt.datetime(2024, 3, 2)


def at(hour, minute=0):
    return dt.datetime(2024, 3, 1, hour, minute)


ENRICHED = (
    "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, amt decimal(18,2), oper_result string, "
    "terminal string, terminal_city string, client_id string, account_num string, account_valid_to date, "
    "passport_num string, passport_valid_to date"
)
FIRST, SECOND = ("c1", "a1", FAR, "p1", D1), ("c2", "a2", D1, "p2", D2)
ROWS = [
    ("r1", at(10), "k1", "PAYMENT", D(10), "SUCCESS", "t1", "X", *FIRST),
    ("r2", at(10, 30), "k1", "WITHDRAW", D(30), "SUCCESS", "t2", "Y", *FIRST),
    ("r3", at(11), "k1", "PAYMENT", D(5), "REJECT", "t1", "X", *FIRST),
    ("r4", MIDNIGHT, "k2", "DEPOSIT", None, "SUCCESS", "t1", "X", *SECOND),
    ("r5", None, "k2", "PAYMENT", D(7), "SUCCESS", None, None, *SECOND),
    ("r6", MIDNIGHT + dt.timedelta(seconds=1), None, "PAYMENT", D(2), "SUCCESS", "t2", "Y", *[None] * 5),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, ENRICHED)


@pytest.fixture(scope="module")
def report(spark):
    reported = [("r1", at(10), "p1", "A", D1), ("r3", at(11), "p1", "B", D2), ("r4", MIDNIGHT, "p2", "B", D2)]
    return spark.createDataFrame(
        reported, "trans_id string, event_dt timestamp_ntz, passport string, event_type string, report_dt date"
    )


def same(frame, expected):
    assert sorted(map(tuple, frame.collect()), key=str) == sorted(expected, key=str)


def test_document_rules(spark, rows):
    listed = spark.createDataFrame([("p1", D2), ("p2", D2)], "passport_num string, entry_dt date")
    same(fraud.blacklisted_passport(rows, listed).select("trans_id"), [("r4",)])
    same(fraud.expired_passport(rows).select("trans_id"), [("r1",), ("r2",), ("r3",)])
    same(fraud.invalid_account(rows).select("trans_id"), [("r4",)])


def test_activity_reports(spark, rows):
    same(reports.card_daily_activity(rows), [("k1", D1, 3, 1, D(40), 2), ("k2", D2, 1, 0, None, 1)])
    same(
        reports.terminal_daily_turnover(rows),
        [
            ("t1", D1, "PAYMENT", 1, D(10)),
            ("t2", D1, "WITHDRAW", 1, D(30)),
            ("t1", D2, "DEPOSIT", 1, None),
            ("t2", D2, "PAYMENT", 1, D(2)),
            (None, None, "PAYMENT", 1, D(7)),
        ],
    )
    same(
        reports.city_hourly_volume(rows),
        [("X", at(10), 1, 0, 1), ("Y", at(10), 1, 0, 1), ("X", at(11), 1, 1, 1), ("X", MIDNIGHT, 1, 0, 1), ("Y", MIDNIGHT, 1, 0, 0)],
    )
    same(reports.client_period_spend(rows), [("c1", 2, D(40), 1, 2), ("c2", 1, D(7), 1, 0)])
    same(reports.expired_account_activity(rows), [("a2", 1, 1, None, MIDNIGHT)])
    same(reports.top_cards_by_volume(rows), [(1, "k1", 3, 0.5), (2, "k2", 2, 2 / 6)])
    terminals = spark.createDataFrame([("t1", "POS")], "terminal_id string, terminal_type string")
    same(reports.reject_rate_by_terminal(rows, terminals, min_txn=3), [("t1", "POS", 3, 1, 1 / 3)])
    cards = spark.createDataFrame([("k1", "a1", None), ("k9", "a1", None)], "card_num string, account_num string, create_dt timestamp_ntz")
    same(reports.dormant_cards(cards, rows), [("k9", "a1", None)])
    spread = {r["terminal_city"]: tuple(r)[1:] for r in reports.amount_percentiles_by_city(rows).collect()}
    assert spread["Y"] == pytest.approx((2, 16.0, 27.2, 29.72)) and spread["X"][0] == spread[None][0] == 1


def test_fraud_reports(rows, report):
    same(reports.fraud_summary_daily(report, rows), [(D1, "A", 1, 1, D(10)), (D2, "B", 2, 2, D(5))])
    same(reports.fraud_by_city(rows, report), [("X", 3, 3, 1.0), ("Y", 2, 0, 0.0), (None, 1, 0, 0.0)])
    same(reports.top_flagged_terminals(report, rows), [(1, "t1", 3)])
    same(reports.client_fraud_profile(report, rows), [("c1", 2, ["A", "B"], at(10), D2), ("c2", 1, ["B"], MIDNIGHT, D2)])
    same(reports.repeat_flagged_cards(report, rows), [("k1", 2, 2)])


def test_classifier_splits_by_day_and_scores_every_fact(spark, rows, tmp_path):
    cases = [(i, f"r{i}", at(12), i % 2 == 0) for i in (1, 2, 3, 4, 5)] + [(9, "r6", at(12), None)]
    cases = spark.createDataFrame(cases, "case_id long, transaction_id string, reviewed_at timestamp_ntz, is_fraud boolean")
    path = str(tmp_path / "model")
    _, metrics = train_classifier(rows, cases, path, split_day=D2)
    # r4 is later than the split, r5 has no time: both are held out
    assert tuple(metrics.first())[:2] == (3, 2)
    scores = score(rows, path)
    assert scores.count() == len(ROWS) and scores.filter(F.col("score").between(0, 1)).count() == len(ROWS)


def test_rule_quality(spark):
    """Made-up verdicts: the last review counts, and a case without a stored transaction doesn't."""
    facts = spark.createDataFrame(ROWS, ENRICHED)
    report = spark.createDataFrame([("r1", "rule"), ("r3", "rule")], "trans_id string, event_type string")
    cases = [
        ("c1", "r1", False, at(12)), ("c2", "r1", True, at(13)), ("c3", "r3", False, at(12)),
        ("c4", "r2", True, at(12)), ("c5", "gone", True, at(12)), ("c6", "r4", None, at(12)),
    ]
    cases = spark.createDataFrame(cases, "case_id string, transaction_id string, is_fraud boolean, reviewed_at timestamp_ntz")
    got = {r["event_type"]: tuple(r)[1:] for r in reports.rule_quality(facts, report, cases).collect()}
    assert got["rule"] == (2, 1, 1, 0, 0.5, 0.5, D(10))
    assert got[None] == (len(ROWS) - 2, 1, 0, len(ROWS) - 3, 1.0, 0.5, D(30))
    unjudged = reports.rule_quality(facts, report, cases.limit(0)).filter("event_type = 'rule'").first()
    assert tuple(unjudged) == ("rule", 2, 0, 0, 2, None, None, None)
