"""Client segments and rule tuning over a few made-up rows."""

import datetime as dt
from decimal import Decimal as D

from kestrel.operators.learning import client_segments, rule_tuning

COLUMNS = (
    "trans_id string, trans_date timestamp_ntz, card_num string, oper_type string, amt decimal(18,2), "
    "oper_result string, terminal string, client_id string, terminal_city string"
)
CASES = "case_id string, transaction_id string, reviewed_at timestamp_ntz, is_fraud boolean"


def fact(trans_id, minute, client, city, amt="5", result="SUCCESS"):
    at = dt.datetime(2024, 3, 1, 10) + dt.timedelta(minutes=minute)
    return (trans_id, at, client, "PAYMENT", D(amt), result, "t", client, city)


def cases(spark, **verdicts):
    at = dt.datetime(2024, 3, 5)
    return spark.createDataFrame([(f"case {i}", i, at, v) for i, v in verdicts.items()], CASES)


def test_segments_of_clients_with_refunds_and_of_none(spark):
    rows = [fact("a", 0, "c", "A"), fact("b", 0, "d", "A", "-500"), fact("x", 0, None, "A")]
    rows = spark.createDataFrame(rows, COLUMNS)
    got = {r["client_id"]: r for r in client_segments(rows, k=2).collect()}
    assert set(got) == {"c", "d"} and got["c"]["segment"] != got["d"]["segment"]
    assert got["d"]["amt_total"] < 0 < got["c"]["amt_total"]
    assert client_segments(rows.limit(0)).collect() == []


def test_tuning_counts_each_threshold(spark):
    rows = [fact("a", 0, "c", "A"), fact("b", 20, "c", "B"), fact("d", 50, "c", "C"), fact("far", 900, "c", "A")]
    rows += [fact(f"r{i}", i, "e", "A", str(90 - i), "REJECT") for i in range(3)] + [fact("s", 4, "e", "A")]
    rows = spark.createDataFrame(rows, COLUMNS)
    tuned = rule_tuning(rows, rows, cases(spark, a=True, b=False, s=True, far=True))
    assert [tuple(r) for r in tuned.collect()] == [
        ("multi_city", 30, 2, 3, 2, 1, 1 / 2, 1 / 3),
        ("multi_city", 30, 3, 0, 0, 0, None, 0.0),
        ("multi_city", 60, 2, 3, 2, 1, 1 / 2, 1 / 3),
        ("multi_city", 60, 3, 2, 1, 1, 1.0, 1 / 3),
        ("multi_city", 120, 2, 3, 2, 1, 1 / 2, 1 / 3),
        ("multi_city", 120, 3, 2, 1, 1, 1.0, 1 / 3),
        ("amount_guessing", 20, 2, 1, 1, 1, 1.0, 1 / 3),
        ("amount_guessing", 20, 3, 1, 1, 1, 1.0, 1 / 3),
        ("amount_guessing", 20, 4, 0, 0, 0, None, 0.0),
    ]
