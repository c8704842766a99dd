"""Wall-clock results must not depend on the session's time zone."""

import datetime as dt

import pytest

from kestrel.functions.columns import hour_start, midnight
from kestrel.operators import fraud
from kestrel.operators.identity import connected_components
from kestrel.operators.reports import approx_distinct_cards_per_terminal


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_wall_clock_helpers(spark, zone):
    late, gap = dt.datetime(2024, 3, 5, 22, 0), dt.datetime(2024, 3, 10, 2, 30, 7, 250)
    rows = spark.createDataFrame([("a", late), ("b", gap), ("c", None)], "trans_id string, trans_date timestamp_ntz")
    day = fraud.time_slice(rows, dt.datetime(2024, 3, 5), dt.datetime(2024, 3, 6))
    assert [r["trans_id"] for r in day.collect()] == ["a"]
    assert rows.filter(rows["trans_date"] < midnight(dt.date(2024, 3, 6))).count() == 1
    hours = [r[0] for r in rows.orderBy("trans_id").select(hour_start("trans_date")).collect()]
    assert hours == [dt.datetime(2024, 3, 5, 22), dt.datetime(2024, 3, 10, 2), None]


def test_counts_pass_two_cities(spark):
    t = dt.datetime(2024, 3, 5, 12)
    rows = [(str(i), "k", t + dt.timedelta(minutes=i), c) for i, c in enumerate("ABC")]
    df = spark.createDataFrame(rows, "trans_id string, client_id string, trans_date timestamp_ntz, terminal_city string")
    assert {r["trans_id"]: (r["n_before"], r["n_after"]) for r in fraud.city_counts(df).collect()} == {
        "0": (1, 3),
        "1": (2, 2),
        "2": (3, 1),
    }


def test_long_chain_of_clients_is_one_ring(spark):
    rows = [(i, f"p{i // 2}", f"d{(i + 1) // 2}") for i in range(300)] + [(1000, None, None)]
    clients = spark.createDataFrame(rows, "client_id long, phone string, passport_num string")
    found = connected_components(clients).collect()
    assert {(r["component"], r["size"]) for r in found} == {(0, 300), (1000, 1)} and len(found) == 301


def test_small_card_counts_are_exact(spark):
    rows = [(f"t{t}", f"card{t}-{c}") for t in range(300) for c in range(9)] * 2
    counts = approx_distinct_cards_per_terminal(spark.createDataFrame(rows, "terminal string, card_num string"))
    assert {r["n_cards_est"] for r in counts.collect()} == {9}
