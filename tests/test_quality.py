"""Feed quality reports, history lookups and sampling over a few made-up rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from kestrel.operators import quality, reports
from kestrel.operators.screening import review_sample
from kestrel.schemas import FACT_SCHEMA


def day(d):
    return dt.date(2024, 3, d)


def at(d, hour=10):
    return dt.datetime(2024, 3, d, hour)


def found(df):
    return {tuple(r) for r in df.collect()}


def test_ids_delivered_twice(spark):
    def line(trans_id, amt, name, batch):
        values = {"trans_id": trans_id, "trans_date": at(1), "amt": amt and D(amt), "card_num": "k"}
        return (*(values.get(f.name) for f in FACT_SCHEMA.fields), name, batch)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_SCHEMA.fields) + ", file_name string, batch_dt date"
    rows = [
        line("once", 1, "a", day(1)),
        line("same", None, "b", day(2)), line("same", None, "a", day(1)),
        line("changed", 1, "undated", None), line("changed", None, "b", day(2)), line("changed", 1, "b", day(2)),
    ]
    assert found(quality.duplicate_transactions(spark.createDataFrame(rows, schema))) == {
        ("same", 2, 2, 1, "identical", "a"),
        ("changed", 3, 2, 2, "conflicting", "b"),
    }


def test_terminal_changes_skip_missing_and_contradictory_files(spark):
    rows = [
        ("t", "X", "x", day(1)), ("t", "X", "x", day(2)),
        ("t", "Y", "x", day(3)), ("t", "Z", "x", day(3)),
        ("t", None, "y", day(5)), ("t", None, "y", day(6)), ("t", "W", "w", None),
        ("new", "X", "x", day(6)),
    ]
    rows = spark.createDataFrame(rows, "terminal_id string, city string, address string, batch_dt date")
    assert found(quality.terminal_changes(rows, ("city", "address"))) == {
        ("t", day(5), "city", "X", None),
        ("t", day(5), "address", "x", "y"),
    }


def test_passports_of_several_clients(spark):
    rows = spark.createDataFrame([("b", "p"), ("a", "p"), ("c", "q"), ("d", None), ("e", None)], "client_id string, passport_num string")
    assert [(r["passport_num"], r["n_clients"], r["client_ids"]) for r in quality.shared_passports(rows).collect()] == [("p", 2, ["a", "b"])]


def test_version_in_force_on_a_day(spark):
    end = dt.date(9999, 12, 31)
    rows = [("c", "old", at(2), day(4)), ("c", "new", at(2), end), ("undated", "only", None, end), ("later", "only", at(6), end)]
    history = spark.createDataFrame(rows, "client_id string, phone string, create_dt timestamp_ntz, effective_to date")

    def phones(when):
        return {(r["client_id"], r["phone"]) for r in quality.as_of(history, "client_id", when).collect()}

    assert phones(day(1)) == {("undated", "only")}
    assert phones(day(2)) == phones(day(4)) == {("undated", "only"), ("c", "old")}
    assert phones(day(5)) == {("undated", "only"), ("c", "new")}
    assert phones(day(6)) == {("undated", "only"), ("c", "new"), ("later", "only")}


def test_busy_and_newly_opened_terminals(spark):
    uses = [("busy", at(3, h)) for h in range(8)] + [("rare", at(3)), (None, at(3))]
    facts = spark.createDataFrame(uses, "terminal string, trans_date timestamp_ntz")
    assert found(reports.heavy_terminals(facts, 0.1)) == {("busy", 8), ("rare", 1)}
    assert found(reports.heavy_terminals(facts, 0.11)) == {("busy", 8)}
    listed = [("old", day(1)), ("busy", day(2)), ("busy", day(3)), ("idle", day(2)), ("refused", day(2)), ("rare", None)]
    listed = spark.createDataFrame(listed, "terminal_id string, batch_dt date")
    known = listed.filter("terminal_id != 'refused'")
    assert found(reports.terminal_first_use(listed, known, facts)) == {("busy", day(2), at(3, 0), 8), ("idle", day(2), None, 0)}


def test_busy_terminals_among_more_than_are_counted(spark):
    # 300 terminals with 20 facts each, and three busy ones
    busy = {"b1": 3000, "b2": 600, "b3": 100}
    rows = spark.range(6000).select(F.concat(F.lit("t"), F.col("id") % 300).alias("terminal"))
    for name, n in busy.items():
        rows = rows.unionByName(spark.range(n).select(F.lit(name).alias("terminal")))
    got = dict(found(reports.heavy_terminals(rows.repartition(7), 0.05, counters=150)))
    assert set(got) == {"b1", "b2"}
    assert all(0 <= n - busy[name] <= 3.5 / 150 * rows.count() for name, n in got.items())
    assert found(reports.heavy_terminals(rows.limit(0))) == set()


def test_estimated_quantiles_lie_near_their_rank(spark):
    # amounts 1 to 20,000 once each, so that an amount is its own rank
    rows = spark.range(1, 20_001).select(
        F.lit("X").alias("terminal_city"), F.lit("SUCCESS").alias("oper_result"), F.col("id").cast("decimal(18,2)").alias("amt")
    )
    rejected = rows.withColumn("oper_result", F.lit("REJECT")).withColumn("amt", F.lit(D(10**6)).cast("decimal(18,2)"))
    r = reports.approx_amount_quantiles_by_city(rows.unionByName(rejected)).collect()
    assert [x["n"] for x in r] == [20_000]
    for name, share in (("q50", 0.5), ("q90", 0.9), ("q99", 0.99)):
        assert abs(float(r[0][name]) / 20_000 - share) < 0.01


def test_review_sample_depends_on_seed_and_id_only(spark):
    result = F.when(F.col("id") % 2 == 0, F.lit("SUCCESS")).otherwise(F.lit("REJECT"))
    facts = spark.range(40_000).select(
        F.col("id").cast("string").alias("trans_id"), F.lit(at(1)).cast("timestamp_ntz").alias("trans_date"), result.alias("oper_result")
    )
    report = facts.filter("trans_id < '2' and oper_result = 'SUCCESS'").select("trans_id")
    sample = found(review_sample(facts, report))
    assert sample == found(review_sample(facts.repartition(5), report))
    assert sample != found(review_sample(facts, report, seed=1))
    part = facts.filter("trans_id like '%7'")
    assert found(review_sample(part, report)) == {r for r in sample if r[0].endswith("7")}
    reported = report.count()
    expected = {"REPORTED": 0.1 * reported, "SUCCESS": 0.01 * (20_000 - reported), "REJECT": 0.1 * 20_000}
    for stratum, n in expected.items():
        assert abs(sum(r[2] == stratum for r in sample) - n) < 5 * n**0.5
