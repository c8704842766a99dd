"""Reporting aggregates over stored facts, enrichment and the fraud report.

All are single ``groupBy`` aggregates with partial (map-side) aggregation, so
a hot card, terminal or city costs one partial row per task before the
shuffle. Distinct counts are exact unless the name says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import hour_start
from kestrel.operators.velocity import latest_verdicts

REJECT = "REJECT"
SUCCESS = "SUCCESS"


def _sum_if(cond, col: str = "amt"):
    return F.sum(F.when(cond, F.col(col)))


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def top_k(df: DataFrame, order: list, k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans a per-partition top-k merged on one task, so
    only ``k`` rows per partition ever meet; ranking then runs on those ``k``.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


def card_daily_activity(facts: DataFrame) -> DataFrame:
    rows = facts.filter(F.col("card_num").isNotNull() & F.col("trans_date").isNotNull())
    return rows.groupBy("card_num", F.to_date("trans_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_txn"),
        _count_if(F.col("oper_result") == REJECT).alias("n_reject"),
        _sum_if(F.col("oper_result") == SUCCESS).alias("amt_success"),
        F.count_distinct("terminal").alias("n_terminals"),
    )


def terminal_daily_turnover(facts: DataFrame) -> DataFrame:
    rows = facts.filter(F.col("oper_result") == SUCCESS)
    return rows.groupBy("terminal", F.to_date("trans_date").alias("day"), "oper_type").agg(
        F.count(F.lit(1)).alias("n_txn"), F.sum("amt").alias("amt_total")
    )


def city_hourly_volume(enriched: DataFrame) -> DataFrame:
    rows = enriched.filter(F.col("trans_date").isNotNull())
    hour = hour_start("trans_date")
    return rows.groupBy("terminal_city", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("n_txn"),
        _count_if(F.col("oper_result") == REJECT).alias("n_reject"),
        F.count_distinct("card_num").alias("n_cards"),
    )


def reject_rate_by_terminal(facts: DataFrame, terminals: DataFrame, min_txn: int = 20) -> DataFrame:
    counts = (
        facts.filter(F.col("terminal").isNotNull())
        .groupBy("terminal")
        .agg(F.count(F.lit(1)).alias("n_txn"), _count_if(F.col("oper_result") == REJECT).alias("n_reject"))
        .filter(F.col("n_txn") >= min_txn)
    )
    types = terminals.select(F.col("terminal_id").alias("terminal"), "terminal_type")
    return counts.join(types, "terminal", "left").select(
        "terminal",
        "terminal_type",
        "n_txn",
        "n_reject",
        (F.col("n_reject") / F.col("n_txn")).cast("double").alias("reject_rate"),
    )


def oper_type_mix_daily(scanned: DataFrame) -> DataFrame:
    rows = scanned.filter(F.col("is_valid"))
    return rows.groupBy("batch_dt", "oper_type", "oper_result").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amt").alias("amt_total")
    )


def client_period_spend(enriched: DataFrame) -> DataFrame:
    rows = enriched.filter(
        F.col("client_id").isNotNull()
        & (F.col("oper_result") == SUCCESS)
        & F.col("oper_type").isin("WITHDRAW", "PAYMENT")
    )
    return rows.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_txn"),
        F.sum("amt").alias("amt_total"),
        F.count_distinct("card_num").alias("n_cards"),
        F.count_distinct("terminal_city").alias("n_cities"),
    )


def amount_percentiles_by_city(enriched: DataFrame) -> DataFrame:
    """Exact percentiles with linear interpolation between closest ranks."""
    rows = enriched.filter((F.col("oper_result") == SUCCESS) & F.col("amt").isNotNull())
    amt = F.col("amt").cast("double")
    return rows.groupBy("terminal_city").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile(amt, 0.5).alias("p50"),
        F.percentile(amt, 0.9).alias("p90"),
        F.percentile(amt, 0.99).alias("p99"),
    )


def approx_amount_quantiles_by_city(enriched: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Quantiles from a mergeable sketch; each value is an actual amount.

    ``percentile_approx`` keeps a bounded-size summary per group with rank
    error about ``1 / accuracy`` of the count, well inside one percent.
    """
    rows = enriched.filter((F.col("oper_result") == SUCCESS) & F.col("amt").isNotNull())
    return rows.groupBy("terminal_city").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("amt", 0.5, accuracy).alias("q50"),
        F.percentile_approx("amt", 0.9, accuracy).alias("q90"),
        F.percentile_approx("amt", 0.99, accuracy).alias("q99"),
    )


def approx_distinct_cards_per_terminal(facts: DataFrame, lg_registers: int = 12) -> DataFrame:
    """Sketch estimate per terminal, within about 2 percent; small counts are exact."""
    rows = facts.filter(F.col("terminal").isNotNull())
    return rows.groupBy("terminal").agg(F.hll_sketch_estimate(F.hll_sketch_agg("card_num", lg_registers)).alias("n_cards_est"))


def heavy_terminals(facts: DataFrame, share: float = 0.01, counters: int = 10_000) -> DataFrame:
    """Terminals with at least ``share`` of all facts, found with at most ``counters`` counters a task.

    A frequent-items sketch never estimates a count too low, and too high by at
    most ``3.5 / counters`` of all facts, so no such terminal is missed and one
    just below the share may be included. Up to ``counters`` terminals are counted exactly.
    """
    # twice as many as can reach the share; the excess is filtered out
    top = F.expr(f"approx_top_k(terminal, {min(int(2 / share) + 1, counters)}, {counters})")
    counts = facts.filter(F.col("terminal").isNotNull()).agg(top.alias("top")).select(F.inline("top").alias("terminal", "n_est"))
    total = facts.agg(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("n_est") >= total * F.lit(share))


def top_cards_by_volume(facts: DataFrame, k: int = 20) -> DataFrame:
    total = facts.agg(F.count(F.lit(1))).scalar()
    counts = facts.filter(F.col("card_num").isNotNull()).groupBy("card_num").agg(F.count(F.lit(1)).alias("n_txn"))
    ranked = top_k(counts, [F.desc("n_txn"), F.col("card_num")], k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "card_num",
        "n_txn",
        (F.col("n_txn") / total).cast("double").alias("share"),
    )


def dormant_cards(cards: DataFrame, facts: DataFrame) -> DataFrame:
    used = facts.select("card_num").filter(F.col("card_num").isNotNull()).distinct()
    return cards.join(used, "card_num", "left_anti").select("card_num", "account_num", "create_dt")


def expired_account_activity(enriched: DataFrame) -> DataFrame:
    rows = enriched.filter(F.col("trans_date") > F.col("account_valid_to").cast("timestamp_ntz"))
    return rows.groupBy("account_num").agg(
        F.count(F.lit(1)).alias("n_txn"),
        _count_if(F.col("oper_result") == SUCCESS).alias("n_success"),
        _sum_if(F.col("oper_result") == SUCCESS).alias("amt_success"),
        F.max("trans_date").alias("last_dt"),
    )


def reported_facts(report: DataFrame, facts: DataFrame) -> DataFrame:
    return report.join(facts.drop("batch_dt"), "trans_id")


def fraud_summary_daily(report: DataFrame, facts: DataFrame) -> DataFrame:
    return (
        reported_facts(report, facts)
        .groupBy("report_dt", "event_type")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("passport").alias("n_clients"),
            F.sum("amt").alias("amt_total"),
        )
    )


def fraud_by_city(enriched: DataFrame, report: DataFrame) -> DataFrame:
    flagged = report.select("trans_id", F.lit(1).alias("_f"))
    return (
        enriched.join(flagged, "trans_id", "left")
        .groupBy("terminal_city")
        .agg(F.count(F.lit(1)).alias("n_txn"), F.count("_f").alias("n_flagged"))
        .withColumn("flagged_share", (F.col("n_flagged") / F.col("n_txn")).cast("double"))
    )


def top_flagged_terminals(report: DataFrame, facts: DataFrame, k: int = 10) -> DataFrame:
    counts = (
        reported_facts(report, facts)
        .filter(F.col("terminal").isNotNull())
        .groupBy("terminal")
        .agg(F.count(F.lit(1)).alias("n_flagged"))
    )
    ranked = top_k(counts, [F.desc("n_flagged"), F.col("terminal")], k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "terminal", "n_flagged")


def client_fraud_profile(report: DataFrame, enriched: DataFrame) -> DataFrame:
    rows = report.join(enriched.select("trans_id", "client_id"), "trans_id", "left").filter(
        F.col("client_id").isNotNull()
    )
    return rows.groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_reported"),
        F.array_sort(F.collect_set("event_type")).alias("labels"),
        F.min("event_dt").alias("first_event"),
        F.max("report_dt").alias("last_report_dt"),
    )


def repeat_flagged_cards(report: DataFrame, facts: DataFrame) -> DataFrame:
    return (
        reported_facts(report, facts)
        .filter(F.col("card_num").isNotNull())
        .groupBy("card_num")
        .agg(F.count_distinct("report_dt").alias("n_dates"), F.count(F.lit(1)).alias("n_reported"))
        .filter(F.col("n_dates") >= 2)
    )


def terminal_first_use(terminal_rows: DataFrame, terminals: DataFrame, facts: DataFrame) -> DataFrame:
    """Terminals first seen after the earliest terminal file, and their first use."""
    dated = terminal_rows.filter(F.col("batch_dt").isNotNull())
    first_file = dated.agg(F.min("batch_dt")).scalar()
    opened = dated.groupBy("terminal_id").agg(F.min("batch_dt").alias("opened"))
    late = opened.filter(F.col("opened") > first_file)
    late = late.join(terminals.select("terminal_id"), "terminal_id", "left_semi")
    use = facts.groupBy(F.col("terminal").alias("terminal_id")).agg(
        F.min("trans_date").alias("first_txn"), F.count(F.lit(1)).alias("n_txn")
    )
    return late.join(use, "terminal_id", "left").select(
        "terminal_id", "opened", "first_txn", F.coalesce(F.col("n_txn"), F.lit(0)).cast("long").alias("n_txn")
    )


def rule_quality(facts: DataFrame, report: DataFrame, cases: DataFrame) -> DataFrame:
    """Each rule's reported facts against analyst verdicts; facts no rule reported have ``event_type`` NULL.

    Returns ``event_type, n_txn, n_fraud, n_legit, n_open, fraud_rate, fraud_share,
    amt_lost``: how many verdicts found fraud, its share of all confirmed fraud, and
    the money that successful fraudulent transactions moved.
    """
    judged = facts.join(latest_verdicts(cases), "trans_id", "left").join(
        report.select("trans_id", "event_type"), "trans_id", "left"
    )
    lost = _sum_if(F.col("is_fraud") & (F.col("oper_result") == SUCCESS)).cast("decimal(28,2)")
    rules = judged.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_txn"),
        _count_if(F.col("is_fraud")).alias("n_fraud"),
        _count_if(~F.col("is_fraud")).alias("n_legit"),
        _count_if(F.col("is_fraud").isNull()).alias("n_open"),
        lost.alias("amt_lost"),
    )
    # one row per rule is left here
    all_fraud = F.sum("n_fraud").over(Window.partitionBy())
    return rules.select(
        "event_type", "n_txn", "n_fraud", "n_legit", "n_open",
        F.try_divide("n_fraud", F.col("n_fraud") + F.col("n_legit")).alias("fraud_rate"),
        F.try_divide("n_fraud", all_fraud).alias("fraud_share"),
        "amt_lost",
    )
