"""Recent activity of a card just before each transaction, and where stolen cards had been used."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import micros, wall_micros

WIDTHS = {"20m": dt.timedelta(minutes=20), "1h": dt.timedelta(hours=1), "7d": dt.timedelta(days=7)}
BUCKET = dt.timedelta(hours=6)


def card_velocity(facts: DataFrame, widths: dict[str, dt.timedelta] | None = None) -> DataFrame:
    """Count, rejections and amount of the same card in ``[t - width, t)`` for every fact.

    Each figure is the difference of two running totals, at ``t`` and at
    ``t - width``. Facts are first summed per card and moment; totals run
    inside short time buckets and continue from a table of bucket totals, so a
    busy card is spread over many tasks and no frame is scanned again.

    Returns ``trans_id`` and, per width, ``n_*``, ``n_reject_*``, ``amt_*``. Facts
    without a card or time have counts 0 and NULL amounts.
    """
    widths = widths or WIDTHS
    sums = ["_n", "_r", "_k", "_a"]
    timed = facts.withColumn("_t", wall_micros("trans_date"))
    moments = timed.filter(F.col("card_num").isNotNull() & F.col("_t").isNotNull()).groupBy("card_num", "_t").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("oper_result") == "REJECT", 1)).alias("_r"),
        F.count("amt").alias("_k"),
        F.coalesce(F.sum("amt"), F.lit(0)).cast("decimal(28,2)").alias("_a"),
    )
    zeros = [F.lit(0).cast(t).alias(c) for c, t in zip(sums, ["long", "long", "long", "decimal(28,2)"])]
    starts = [F.struct(F.lit(name).alias("_w"), (F.col("_t") - micros(w)).alias("_at")) for name, w in widths.items()]
    looks = moments.select("card_num", "_t", F.inline(F.array(*starts))).select("card_num", "_t", "_at", "_w", *zeros)
    points = moments.select("card_num", "_t", F.col("_t").alias("_at"), F.lit("").alias("_w"), *sums).unionByName(looks)
    points = points.withColumn("_b", F.floor(F.col("_at") / micros(BUCKET)))
    before = Window.partitionBy("card_num", "_b").orderBy("_at").rangeBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("card_num").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = points.groupBy("card_num", "_b").agg(*[F.sum(c).alias(c) for c in sums])
    carried = carried.select("card_num", "_b", *[F.sum(c).over(earlier).alias(f"{c}0") for c in sums])
    totals = points.select("card_num", "_b", "_t", "_w", *[F.sum(c).over(before).alias(c) for c in sums])
    totals = totals.join(carried, ["card_num", "_b"]).select(
        "card_num", "_t", "_w", *[(F.coalesce(c, F.lit(0)) + F.coalesce(f"{c}0", F.lit(0))).alias(c) for c in sums]
    )

    def since(total: str, name: str):
        return F.max(F.when(F.col("_w") == "", F.col(total))) - F.max(F.when(F.col("_w") == name, F.col(total)))

    figures = []
    for name in widths:
        figures += [
            since("_n", name).alias(f"n_{name}"),
            since("_r", name).alias(f"n_reject_{name}"),
            F.when(since("_k", name) > 0, since("_a", name)).cast("decimal(28,2)").alias(f"amt_{name}"),
        ]
    recent = totals.groupBy("card_num", "_t").agg(*figures)
    columns = [
        F.col(c) if c.startswith("amt") else F.coalesce(c, F.lit(0)).alias(c)
        for name in widths
        for c in (f"n_{name}", f"n_reject_{name}", f"amt_{name}")
    ]
    return timed.join(recent, ["card_num", "_t"], "left").select("trans_id", *columns)


def latest_verdicts(cases: DataFrame) -> DataFrame:
    """The verdict of each transaction's last review: ``trans_id, is_fraud``."""
    last = F.max_by("is_fraud", F.struct("reviewed_at", "case_id"))
    return cases.groupBy(F.col("transaction_id").alias("trans_id")).agg(last.alias("is_fraud"))


def common_purchase_points(facts: DataFrame, cases: DataFrame) -> DataFrame:
    """Terminals that cards with confirmed fraud had used before their first fraud.

    Returns ``terminal, n_compromised, n_cards, share, first_fraud``. Uses are
    reduced to one row per terminal and card before they meet the frauds.
    """
    used = facts.filter(F.col("card_num").isNotNull() & F.col("trans_date").isNotNull())
    confirmed = latest_verdicts(cases).filter("is_fraud").select("trans_id")
    frauds = used.join(confirmed, "trans_id", "left_semi").groupBy("card_num").agg(F.min("trans_date").alias("_fraud"))
    visits = used.filter(F.col("terminal").isNotNull()).groupBy("terminal", "card_num").agg(F.min("trans_date").alias("_first"))
    before = F.when(F.col("_first") < F.col("_fraud"), F.col("_fraud"))
    return (
        visits.join(frauds, "card_num", "left")
        .groupBy("terminal")
        .agg(F.count(before).alias("n_compromised"), F.count(F.lit(1)).alias("n_cards"), F.min(before).alias("first_fraud"))
        .filter("n_compromised > 0")
        .select("terminal", "n_compromised", "n_cards", (F.col("n_compromised") / F.col("n_cards")).alias("share"), "first_fraud")
    )
