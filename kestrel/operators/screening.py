"""Re-screening with the dimension versions in force, and review sampling."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import full_name, midnight
from kestrel.operators import fraud
from kestrel.operators.quality import versions_in_force


def _in_force(history: DataFrame, key: str, from_create: bool) -> DataFrame:
    if from_create:
        v = versions_in_force(history, key)
    else:
        v = history.withColumn("valid_from", F.to_date("create_dt")).withColumn("_first", F.lit(False))
    return v


def _pick(facts: DataFrame, versions: DataFrame, fact_key: str, key: str, cols: list[str], day: str) -> DataFrame:
    """Left-join each fact to the version of ``key`` in force on its ``day``."""
    v = versions.select(
        F.col(key).alias("_k"), "valid_from", "effective_to", *[F.col(c).alias(f"_v_{c}") for c in cols]
    )
    cond = (
        (F.col(fact_key) == F.col("_k"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col(day)))
        & (F.col("effective_to") >= F.col(day))
    )
    out = facts.join(v, cond, "left").drop("_k", "valid_from", "effective_to")
    for c in cols:
        out = out.withColumnRenamed(f"_v_{c}", c)
    return out


def enrich_point_in_time(
    facts: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Facts with the card, account, client and terminal versions in force on their day.

    A version's range comes from its history: from the day after the previous
    version ended (or its key's first ``create_dt``) to ``effective_to``;
    terminal versions start on their ``create_dt``. Joins are equi-joins on the
    key with a range residual; keys have few versions.
    """
    f = facts.withColumn("_day", F.to_date("trans_date"))
    f = _pick(f, _in_force(cards, "card_num", True), "card_num", "card_num", ["account_num"], "_day")
    acc = _in_force(accounts, "account_num", True).withColumnRenamed("valid_to", "account_valid_to")
    f = _pick(f, acc.withColumnRenamed("client", "client_id"), "account_num", "account_num", ["account_valid_to", "client_id"], "_day")
    cl_cols = ["last_name", "first_name", "patronymic", "passport_num", "passport_valid_to", "phone"]
    f = _pick(f, _in_force(clients, "client_id", True), "client_id", "client_id", cl_cols, "_day")
    f = _pick(f, _in_force(terminals, "terminal_id", False), "terminal", "terminal_id", ["terminal_city"], "_day")
    return f.withColumn("fio", full_name()).drop("_day")


def screen_all(enriched: DataFrame, facts: DataFrame, blacklist: DataFrame) -> DataFrame:
    """All five rules over the whole history with priority: ``trans_id, event_type, passport, fio``."""
    return history_hits(enriched, facts, blacklist).select("trans_id", "event_type", "passport", "fio")


def history_hits(enriched: DataFrame, facts: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Every fact some rule matches, whatever its day, as a report row without a report date."""
    bl = blacklist.select("passport_num", F.col("entry_dt").alias("_bl_dt"))
    city = fraud.multi_city(enriched).select("trans_id", F.lit(True).alias("_r4"))
    guess = fraud.amount_guessing(facts).select("trans_id", F.lit(True).alias("_r5"))
    rows = enriched.join(bl, "passport_num", "left").join(city, "trans_id", "left").join(guess, "trans_id", "left")
    label = (
        F.when(F.col("trans_date") >= midnight("_bl_dt"), F.lit(fraud.LABEL_BLACKLISTED))
        .when(F.col("trans_date") > midnight("passport_valid_to"), F.lit(fraud.LABEL_EXPIRED_PASSPORT))
        .when(F.col("trans_date") > midnight("account_valid_to"), F.lit(fraud.LABEL_INVALID_ACCOUNT))
        .when(F.col("_r4").isNotNull(), F.lit(fraud.LABEL_MULTI_CITY))
        .when(F.col("_r5").isNotNull(), F.lit(fraud.LABEL_AMOUNT_GUESSING))
    )
    return (
        rows.withColumn("event_type", label)
        .filter(F.col("event_type").isNotNull())
        .select(
            "trans_id",
            F.col("trans_date").alias("event_dt"),
            F.col("passport_num").alias("passport"),
            "fio",
            "phone",
            "event_type",
        )
    )


# Review fractions per stratum: successes, rejections, and rows already reported.
REVIEW_FRACTIONS = {"SUCCESS": 0.01, "REJECT": 0.10, "REPORTED": 0.10}
OTHER_FRACTION = 0.01


def review_sample(facts: DataFrame, report: DataFrame, seed: int = 42) -> DataFrame:
    """Reproducible stratified sample: ``trans_id, day, stratum``.

    Each fact's draw is a hash of the seed and its id alone, so the sample
    does not depend on partitioning, ordering or which other rows are present.
    """
    rows = facts.filter(F.col("trans_date").isNotNull()).join(
        report.select("trans_id", F.lit(True).alias("_rep")), "trans_id", "left"
    )
    stratum = F.when(F.col("_rep"), F.lit("REPORTED")).otherwise(F.col("oper_result"))
    frac = F.lit(OTHER_FRACTION)
    for k, v in REVIEW_FRACTIONS.items():
        frac = F.when(stratum == F.lit(k), F.lit(v)).otherwise(frac)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("trans_id")), F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
    return rows.filter(draw < frac).select("trans_id", F.to_date("trans_date").alias("day"), stratum.alias("stratum"))
