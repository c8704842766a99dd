"""Fraud rules over stored transactions and the current dimensions.

Rules, in priority order, with the labels written to the report:

1. blacklisted passport, 2. expired passport, 3. account no longer valid,
4. operations in different cities within a short time, 5. amount guessing.

The two time-series rules are window queries. Their windows are partitioned by
key *and* time bucket (see ``with_time_buckets``) so a single very busy client
or card is spread over many tasks instead of landing in one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import full_name, micros, midnight, with_time_buckets, wall_time

# Report labels, in rule priority order; they are output values and kept as is.
LABEL_BLACKLISTED = "Заблокированный паспорт"
LABEL_EXPIRED_PASSPORT = "Просроченный паспорт"
LABEL_INVALID_ACCOUNT = "Недействующий договор"
LABEL_MULTI_CITY = "Совершение операций в разных городах за короткое время"
LABEL_AMOUNT_GUESSING = "Попытка подбора суммы"
LABELS = (
    LABEL_BLACKLISTED,
    LABEL_EXPIRED_PASSPORT,
    LABEL_INVALID_ACCOUNT,
    LABEL_MULTI_CITY,
    LABEL_AMOUNT_GUESSING,
)

# Operation types screened by the amount-guessing rule.
GUESSING_TYPES = ("WITHDRAW", "PAYMENT")

DEFAULT_BUCKET = dt.timedelta(hours=6)

ENRICHED_COLUMNS = [
    "trans_id",
    "trans_date",
    "card_num",
    "account_num",
    "account_valid_to",
    "client_id",
    "passport_num",
    "passport_valid_to",
    "fio",
    "phone",
    "terminal_city",
]


def card_profiles(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """One row per card with its account and client attributes.

    Dimensions are joined to each other first, so the large fact table meets a
    single card-level table with one join instead of a chain of three.
    """
    acc = accounts.select(
        "account_num", F.col("valid_to").alias("account_valid_to"), F.col("client").alias("client_id")
    )
    cl = clients.select("client_id", "last_name", "first_name", "patronymic", "passport_num", "passport_valid_to", "phone")
    return (
        cards.select("card_num", "account_num")
        .join(acc, "account_num", "left")
        .join(cl, "client_id", "left")
    )


def enrich_transactions(
    facts: DataFrame, cards: DataFrame, accounts: DataFrame, clients: DataFrame, terminals: DataFrame
) -> DataFrame:
    """Facts with their current card, account, client, full name and terminal city.

    Every fact is kept; a missing match gives NULLs. Fact columns other than
    the enrichment are carried along for the rules.
    """
    prof = card_profiles(cards, accounts, clients)
    term = terminals.select(F.col("terminal_id").alias("terminal"), "terminal_city")
    out = facts.join(prof, "card_num", "left").join(term, "terminal", "left")
    return out.withColumn("fio", full_name())


def blacklisted_passport(enriched: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Facts made on or after the day their client's passport was blacklisted."""
    bl = blacklist.select("passport_num", "entry_dt")
    return enriched.join(bl, "passport_num", "inner").filter(F.col("trans_date") >= midnight("entry_dt"))


def expired_passport(enriched: DataFrame) -> DataFrame:
    """Facts later than midnight of the passport's last valid day."""
    return enriched.filter(F.col("trans_date") > midnight("passport_valid_to"))


def invalid_account(enriched: DataFrame) -> DataFrame:
    """Facts later than midnight of the account's last valid day."""
    return enriched.filter(F.col("trans_date") > midnight("account_valid_to"))


def city_counts(
    enriched: DataFrame,
    window: dt.timedelta = dt.timedelta(hours=1),
    min_cities: int = 2,
    bucket: dt.timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Distinct cities in ``[t - window, t]`` and ``[t, t + window]`` per client row.

    Returns the input rows with a non-NULL client and time plus ``n_before``,
    ``n_after`` and ``hit``. Rows are first reduced to the moments at which a client
    was in a city, so a busy client costs no more than its seconds and cities.
    A city counts from its visit until ``window`` later (for ``n_after``, from
    ``window`` earlier until its visit); running totals of these starts and ends
    give both counts without scanning a window again for every row.
    """
    rows = enriched.filter(F.col("client_id").isNotNull() & F.col("trans_date").isNotNull())
    moments = rows.select("client_id", "trans_date", "terminal_city").distinct()
    moments = with_time_buckets(moments, "trans_date", max(bucket, window), before=window, after=window)
    w = micros(window)
    visits = Window.partitionBy("client_id", "_b", "terminal_city").orderBy("_t")
    t = F.col("_t")
    known = F.col("terminal_city").isNotNull()
    opens = known & F.coalesce(t - F.lag("_t").over(visits) > w, F.lit(True))
    closes = known & F.coalesce(F.lead("_t").over(visits) - t > w, F.lit(True))

    def step(at: Column, before: int, after: int) -> Column:
        asked = F.when(F.lit(before == after == 0), F.col("trans_date"))
        return F.struct(at.alias("_at"), F.lit(before).alias("_in"), F.lit(after).alias("_ahead"), asked.alias("_moment"))

    steps = F.array(
        F.when(F.col("_home"), step(t, 0, 0)),
        F.when(F.col("_opens"), step(t, 1, 0)),
        F.when(F.col("_closes"), step(t + w + 1, -1, 0)),
        F.when(F.col("_opens"), step(t - w, 0, 1)),
        F.when(F.col("_closes"), step(t + 1, 0, -1)),
    )
    changes = moments.withColumns({"_opens": opens, "_closes": closes}).select(
        "client_id", "_b", F.inline(F.filter(steps, lambda x: x.isNotNull()))
    )
    upto = Window.partitionBy("client_id", "_b").orderBy("_at").rangeBetween(Window.unboundedPreceding, 0)
    counts = changes.select(
        "client_id",
        F.col("_moment").alias("trans_date"),
        F.sum("_in").over(upto).alias("n_before"),
        F.sum("_ahead").over(upto).alias("n_after"),
    )
    hit = (F.col("n_before") >= min_cities) | (F.col("n_after") >= min_cities)
    counts = counts.filter(F.col("trans_date").isNotNull()).distinct().withColumn("hit", hit)
    return rows.join(counts, ["client_id", "trans_date"]).select(*enriched.columns, "n_before", "n_after", "hit")


def multi_city(
    enriched: DataFrame,
    window: dt.timedelta = dt.timedelta(hours=1),
    min_cities: int = 2,
    bucket: dt.timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Rows of clients that used ``min_cities`` or more cities within ``window``."""
    return city_counts(enriched, window, min_cities, bucket).filter("hit")


def guessing_rows(facts: DataFrame, types: tuple[str, ...] = GUESSING_TYPES) -> DataFrame:
    return facts.filter(F.col("oper_type").isin(*types))


def amount_guessing(
    facts: DataFrame,
    rejects: int = 3,
    limit: dt.timedelta = dt.timedelta(minutes=20),
    types: tuple[str, ...] = GUESSING_TYPES,
    bucket: dt.timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Successes right after ``rejects`` rejections with strictly falling amounts.

    Rows of other types are removed before ordering, so they never break a
    chain. Order is by time, ties by ``trans_id``. The success must come at most
    ``limit`` after the first rejection; a NULL amount or time means no hit.
    """
    rows = with_time_buckets(guessing_rows(facts, types), "trans_date", max(bucket, limit), before=limit)
    spec = Window.partitionBy("card_num", "_b").orderBy("_t", "trans_id")
    res = [F.lag("oper_result", i).over(spec) for i in range(1, rejects + 1)]
    amts = [F.col("amt")] + [F.lag("amt", i).over(spec) for i in range(1, rejects + 1)]
    first_t = F.lag("_t", rejects).over(spec)
    cond = F.col("oper_result") == F.lit("SUCCESS")
    for r in res:
        cond = cond & (r == F.lit("REJECT"))
    for newer, older in zip(amts[:-1], amts[1:]):
        cond = cond & (newer < older)
    cond = cond & ((F.col("_t") - first_t) <= F.lit(micros(limit)))
    hits = rows.withColumn("_hit", F.coalesce(cond, F.lit(False)))
    return hits.filter(F.col("_home") & F.col("_hit")).drop("_t", "_b", "_home", "_hit")


def amount_guessing_runs(
    facts: DataFrame,
    min_rejects: int = 3,
    limit: dt.timedelta = dt.timedelta(minutes=20),
    types: tuple[str, ...] = GUESSING_TYPES,
    bucket: dt.timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Successes ending a run of at least ``min_rejects`` falling rejections.

    Walking back from a success ``s``, a row is taken while it is a rejection
    whose non-NULL amount is strictly above the next row's, and it lies at most
    ``limit`` before ``s``. The walk length is the shorter of the run of such
    rows ending right before ``s`` and the number of rows within ``limit``.
    Returns ``trans_id, card_num, n_rejects, first_dt``.
    """
    rows = with_time_buckets(guessing_rows(facts, types), "trans_date", max(bucket, limit), before=limit)
    spec = Window.partitionBy("card_num", "_b").orderBy("_t", "trans_id")
    upto = spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_limit = Window.partitionBy("card_num", "_b").orderBy("_t").rangeBetween(-micros(limit), 0)
    good = F.coalesce(
        (F.col("oper_result") == F.lit("REJECT")) & (F.col("amt") > F.lead("amt", 1).over(spec)), F.lit(False)
    )
    rows = rows.withColumn("_idx", F.row_number().over(spec)).withColumn("_good", good)
    rows = rows.withColumn("_next_t", F.lead("trans_date", 1).over(spec))
    rows = rows.withColumn(
        "_last_bad", F.max(F.when(~F.col("_good"), F.col("_idx"))).over(upto)
    ).withColumn(
        "_run_start", F.coalesce(F.max(F.when(~F.col("_good"), F.col("_next_t"))).over(upto), F.first("trans_date").over(upto))
    )
    rows = rows.withColumn("_run", F.col("_idx") - F.coalesce(F.col("_last_bad"), F.lit(0)))
    # rows ordered at or before s inside the time limit, s excluded
    rows = rows.withColumn("_first_in", F.min("_idx").over(in_limit)).withColumn(
        "_first_in_t", F.min("trans_date").over(in_limit)
    )
    rows = rows.withColumn("_prev_run", F.lag("_run", 1).over(spec)).withColumn(
        "_prev_run_start", F.lag("_run_start", 1).over(spec)
    )
    m = F.col("_idx") - F.col("_first_in")
    n = F.least(F.coalesce(F.col("_prev_run"), F.lit(0)), m)
    first_dt = F.when(F.col("_prev_run") <= m, F.col("_prev_run_start")).otherwise(F.col("_first_in_t"))
    is_hit = (
        (F.col("oper_result") == F.lit("SUCCESS"))
        & F.col("amt").isNotNull()
        & F.col("trans_date").isNotNull()
        & (n >= min_rejects)
    )
    out = rows.filter(F.col("_home") & F.coalesce(is_hit, F.lit(False)))
    return out.select("trans_id", "card_num", n.cast("int").alias("n_rejects"), first_dt.alias("first_dt"))


def time_slice(df: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Rows with ``trans_date`` in ``[start, end]``, both ends inclusive."""
    return df.filter(F.col("trans_date").between(wall_time(start), wall_time(end)))


def day_start(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day)


def report_hits(
    enriched: DataFrame,
    facts: DataFrame,
    blacklist: DataFrame,
    batch_dt: dt.date,
    bucket: dt.timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Winning rule per transaction for one business date, before de-duplication.

    Document rules see only facts dated ``batch_dt``; the city rule sees
    ``[D - 1 hour, D + 1 day]`` and the amount rule ``[D - 20 minutes, D + 1 day]``.
    Returns ``trans_id, event_dt, passport, fio, phone, event_type``.
    """
    d0 = day_start(batch_dt)
    d1 = d0 + dt.timedelta(days=1)
    city_slice = time_slice(enriched, d0 - dt.timedelta(hours=1), d1)
    on_day = F.to_date("trans_date") == F.lit(batch_dt)

    bl = blacklist.select("passport_num", F.col("entry_dt").alias("_bl_dt"))
    flagged = city_slice.join(bl, "passport_num", "left")
    r1 = on_day & (F.col("trans_date") >= midnight("_bl_dt"))
    r2 = on_day & (F.col("trans_date") > midnight("passport_valid_to"))
    r3 = on_day & (F.col("trans_date") > midnight("account_valid_to"))

    city = city_counts(flagged, bucket=bucket).filter("hit").select("trans_id", F.lit(True).alias("_r4"))
    guess_facts = time_slice(facts, d0 - dt.timedelta(minutes=20), d1)
    guess = amount_guessing(guess_facts, bucket=bucket).select("trans_id", F.lit(True).alias("_r5"))

    scored = flagged.join(city, "trans_id", "left").join(guess, "trans_id", "left")
    label = (
        F.when(F.coalesce(r1, F.lit(False)), F.lit(LABEL_BLACKLISTED))
        .when(F.coalesce(r2, F.lit(False)), F.lit(LABEL_EXPIRED_PASSPORT))
        .when(F.coalesce(r3, F.lit(False)), F.lit(LABEL_INVALID_ACCOUNT))
        .when(F.col("_r4").isNotNull(), F.lit(LABEL_MULTI_CITY))
        .when(F.col("_r5").isNotNull(), F.lit(LABEL_AMOUNT_GUESSING))
    )
    return (
        scored.withColumn("event_type", label)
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


def new_report_rows(hits: DataFrame, report: DataFrame, batch_dt: dt.date) -> DataFrame:
    """Hits not yet in the report, stamped with the report date."""
    done = report.select("trans_id")
    return hits.join(done, "trans_id", "left_anti").withColumn("report_dt", F.lit(batch_dt))
