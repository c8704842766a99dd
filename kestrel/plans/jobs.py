"""Runnable jobs: each takes a session and the folder holding the input tables.

The full nightly load and the dimension-only load are run once per session and
input folder; reports then read the tables those loads wrote, so asking for ten
reports does not load the warehouse ten times.
"""

from __future__ import annotations

import datetime as dt
import threading
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import fraud, quality, reports
from kestrel.operators.constraints import check_required_columns as required_column_violations
from kestrel.plans.dimensions import DimensionRun, load_dimension_run, run_dimensions
from kestrel.plans.warehouse import CommitRefused, Warehouse, scd1_table, scd2_table
from kestrel.schemas import (
    ACCOUNTS,
    ALL_DIMENSIONS,
    CARDS,
    CLIENTS,
    DimensionSpec,
    FACT_COLUMNS,
    SOURCE_DIMENSIONS,
    SOURCE_TABLE,
    TERMINALS,
)
from kestrel.session import new_run_id, new_work_dir, path_exists, shared_root, write_all
from kestrel.sources import feeds as feed_io
from kestrel.sources import source_tables

_LOCK = threading.RLock()
_CACHE: dict[tuple[str, str, str], object] = {}


def _cached(spark: SparkSession, folder: str, kind: str, build, anew: bool = False):
    key = (spark.sparkContext.applicationId, folder.rstrip("/"), kind)
    with _LOCK:
        if anew or key not in _CACHE:
            _CACHE[key] = build()
        return _CACHE[key]


def inputs(spark: SparkSession, folder: str) -> feed_io.Inputs:
    return _cached(spark, folder, "inputs", lambda: feed_io.load_inputs(spark, folder))


def warehouse(spark: SparkSession, folder: str, root: str | None = None) -> Warehouse:
    """The warehouse after the nightly load replayed every batch date.

    Each session loads its own, once per input folder. With ``root`` the
    warehouse stored there is used instead, after loading the dates its batch
    log doesn't name yet.
    """

    def build():
        wh = Warehouse(spark, inputs(spark, folder), root or new_work_dir(spark, "warehouse"))
        wh.replay()
        return wh

    return _cached(spark, folder, "warehouse", build, anew=root is not None)


def dimension_run(spark: SparkSession, folder: str, root: str | None = None) -> DimensionRun:
    """Dimensions and blacklist merged for all dates, each with its own failure rule.

    ``root`` names a finished run to read instead of merging again.
    """

    def build():
        done = load_dimension_run(spark, root) if root else None
        return done or run_dimensions(spark, inputs(spark, folder), root or new_work_dir(spark, "dimensions"))

    return _cached(spark, folder, "dimensions", build, anew=root is not None)


# ---- sources -----------------------------------------------------------------


def dated_file_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batch date written in each distinct feed file name."""
    return feed_io.dated_file_batches(feed_io.feed_file_names(inputs(spark, folder)))


def route_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Feed and batch date of each distinct feed file name."""
    return feed_io.route_feed_files(feed_io.feed_file_names(inputs(spark, folder)))


def scan_transactions_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed_io.scan_transactions_feed(inputs(spark, folder).txn_feed)


def scan_terminals_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed_io.scan_terminals_feed(inputs(spark, folder).terminal_feed)


def scan_blacklist_feed(spark: SparkSession, folder: str) -> DataFrame:
    return feed_io.scan_blacklist_feed(inputs(spark, folder).blacklist_feed)


def quarantine_bad_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    return feed_io.quarantine_bad_feed_rows(inputs(spark, folder))


def _last_batch_date(spark: SparkSession, folder: str) -> dt.date:
    return feed_io.usable_batch_dates(inputs(spark, folder)).agg(F.max("batch_dt")).first()[0]


def source_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Client source as the load sees it at the end of the last business date."""
    return source_tables.source_snapshot(
        inputs(spark, folder).bank_clients, CLIENTS, _last_batch_date(spark, folder)
    )


def _each_date(spark: SparkSession, folder: str, one_date) -> DataFrame:
    """Rows of ``one_date(batch_dt)`` for every batch date, stamped with the date."""
    parts = [one_date(d).withColumn("batch_dt", F.lit(d)) for d in dimension_run(spark, folder).dates]
    return reduce(DataFrame.unionByName, parts)


def incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Card rows staged for each business date, after the mark the earlier dates left."""
    return source_extract(spark, folder, CARDS)


def source_extract(spark: SparkSession, folder: str, spec: DimensionSpec) -> DataFrame:
    """Changed rows of one source for each business date, each source with its own mark."""
    run = dimension_run(spark, folder)
    source = inputs(spark, folder).source(SOURCE_TABLE[spec.name])
    if not run.dates:
        empty = source_tables.warehouse_rows(source, spec).limit(0)
        return empty.select(F.lit(None).cast("date").alias("batch_dt"), "*")
    rows = _each_date(
        spark, folder, lambda d: source_tables.incremental_extract(source, spec, d, run.marks_before[d][spec.name])
    )
    return rows.select("batch_dt", *spec.columns)


STAGED_SETS = ("transactions", "terminals", "blacklist", *(d.name for d in SOURCE_DIMENSIONS))


def stage_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Stage every business date's six sets and return all staged transactions.

    Each set is written to a staging folder of its own that holds one partition
    per date; a new call stages anew in a new folder. The others are read with
    ``staged_set``.
    """
    return staged_set(spark, _staging(spark, folder), "transactions").select(*FACT_COLUMNS)


def staged_set(spark: SparkSession, staging: str, name: str) -> DataFrame:
    """One of ``STAGED_SETS`` as staged under the folder ``staging``, with its ``batch_dt``."""
    return spark.read.parquet(f"{staging}/{name}")


def _staging(spark: SparkSession, folder: str) -> str:
    inp = inputs(spark, folder)
    sets = {
        "transactions": feed_io.scan_transactions_feed(inp.txn_feed),
        "terminals": feed_io.scan_terminals_feed(inp.terminal_feed),
        "blacklist": feed_io.scan_blacklist_feed(inp.blacklist_feed),
    }
    sets = {name: rows.filter(F.col("batch_dt").isNotNull()) for name, rows in sets.items()}
    sets |= {spec.name: source_extract(spark, folder, spec) for spec in SOURCE_DIMENSIONS}
    staging = new_work_dir(spark, "staging")
    write_all({name: (lambda name=name: sets[name].write.parquet(f"{staging}/{name}")) for name in STAGED_SETS})
    return staging


def _sources(spark: SparkSession, folder: str) -> tuple[dict, dict]:
    inp = inputs(spark, folder)
    srcs = {SOURCE_TABLE[s.name]: inp.source(SOURCE_TABLE[s.name]) for s in SOURCE_DIMENSIONS}
    specs = {SOURCE_TABLE[s.name]: s for s in SOURCE_DIMENSIONS}
    return srcs, specs


def never_extracted_rows(spark: SparkSession, folder: str) -> DataFrame:
    srcs, specs = _sources(spark, folder)
    return source_tables.never_extracted_rows(srcs, specs)


def audit_only_changes(spark: SparkSession, folder: str) -> DataFrame:
    srcs, specs = _sources(spark, folder)
    return source_tables.audit_only_changes(srcs, specs)


def feed_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    inp = inputs(spark, folder)
    rows = (
        inp.txn_feed.select("file_name", F.lit("transactions").alias("feed"))
        .unionByName(inp.terminal_feed.select("file_name", F.lit("terminals").alias("feed")))
        .unionByName(inp.blacklist_feed.select("file_name", F.lit("blacklist").alias("feed")))
    )
    from kestrel.functions.columns import batch_date_from_name

    return quality.feed_arrival_summary(rows.withColumn("batch_dt", batch_date_from_name("file_name")))


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Empty, distinct and never-seen values in every column of every delivered file."""
    inp = inputs(spark, folder)
    feeds = {"transactions": inp.txn_feed, "terminals": inp.terminal_feed, "blacklist": inp.blacklist_feed}
    return reduce(DataFrame.unionByName, [quality.feed_profile(rows, feed) for feed, rows in feeds.items()])


def duplicate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_transactions(scan_transactions_feed(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(scan_transactions_feed(spark, folder))


def oper_type_mix_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.oper_type_mix_daily(scan_transactions_feed(spark, folder))


def terminal_changes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.terminal_changes(scan_terminals_feed(spark, folder), TERMINALS.tracked)


def competing_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Two loads started together on one empty warehouse: what each date was committed and refused.

    Both wait before they commit the first date that passes, so that both try it.
    The one that is refused then leaves the remaining dates to the other.
    """
    root, both, met = new_work_dir(spark, "competing"), threading.Barrier(2), threading.local()

    def meet(day: dt.date, step: str) -> None:
        if step == "log" and not getattr(met, "once", False):
            met.once = True
            both.wait(timeout=3600)

    def load() -> None:
        while True:
            try:
                Warehouse(spark, inputs(spark, folder), root).replay(meet)
                return
            except CommitRefused:
                if getattr(met, "once", False):
                    return

    write_all({"one": load, "other": load})
    return load_outcomes(Warehouse(spark, inputs(spark, folder), root))


def load_outcomes(wh: Warehouse) -> DataFrame:
    """``batch_dt, passed, n_commits, n_refused, n_facts, n_reported`` of every date a warehouse has judged."""

    def counted(rows: DataFrame, day: str, name: str) -> DataFrame:
        return rows.groupBy(F.col(day).alias("batch_dt")).agg(F.count(F.lit(1)).alias(name))

    out = wh.batch_log().select("batch_dt", "passed")
    for rows, day, name in (
        (wh.read_log().filter("passed"), "batch_dt", "n_commits"),
        (wh.read_log(refused=True), "batch_dt", "n_refused"),
        (wh.facts(), "batch_dt", "n_facts"),
        (wh.report(), "report_dt", "n_reported"),
    ):
        out = out.join(counted(rows, day, name), "batch_dt", "left")
    return out.fillna(0)


# ---- dimensions --------------------------------------------------------------


def _final(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return dimension_run(spark, folder).final(table)


def scd1_clients(spark, folder):
    return _final(spark, folder, scd1_table(CLIENTS))


def scd1_accounts(spark, folder):
    return _final(spark, folder, scd1_table(ACCOUNTS))


def scd1_cards(spark, folder):
    return _final(spark, folder, scd1_table(CARDS))


def scd1_terminals(spark, folder):
    return _final(spark, folder, scd1_table(TERMINALS))


def scd2_clients(spark, folder):
    return _final(spark, folder, scd2_table(CLIENTS))


def scd2_accounts(spark, folder):
    return _final(spark, folder, scd2_table(ACCOUNTS))


def scd2_cards(spark, folder):
    return _final(spark, folder, scd2_table(CARDS))


def scd2_terminals(spark, folder):
    return _final(spark, folder, scd2_table(TERMINALS))


def blacklist_refresh(spark, folder):
    return _final(spark, folder, "blacklist")


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Staged keys that are NULL or repeated within a business date, per staged set."""
    inp = inputs(spark, folder)
    dates = feed_io.usable_batch_dates(inp)
    txn = feed_io.scan_transactions_feed(inp.txn_feed).filter(F.col("batch_dt").isNotNull())
    term = feed_io.scan_terminals_feed(inp.terminal_feed).filter(F.col("batch_dt").isNotNull())
    bl = feed_io.scan_blacklist_feed(inp.blacklist_feed).filter(F.col("batch_dt").isNotNull())

    def per_date(df: DataFrame, key: str, name: str) -> DataFrame:
        return (
            df.groupBy("batch_dt", F.col(key).alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
            .filter(F.col("key_value").isNull() | (F.col("n_rows") > 1))
            .select("batch_dt", F.lit(name).alias("staged_set"), "key_value", "n_rows")
        )

    out = per_date(txn, "trans_id", "transactions")
    out = out.unionByName(per_date(term, "terminal_id", "terminals"))
    out = out.unionByName(per_date(bl, "passport_num", "blacklist"))
    for spec in SOURCE_DIMENSIONS:
        v = quality.primary_key_violations_by_date(inp.source(SOURCE_TABLE[spec.name]), spec, dates)
        out = out.unionByName(v.select("batch_dt", F.lit(spec.name).alias("staged_set"), "key_value", "n_rows"))
    return out


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """References unknown to the dimensions as they stand after each date's merges.

    A reference is unknown until the day its parent's key entered the dimension,
    so every parent is met once, not once per date.
    """
    run = dimension_run(spark, folder)

    def orphans(child, name, key, column, parent, *days):
        first = run.first_days(scd1_table(parent), parent.key).withColumnRenamed(parent.key, "ref_value")
        refs = child.filter(F.col(column).isNotNull()).select(
            *days,
            F.lit(name).alias("child"),
            F.col(key).alias("child_key"),
            F.lit(column).alias("ref_column"),
            F.col(column).alias("ref_value"),
        )
        return refs.join(first, "ref_value", "left").filter(F.col("first_dt").isNull() | (F.col("first_dt") > F.col(days[0])))

    def dimension_orphans(spec, column, parent):
        table = scd1_table(spec)
        found = orphans(run.versions(table), spec.name, spec.key, column, parent, "from_dt", "to_dt")
        return run.on_every_date(found).filter("first_dt is null or first_dt > batch_dt").drop("from_dt", "to_dt")

    txn = feed_io.scan_transactions_feed(inputs(spark, folder).txn_feed).filter(F.col("batch_dt").isNotNull())
    return (
        orphans(txn, "transactions", "trans_id", "card_num", CARDS, "batch_dt")
        .unionByName(orphans(txn, "transactions", "trans_id", "terminal", TERMINALS, "batch_dt"))
        .unionByName(dimension_orphans(CARDS, "account_num", ACCOUNTS))
        .unionByName(dimension_orphans(ACCOUNTS, "client", CLIENTS))
        .select("batch_dt", "child", "child_key", "ref_column", "ref_value")
    )


def check_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """History rows missing a required column after defaults are filled; empty when healthy."""
    out = None
    for spec in ALL_DIMENSIONS:
        hist = _final(spark, folder, scd2_table(spec))
        required = ["effective_to", "is_current", spec.key] + (["create_dt"] if spec is TERMINALS else [])
        part = required_column_violations(hist, scd2_table(spec), spec.key, required)
        out = part if out is None else out.unionByName(part)
    return out


def shared_passports(spark, folder):
    return quality.shared_passports(scd1_clients(spark, folder))


def clients_as_of(spark: SparkSession, folder: str, when: dt.date | None = None) -> DataFrame:
    """Client attributes in force on ``when`` (default: the last business date)."""
    when = when or _last_batch_date(spark, folder)
    hist = scd2_clients(spark, folder)
    return quality.as_of(hist, "client_id", when).select(
        "client_id", "last_name", "first_name", "patronymic", "passport_num", "passport_valid_to", "phone"
    )


# ---- the nightly load ----------------------------------------------------------


def replay_all_dates(spark: SparkSession, folder: str) -> DataFrame:
    """The fraud report after every business date was loaded, oldest first."""
    return warehouse(spark, folder).report()


def daily_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows each business date added, over all dates of the replay."""
    return warehouse(spark, folder).report()


def fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every business date's new report rows, as the nightly load wrote them."""
    return warehouse(spark, folder).report()


def report_append_new(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).report()


def append_facts(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).facts()


def validate_batch(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse(spark, folder).validation()


def _facts(spark, folder):
    return warehouse(spark, folder).facts()


def _report(spark, folder):
    return warehouse(spark, folder).report()


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How often each fraud rule was right, and how much confirmed fraud none reported."""
    return reports.rule_quality(_facts(spark, folder), _report(spark, folder), inputs(spark, folder).case_outcomes)


def enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts with the final current dimensions, all fact columns kept."""
    run = dimension_run(spark, folder)
    return fraud.enrich_transactions(
        _facts(spark, folder),
        run.final(scd1_table(CARDS)),
        run.final(scd1_table(ACCOUNTS)),
        run.final(scd1_table(CLIENTS)),
        run.final(scd1_table(TERMINALS)),
    )


def enrich_transactions(spark, folder):
    return enriched(spark, folder).select(*fraud.ENRICHED_COLUMNS)


def fraud_blacklisted_passport(spark, folder):
    hits = fraud.blacklisted_passport(enriched(spark, folder), blacklist_refresh(spark, folder))
    return hits.select("trans_id", "trans_date", "passport_num", "entry_dt")


def fraud_expired_passport(spark, folder):
    return fraud.expired_passport(enriched(spark, folder)).select("trans_id", "trans_date", "passport_valid_to")


def fraud_invalid_account(spark, folder):
    return fraud.invalid_account(enriched(spark, folder)).select("trans_id", "trans_date", "account_valid_to")


def fraud_multi_city(spark, folder):
    return fraud.multi_city(enriched(spark, folder)).select("trans_id", "client_id", "trans_date")


def fraud_multi_city_threshold(spark, folder, window=dt.timedelta(minutes=30), min_cities=3):
    rows = fraud.multi_city(enriched(spark, folder), window=window, min_cities=min_cities)
    return rows.select("trans_id", "client_id", F.greatest("n_before", "n_after").alias("n_cities"))


def fraud_amount_guessing(spark, folder):
    return fraud.amount_guessing(_facts(spark, folder)).select("trans_id", "card_num", "trans_date", "amt")


def fraud_amount_guessing_runs(spark, folder):
    return fraud.amount_guessing_runs(_facts(spark, folder))


def rule_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How often the five rules fire together on one fact, over the whole history."""
    enr = enriched(spark, folder)
    bl = blacklist_refresh(spark, folder).select("passport_num", F.col("entry_dt").alias("_bl_dt"))
    city = fraud.multi_city(enr).select("trans_id", F.lit(True).alias("multi_city"))
    guess = fraud.amount_guessing(_facts(spark, folder)).select("trans_id", F.lit(True).alias("amount_guessing"))
    flags = (
        enr.join(bl, "passport_num", "left")
        .join(city, "trans_id", "left")
        .join(guess, "trans_id", "left")
        .select(
            F.coalesce(F.col("trans_date") >= F.col("_bl_dt").cast("timestamp_ntz"), F.lit(False)).alias("blacklisted"),
            F.coalesce(F.col("trans_date") > F.col("passport_valid_to").cast("timestamp_ntz"), F.lit(False)).alias(
                "expired_passport"
            ),
            F.coalesce(F.col("trans_date") > F.col("account_valid_to").cast("timestamp_ntz"), F.lit(False)).alias(
                "invalid_account"
            ),
            F.coalesce("multi_city", F.lit(False)).alias("multi_city"),
            F.coalesce("amount_guessing", F.lit(False)).alias("amount_guessing"),
        )
    )
    names = ["blacklisted", "expired_passport", "invalid_account", "multi_city", "amount_guessing"]
    any_flag = F.lit(False)
    for n in names:
        any_flag = any_flag | F.col(n)
    return flags.filter(any_flag).groupBy(*names).agg(F.count(F.lit(1)).alias("n_txn"))


# ---- reports -------------------------------------------------------------------


def card_daily_activity(spark, folder):
    return reports.card_daily_activity(_facts(spark, folder))


def terminal_daily_turnover(spark, folder):
    return reports.terminal_daily_turnover(_facts(spark, folder))


def city_hourly_volume(spark, folder):
    return reports.city_hourly_volume(enriched(spark, folder))


def reject_rate_by_terminal(spark, folder):
    return reports.reject_rate_by_terminal(_facts(spark, folder), scd1_terminals(spark, folder))


def client_period_spend(spark, folder):
    return reports.client_period_spend(enriched(spark, folder))


def amount_percentiles_by_city(spark, folder):
    return reports.amount_percentiles_by_city(enriched(spark, folder))


def approx_amount_quantiles_by_city(spark, folder):
    return reports.approx_amount_quantiles_by_city(enriched(spark, folder))


def approx_distinct_cards_per_terminal(spark, folder):
    return reports.approx_distinct_cards_per_terminal(_facts(spark, folder))


def approx_heavy_terminals(spark, folder):
    return reports.heavy_terminals(_facts(spark, folder))


def top_cards_by_volume(spark, folder):
    return reports.top_cards_by_volume(_facts(spark, folder))


def dormant_cards(spark, folder):
    return reports.dormant_cards(scd1_cards(spark, folder), _facts(spark, folder))


def expired_account_activity(spark, folder):
    return reports.expired_account_activity(enriched(spark, folder))


def fraud_summary_daily(spark, folder):
    return reports.fraud_summary_daily(_report(spark, folder), _facts(spark, folder))


def fraud_by_city(spark, folder):
    return reports.fraud_by_city(enriched(spark, folder), _report(spark, folder))


def top_flagged_terminals(spark, folder):
    return reports.top_flagged_terminals(_report(spark, folder), _facts(spark, folder))


def client_fraud_profile(spark, folder):
    return reports.client_fraud_profile(_report(spark, folder), enriched(spark, folder))


def repeat_flagged_cards(spark, folder):
    return reports.repeat_flagged_cards(_report(spark, folder), _facts(spark, folder))


def terminal_first_use(spark, folder):
    return reports.terminal_first_use(
        scan_terminals_feed(spark, folder), scd1_terminals(spark, folder), _facts(spark, folder)
    )


# ---- sessions, rings, re-screening, sampling --------------------------------------


def card_sessions(spark: SparkSession, folder: str) -> DataFrame:
    from kestrel.operators.sessions import card_sessions as sessions

    cities = scd1_terminals(spark, folder).select(F.col("terminal_id").alias("terminal"), "terminal_city")
    return sessions(_facts(spark, folder).join(cities, "terminal", "left"))


def terminal_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bursts of each terminal's activity and the most cards it saw within ten minutes."""
    from kestrel.operators.sessions import terminal_sessions as sessions

    return sessions(_facts(spark, folder))


def card_velocity_features(spark: SparkSession, folder: str) -> DataFrame:
    """What each fact's card had done in the last minutes, hour and week before it."""
    from kestrel.operators.velocity import card_velocity

    return card_velocity(_facts(spark, folder))


def common_purchase_points(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals where cards were used before their first confirmed fraud."""
    from kestrel.operators.velocity import common_purchase_points as points

    return points(_facts(spark, folder), inputs(spark, folder).case_outcomes)


def fraud_proximity(spark: SparkSession, folder: str) -> DataFrame:
    """Cards and terminals by how closely shared use links them to confirmed fraud."""
    from kestrel.operators.proximity import fraud_proximity as proximity

    return proximity(_facts(spark, folder), inputs(spark, folder).case_outcomes)


# ---- after the loads -------------------------------------------------------------


def _added_once(spark: SparkSession, store: str, rows: DataFrame) -> DataFrame:
    """Add rows whose ``trans_id`` the folder ``store`` lacks, and return all it holds."""
    if path_exists(spark, store):
        rows = rows.join(spark.read.parquet(store).select("trans_id"), "trans_id", "left_anti")
    rows.write.mode("append").parquet(store)
    return spark.read.parquet(store)


def reconcile_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered transactions of each date against those stored, sent again, refused and lost."""
    from kestrel.operators.recovery import reconcile_loads as reconcile

    wh = warehouse(spark, folder)
    return reconcile(wh.txn.filter(F.col("batch_dt").isNotNull()), wh.facts(), wh.batch_log())


def compact_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the small files of facts and report, and return the files of each day before and after.

    Raises if a table's rows change or if merging again finds anything left to do.
    """

    def build():
        wh = warehouse(spark, folder)
        before = {"facts": wh.facts(), "report": wh.report()}
        days = wh.compact()
        for name, rows in before.items():
            raise_if_different(name, rows, getattr(wh, name)())
        if wh.compact().filter("files_before <> files_after").count():
            raise AssertionError("merging twice rewrote files")
        return days

    return _cached(spark, folder, "compaction", build)


def recover_failed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every transaction of the dates that failed and store the good ones.

    Recovered facts go to a folder beside the warehouse, once however often this
    runs; the others stay in the returned rows, each with its reason.
    """
    from kestrel.operators.recovery import judge_refused

    wh = warehouse(spark, folder)
    failed = [d for d, (passed, _) in wh.state().judged.items() if not passed]
    refused = wh.txn.filter(F.col("file_name").isin([f for d in failed for f in wh.files_by_date()[d]]))
    judged_at = new_work_dir(spark, "refused")
    rows = judge_refused(refused, wh.facts(), scd1_cards(spark, folder), scd1_terminals(spark, folder))
    rows.write.partitionBy("outcome").parquet(judged_at)
    judged = spark.read.schema(rows.schema).parquet(judged_at)
    store = _cached(spark, folder, "recovered", lambda: new_work_dir(spark, "recovered"))
    _added_once(spark, store, judged.filter("outcome = 'recovered'").select(*FACT_COLUMNS, "batch_dt"))
    return judged


def report_missed_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Hits the nightly screening couldn't see, such as transactions delivered after their day.

    They are added to a supplement of the report, once however often this runs.
    """
    from kestrel.operators.recovery import missed_hits
    from kestrel.operators.screening import history_hits

    hits = history_hits(enriched(spark, folder), _facts(spark, folder), blacklist_refresh(spark, folder))
    missed = missed_hits(hits, _report(spark, folder), _last_batch_date(spark, folder))
    store = _cached(spark, folder, "report-supplement", lambda: new_work_dir(spark, "report-supplement"))
    return _added_once(spark, store, missed)


def shared_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    from kestrel.operators.identity import connected_components

    shared_root(spark)
    return connected_components(scd1_clients(spark, folder))


def fraud_report_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every fact screened with the dimension versions in force on its own day."""
    from kestrel.operators.screening import enrich_point_in_time, screen_all

    facts = _facts(spark, folder)
    enr = enrich_point_in_time(
        facts,
        scd2_cards(spark, folder),
        scd2_accounts(spark, folder),
        scd2_clients(spark, folder),
        scd2_terminals(spark, folder),
    )
    return screen_all(enr, facts, blacklist_refresh(spark, folder))


def review_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    from kestrel.operators.screening import review_sample as sample

    return sample(_facts(spark, folder), _report(spark, folder), seed)


def restart_after_failure(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a replay during one date's writes, resume it, and check it against a clean run.

    Raises if any table of the resumed warehouse differs from the clean one;
    returns the resumed warehouse's report.
    """
    from kestrel.plans.warehouse import Interrupted

    clean = warehouse(spark, folder)
    passed = [d for d, _ in clean.state().committed]
    if not passed:
        return clean.report()
    stop_at = passed[len(passed) // 2]

    def interrupt(d, table):
        # the other tables of the date are written, its report is not
        if d == stop_at and table == "facts":
            raise Interrupted(f"stopped during the writes of {d}")

    root = new_work_dir(spark, "restart")
    first = Warehouse(spark, inputs(spark, folder), root)
    try:
        first.replay(interrupt=interrupt)
    except Interrupted:
        pass
    else:
        raise AssertionError(f"the load was not stopped at {stop_at}")
    resumed = Warehouse(spark, inputs(spark, folder), root)
    resumed.replay()
    compare_warehouses(clean, resumed)
    return resumed.report()


def undo_loaded_date(spark: SparkSession, folder: str) -> DataFrame:
    """The report after the second loaded date was taken back and later dates were loaded again.

    Raises if any table differs from that of a load that never got the date's
    files, or if taking the date back again changes anything.
    """
    loaded = warehouse(spark, folder)
    passed = sorted({d for d, _ in loaded.state().committed})
    if len(passed) < 2:
        return loaded.report()
    given, wrong = inputs(spark, folder), loaded.files_by_date()[passed[1]]
    others = {t: getattr(given, t).filter(~F.col("file_name").isin(wrong)) for t in feed_io.FEED_TABLES}
    undone = Warehouse(spark, given, new_work_dir(spark, "undone"))
    spared = Warehouse(spark, replace(given, **others), new_work_dir(spark, "spared"))

    def load_and_undo() -> None:
        undone.replay()
        undone.take_back(passed[1])

    write_all({"undone": load_and_undo, "spared": spared.replay})
    compare_warehouses(spared, undone)
    if undone.take_back(passed[1]):
        raise AssertionError(f"{passed[1]} was taken back twice")
    return undone.report()


def compare_warehouses(a: Warehouse, b: Warehouse) -> None:
    """Raise unless both warehouses hold the same rows in every table."""
    names = [scd1_table(d) for d in ALL_DIMENSIONS] + [scd2_table(d) for d in ALL_DIMENSIONS] + ["blacklist"]
    pairs = {n: (a.table(n), b.table(n)) for n in names}
    pairs["facts"] = (a.facts(), b.facts())
    pairs["report"] = (a.report(), b.report())
    pairs["batch_log"] = (
        a.batch_log().select("batch_dt", "passed", F.array_sort("reasons").alias("r")),
        b.batch_log().select("batch_dt", "passed", F.array_sort("reasons").alias("r")),
    )
    for name, (x, y) in pairs.items():
        raise_if_different(name, x, y)


def raise_if_different(name: str, x: DataFrame, y: DataFrame) -> None:
    """Raise unless both hold the same rows, repeats included."""
    if x.exceptAll(y).limit(1).count() or y.exceptAll(x).limit(1).count():
        raise AssertionError(f"rows of table {name} differ")


# ---- learned jobs ------------------------------------------------------------------


def _trained(spark: SparkSession, folder: str):
    from kestrel.operators.learning import train_classifier

    def build():
        path = f"{shared_root(spark)}/kestrel/models/fraud-{new_run_id()}"
        model, metrics = train_classifier(_facts(spark, folder), inputs(spark, folder).case_outcomes, path)
        return path if model else None, metrics.collect()

    return _cached(spark, folder, "classifier", build)


def fraud_classifier_train(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out quality of the fraud classifier, which is saved for scoring."""
    _, rows = _trained(spark, folder)
    return spark.createDataFrame(rows, "n_train bigint, n_test bigint, auc double")


def fraud_scores(spark: SparkSession, folder: str) -> DataFrame:
    from kestrel.operators.learning import score

    path, _ = _trained(spark, folder)
    return score(_facts(spark, folder), path)


def client_segments(spark: SparkSession, folder: str) -> DataFrame:
    from kestrel.operators.learning import client_segments as segments

    return segments(enriched(spark, folder))


def report_rule_tuning(spark: SparkSession, folder: str) -> DataFrame:
    from kestrel.operators.learning import rule_tuning

    return rule_tuning(enriched(spark, folder), _facts(spark, folder), inputs(spark, folder).case_outcomes)
