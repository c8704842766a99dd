"""Dimension-only load: the four dimensions and the blacklist, all dates at once.

This is the dimension half of the nightly load run on its own, each table with
its own failure rule: a date whose staged rows repeat a key merges nothing for
that table, and what it would have merged waits for the next date that passes.

No table depends on how many dates there are. First the failing dates are
found; then every delivered state gets the date it is merged on, and windows per
key turn the states into versions that are in force from one date to another.
Current state and history, of any date, are read from these versions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import OPEN_END, midnight
from kestrel.plans.warehouse import scd1_table, scd2_table, table_schema
from kestrel.schemas import ALL_DIMENSIONS, DIMENSIONS_BY_NAME, SOURCE_DIMENSIONS, SOURCE_TABLE, TERMINALS, DimensionSpec
from kestrel.session import path_exists, write_all
from kestrel.sources.feeds import Inputs, scan_blacklist_feed, scan_terminals_feed, usable_batch_dates
from kestrel.sources.source_tables import warehouse_rows, with_change_time

TABLES = [scd1_table(d) for d in ALL_DIMENSIONS] + [scd2_table(d) for d in ALL_DIMENSIONS] + ["blacklist"]
MARKS_SCHEMA = "batch_dt date, name string, mark timestamp_ntz"

Marks = dict[dt.date, dt.datetime | None]


@dataclass
class DimensionRun:
    """Stored versions of every table, and the mark each source had before each date."""

    spark: SparkSession
    root: str
    dates: list[dt.date]
    marks_before: dict[dt.date, dict[str, dt.datetime | None]]

    def versions(self, table: str) -> DataFrame:
        """Every state a table's rows had, in force from ``from_dt`` until the day before ``to_dt`` (NULL: still)."""
        name = table.split("_", 1)[-1]
        stored = self.spark.read.parquet(f"{self.root}/{name}")
        if table == "blacklist":
            return stored
        spec = DIMENSIONS_BY_NAME[name]
        if table == scd2_table(spec):
            return stored.select(*[c for c in spec.history_columns if c in stored.columns], "from_dt", "to_dt")
        first = F.col("from_dt") == F.col("first_dt")
        return stored.select(
            spec.key,
            *spec.tracked,
            F.col("first_create_dt").alias("create_dt"),
            F.when(first, F.col("update_dt")).otherwise(midnight("from_dt")).alias("update_dt"),
            "from_dt",
            "to_dt",
        )

    def at(self, table: str, d: dt.date) -> DataFrame:
        """The table as it stood after the merges of date ``d``."""
        rows = self.versions(table).filter(F.col("from_dt") <= F.lit(d))
        open_ = F.col("to_dt").isNull() | (F.col("to_dt") > F.lit(d))
        if table.startswith("scd2_"):
            rows = rows.withColumn("effective_to", F.when(open_, F.lit(OPEN_END)).otherwise(F.date_sub("to_dt", 1)))
            rows = rows.withColumn("is_current", open_)
        else:
            rows = rows.filter(open_)
        return rows.select(*table_schema(table).names)

    def final(self, table: str) -> DataFrame:
        """The table after the last date."""
        if not self.dates:
            return self.spark.createDataFrame([], table_schema(table))
        return self.at(table, self.dates[-1])

    def first_days(self, table: str, key: str) -> DataFrame:
        """``key, first_dt``: when each key entered a dimension; keys never leave one."""
        return self.versions(table).groupBy(key).agg(F.min("from_dt").alias("first_dt"))

    def on_every_date(self, rows: DataFrame) -> DataFrame:
        """Rows with ``from_dt`` and ``to_dt``, repeated for each ``batch_dt`` they were in force."""
        # one row per business date, a size bounded by the calendar
        dates = self.spark.createDataFrame([(d,) for d in self.dates], "batch_dt date")
        in_force = (F.col("from_dt") <= F.col("batch_dt")) & (F.col("to_dt").isNull() | (F.col("to_dt") > F.col("batch_dt")))
        return rows.join(F.broadcast(dates), in_force)


def _days(spark: SparkSession, dates: list[dt.date], target: list[dt.date], name: str) -> DataFrame:
    """``day, name``: for each calendar day up to the last date, the first of ``target`` on or after it."""
    rows, at = [], 0
    for i in range((dates[-1] - dates[0]).days + 1 if dates else 0):
        day = dates[0] + dt.timedelta(days=i)
        while at < len(target) and target[at] < day:
            at += 1
        if at < len(target):
            rows.append((day, target[at]))
    return spark.createDataFrame(rows, f"day date, {name} date")


def _dated(states: DataFrame, days: DataFrame, dates: list[dt.date]) -> DataFrame:
    """States with the date of ``days`` their change falls to; those without one are left out."""
    day = F.greatest(F.to_date("_c"), F.lit(dates[0]))
    # one row per calendar day
    return states.withColumn("day", day).join(F.broadcast(days), "day").drop("day")


def _source_dates(states: DataFrame, dates: list[dt.date], spec: DimensionSpec) -> tuple[list[dt.date], Marks]:
    """Dates on which a source's staged rows repeat no key, and the mark before every date.

    Two different rows of a key with one change time spoil each date on which
    they are the key's latest state, until a date passes that has seen them
    replaced. All of that is told by one row per date and span of dates.
    """
    seen = _dated(states, _days(states.sparkSession, dates, dates, "seen"), dates)
    at = seen.groupBy(spec.key, "_c", "seen").agg(F.count(F.lit(1)).alias("n"))
    replaced = F.lead("seen").over(Window.partitionBy(spec.key).orderBy("_c"))
    at = at.withColumn("twice", F.col("n") > 1).withColumn("replaced", replaced)
    spans = at.groupBy("seen", "twice", F.when(F.col("twice"), F.col("replaced")).alias("replaced")).agg(F.max("_c").alias("mark"))
    latest: Marks = {}
    spoilt = []
    for r in spans.collect():
        latest[r["seen"]] = max(r["mark"], latest.get(r["seen"], r["mark"]))
        if r["twice"]:
            spoilt.append((r["seen"], r["replaced"] or dt.date.max))
    passed, before, mark, waiting = [], {}, None, None
    for d in dates:
        before[d] = mark
        waiting = latest.get(d, waiting)
        if not any(first <= d < end and (not passed or first > passed[-1]) for first, end in spoilt):
            passed.append(d)
            mark = waiting
    return passed, before


def _feed_dates(rows: DataFrame, key: str) -> list[dt.date]:
    """Dates whose delivered rows repeat no key."""
    counts = rows.filter("batch_dt is not null").groupBy("batch_dt", key).agg(F.count(F.lit(1)).alias("n"))
    most = counts.groupBy("batch_dt").agg(F.max("n").alias("n"))
    return sorted(r["batch_dt"] for r in most.filter("n = 1").collect())


def dimension_versions(staged: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Versions of a dimension from its merged rows ``merge_dt, <columns>``, one per key and date.

    A version opens when a tracked value differs from the date before (NULL
    equals NULL) and lasts until the next one opens. It carries the row's own
    stamps, and when and with which ``create_dt`` its key first appeared.
    """
    by_key = Window.partitionBy(spec.key).orderBy("merge_dt")
    tracked = F.struct(*spec.tracked)
    rows = staged.filter(F.col(spec.key).isNotNull()).select(
        *spec.columns,
        F.col("merge_dt").alias("from_dt"),
        F.first("merge_dt").over(by_key).alias("first_dt"),
        F.first("create_dt").over(by_key).alias("first_create_dt"),
        (F.lag("merge_dt").over(by_key).isNull() | ~tracked.eqNullSafe(F.lag(tracked).over(by_key))).alias("opens"),
    )
    following = F.lead("from_dt").over(Window.partitionBy(spec.key).orderBy("from_dt"))
    return rows.filter("opens").drop("opens").withColumn("to_dt", following)


def blacklist_versions(staged: DataFrame) -> DataFrame:
    """Blacklist entries ``passport_num, entry_dt, from_dt, to_dt`` from the merged rows of all dates.

    An entry ends when its passport is delivered again, or when a later delivery
    starts on the first day of the entry's month and so replaces that month.
    """
    least = staged.groupBy("merge_dt").agg(F.min("entry_dt").alias("month")).filter("dayofmonth(month) = 1")
    # at most one row per business date
    deliveries = least.groupBy("month").agg(F.sort_array(F.collect_list("merge_dt")).alias("replacing"))
    again = F.lead("merge_dt").over(Window.partitionBy("passport_num").orderBy("merge_dt"))
    again = F.when(F.col("passport_num").isNotNull(), again)
    entries = staged.withColumn("again", again).withColumn("month", F.trunc("entry_dt", "month").cast("date"))
    replaced = F.expr("get(filter(replacing, d -> d > merge_dt), 0)")
    return entries.join(F.broadcast(deliveries), "month", "left").select(
        "passport_num", "entry_dt", F.col("merge_dt").alias("from_dt"), F.least("again", replaced).alias("to_dt")
    )


def load_dimension_run(spark: SparkSession, root: str) -> DimensionRun | None:
    """A finished dimension run read back from its marks, which are written last, or None."""
    if not path_exists(spark, f"{root}/_marks/_SUCCESS"):
        return None
    before: dict[dt.date, dict[str, dt.datetime | None]] = {}
    for r in spark.read.schema(MARKS_SCHEMA).parquet(f"{root}/_marks").collect():
        before.setdefault(r["batch_dt"], {})[r["name"]] = r["mark"]
    return DimensionRun(spark, root, sorted(before), before)


def run_dimensions(spark: SparkSession, inputs: Inputs, root: str) -> DimensionRun:
    """Merge every batch date's staged rows into the dimensions and the blacklist."""
    root = root.rstrip("/")
    dates = sorted(r["batch_dt"] for r in usable_batch_dates(inputs).collect())
    run = DimensionRun(spark, root, dates, {d: {} for d in dates})
    if not dates:
        return run

    def source(spec: DimensionSpec) -> None:
        states = with_change_time(warehouse_rows(inputs.source(SOURCE_TABLE[spec.name]), spec)).filter("_c is not null")
        passed, before = _source_dates(states, dates, spec)
        for d in dates:
            run.marks_before[d][spec.name] = before[d]
        merged = _dated(states, _days(spark, dates, passed, "merge_dt"), dates)
        latest = F.row_number().over(Window.partitionBy(spec.key, "merge_dt").orderBy(F.desc("_c")))
        merged = merged.withColumn("_nth", latest).filter("_nth = 1")
        dimension_versions(merged, spec).write.parquet(f"{root}/{spec.name}")

    def delivered(rows: DataFrame, key: str) -> DataFrame:
        return rows.filter(F.col("batch_dt").isin(_feed_dates(rows, key))).withColumnRenamed("batch_dt", "merge_dt")

    def terminals() -> None:
        rows = delivered(scan_terminals_feed(inputs.terminal_feed), TERMINALS.key)
        stamped = rows.withColumn("create_dt", midnight("merge_dt")).withColumn("update_dt", F.lit(None).cast("timestamp_ntz"))
        dimension_versions(stamped, TERMINALS).write.parquet(f"{root}/{TERMINALS.name}")

    def blacklist() -> None:
        rows = delivered(scan_blacklist_feed(inputs.blacklist_feed), "passport_num")
        blacklist_versions(rows).write.parquet(f"{root}/blacklist")

    tables = {spec.name: lambda spec=spec: source(spec) for spec in SOURCE_DIMENSIONS}
    write_all({**tables, TERMINALS.name: terminals, "blacklist": blacklist})
    marks = [(d, name, mark) for d, by_name in run.marks_before.items() for name, mark in by_name.items()]
    spark.createDataFrame(marks, MARKS_SCHEMA).coalesce(1).write.parquet(f"{root}/_marks")
    return run
