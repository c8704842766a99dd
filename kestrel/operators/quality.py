"""Feed and source quality reports: what arrived, what repeats, what is late."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import batch_date_from_name, change_time
from kestrel.schemas import FACT_VALUE_COLUMNS, DimensionSpec
from kestrel.sources.source_tables import warehouse_rows

FEEDS = ("transactions", "terminals", "blacklist")


def feed_arrival_summary(files_rows: DataFrame) -> DataFrame:
    """Files and rows per batch date and feed, with zeros for missing feeds.

    ``files_rows`` holds one row per delivered feed row: ``feed, file_name, batch_dt``.
    """
    dated = files_rows.filter(F.col("batch_dt").isNotNull())
    counts = dated.groupBy("batch_dt", "feed").agg(
        F.count_distinct("file_name").alias("n_files"), F.count(F.lit(1)).alias("n_rows")
    )
    feeds = F.array(*[F.lit(f) for f in FEEDS])
    grid = dated.select("batch_dt").distinct().select("batch_dt", F.explode(feeds).alias("feed"))
    return grid.join(counts, ["batch_dt", "feed"], "left").select(
        "batch_dt",
        "feed",
        F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )


def feed_profile(rows: DataFrame, feed: str) -> DataFrame:
    """Profile each column of each delivered file, to notice a changed or broken feed.

    Returns ``feed, file_name, batch_dt, column_name, n_rows, n_empty, n_distinct,
    n_new``. Values of only spaces are empty. A value is new if no file of an
    earlier date holds it in that column; files without a date neither have new
    values nor make others old. Rows are reduced to distinct values first.
    """
    texts = [F.col(c).cast("string").alias(c) for c in rows.columns if c != "file_name"]
    columns = [c for c in rows.columns if c != "file_name"]
    cells = rows.select("file_name", *texts).unpivot("file_name", columns, "column_name", "value")
    value = F.when(F.trim("value") != "", F.col("value")).alias("value")
    values = cells.groupBy("file_name", "column_name", value).agg(F.count(F.lit(1)).alias("n"))
    values = values.withColumn("batch_dt", batch_date_from_name("file_name"))
    # one row per file that holds the value
    first = F.min("batch_dt").over(Window.partitionBy("column_name", "value"))
    return (
        values.withColumn("_new", F.col("value").isNotNull() & (first == F.col("batch_dt")))
        .groupBy("file_name", "batch_dt", "column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("n_empty"),
            F.count("value").alias("n_distinct"),
            F.count_if("_new").alias("_n_new"),
        )
        .select(
            F.lit(feed).alias("feed"), "file_name", "batch_dt", "column_name", "n_rows", "n_empty", "n_distinct",
            F.when(F.col("batch_dt").isNotNull(), F.col("_n_new")).alias("n_new"),
        )
    )


def duplicate_transactions(scanned: DataFrame) -> DataFrame:
    """Ids delivered more than once, identical re-sends told from conflicting ones."""
    version = F.struct(*[F.col(c) for c in FACT_VALUE_COLUMNS])
    first = F.min_by("file_name", F.struct(F.col("batch_dt").isNull(), F.col("batch_dt"), F.col("file_name")))
    out = scanned.groupBy("trans_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("file_name").alias("n_files"),
        F.count_distinct(F.to_json(version)).alias("n_versions"),
        first.alias("first_file"),
    )
    out = out.filter(F.col("n_rows") > 1)
    kind = F.when(F.col("n_versions") == 1, F.lit("identical")).otherwise(F.lit("conflicting"))
    return out.select("trans_id", "n_rows", "n_files", "n_versions", kind.alias("kind"), "first_file")


def late_arrivals(scanned: DataFrame) -> DataFrame:
    rows = scanned.filter(F.col("is_valid")).withColumn(
        "delay_days", F.datediff(F.col("batch_dt"), F.to_date("trans_date")).cast("int")
    )
    return (
        rows.filter(F.col("delay_days") > 0)
        .groupBy("batch_dt", "delay_days")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("amt").alias("amt_total"))
    )


def terminal_changes(terminal_rows: DataFrame, tracked: tuple[str, ...]) -> DataFrame:
    """Changes of tracked terminal columns between consecutive files holding the terminal.

    A file that holds a terminal twice with different values is ignored for it.
    """
    dated = terminal_rows.filter(F.col("batch_dt").isNotNull())
    values = F.struct(*[F.col(c) for c in tracked])
    per_file = dated.groupBy("terminal_id", "batch_dt").agg(
        F.count_distinct(F.to_json(values)).alias("_nv"), F.first(values).alias("_v")
    )
    per_file = per_file.filter(F.col("_nv") == 1)
    w = Window.partitionBy("terminal_id").orderBy("batch_dt")
    with_prev = per_file.withColumn("_p", F.lag("_v").over(w)).filter(F.col("_p").isNotNull())
    changes = F.array(
        *[
            F.when(
                ~F.col(f"_v.{c}").eqNullSafe(F.col(f"_p.{c}")),
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"_p.{c}").alias("old_value"),
                    F.col(f"_v.{c}").alias("new_value"),
                ),
            )
            for c in tracked
        ]
    )
    return with_prev.select(
        "terminal_id", "batch_dt", F.inline(F.filter(changes, lambda x: x.isNotNull()))
    )


def primary_key_violations_by_date(
    source: DataFrame, spec: DimensionSpec, dates: DataFrame
) -> DataFrame:
    """Keys repeated in a source snapshot, for every batch date at once.

    A state of a key with change time ``c`` is the visible one for dates from
    ``c``'s day until the day before the key's next change. Repeated states
    (two different rows sharing ``c``) are expanded over those days and met
    with the batch dates by an equi-join, so no date loop is needed.
    Returns ``batch_dt, key_value, n_rows``.
    """
    rows = warehouse_rows(source, spec).withColumn("_c", change_time()).filter(F.col("_c").isNotNull())
    per_time = rows.groupBy(spec.key, "_c").agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.partitionBy(spec.key).orderBy("_c")
    per_time = per_time.withColumn("_next", F.lead("_c").over(w))
    dups = per_time.filter(F.col("n_rows") > 1)
    bounds = dates.agg(F.min("batch_dt").alias("lo"), F.max("batch_dt").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    first = F.greatest(F.to_date("_c"), lo)
    last = F.least(F.coalesce(F.date_sub(F.to_date("_next"), 1), hi), hi)
    days = F.when(first <= last, F.sequence(first, last))
    spread = dups.select(F.col(spec.key).alias("key_value"), "n_rows", F.explode(days).alias("batch_dt"))
    return spread.join(dates, "batch_dt", "left_semi").select("batch_dt", "key_value", "n_rows")


def shared_passports(clients: DataFrame) -> DataFrame:
    rows = clients.filter(F.col("passport_num").isNotNull())
    return (
        rows.groupBy("passport_num")
        .agg(F.count(F.lit(1)).alias("n_clients"), F.array_sort(F.collect_list("client_id")).alias("client_ids"))
        .filter(F.col("n_clients") >= 2)
    )


def versions_in_force(history: DataFrame, key: str, start_from_create: bool = True) -> DataFrame:
    """History versions with their first day in force, ``valid_from``.

    A version starts the day after the previous version of its key ended; a
    key's first version starts on its ``create_dt`` day (no lower bound if NULL).
    """
    w = Window.partitionBy(key).orderBy("effective_to")
    prev_end = F.lag("effective_to").over(w)
    first_start = F.to_date("create_dt") if start_from_create else F.lit(None).cast("date")
    return history.withColumn("valid_from", F.coalesce(F.date_add(prev_end, 1), first_start)).withColumn(
        "_first", prev_end.isNull()
    )


def as_of(history: DataFrame, key: str, when: dt.date) -> DataFrame:
    """Versions in force on ``when``: from ``valid_from`` to ``effective_to`` inclusive."""
    v = versions_in_force(history, key)
    d = F.lit(when)
    started = F.col("valid_from").isNull() & F.col("_first") | (F.col("valid_from") <= d)
    return v.filter(started & (F.col("effective_to") >= d)).drop("valid_from", "_first")
