"""References of staged rows to dimension keys, judged for all business dates at once.

A key never leaves a dimension, so it is known from one date on, and a source row is
the latest of its key from one date until its next change. Comparing these spans
replaces looking up every reference again on every date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import wall_time
from kestrel.schemas import DimensionSpec
from kestrel.sources.source_tables import with_change_time

# The day from which keys are known that were stored before.
STORED_BEFORE = "0001-01-01"


def states_after(source: DataFrame, spec: DimensionSpec, mark: dt.datetime | None) -> DataFrame:
    """Source states that changed after ``mark``, under warehouse names and with their change time ``_c``."""
    rows = with_change_time(source.withColumnsRenamed(spec.source_renames or {}))
    return rows.filter(F.col("_c").isNotNull() if mark is None else F.col("_c") > wall_time(mark))


def known_from(states: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """``_ref, known_dt``: the day from which each key is stored or staged."""
    days = states.select(F.col(key).alias("_ref"), F.to_date("_c").alias("known_dt")).unionByName(
        stored.select(F.col(key).alias("_ref"), F.lit(STORED_BEFORE).cast("date").alias("known_dt"))
    )
    return days.filter("_ref is not null").groupBy("_ref").agg(F.min("known_dt").alias("known_dt"))


def dates_with_unknown(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """``batch_dt`` of rows whose non-NULL reference isn't known on that date."""
    refs = rows.select("batch_dt", F.col(column).alias("_ref")).filter("_ref is not null").distinct()
    return refs.join(known, "_ref", "left").filter("known_dt is null or known_dt > batch_dt").select("batch_dt")


def latest_change(states: DataFrame, dates: DataFrame) -> DataFrame:
    """``batch_dt, c``: the last change of a source up to the end of each date that has one."""
    days = states.groupBy(F.to_date("_c").alias("_day")).agg(F.max("_c").alias("c"))
    # one row per business date, a size bounded by the calendar
    return days.join(F.broadcast(dates), F.col("_day") <= F.col("batch_dt")).groupBy("batch_dt").agg(F.max("c").alias("c"))


def latest_unknown(states: DataFrame, key: str, column: str, known: DataFrame, dates: DataFrame) -> DataFrame:
    """``batch_dt, c``: the last change among rows in force on a date whose reference is unknown on it.

    Several rows of a key with one change time are all in force.
    """
    # dealt by key alone, so that rows move once for both the grouping and the window
    at = states.select(key, column, "_c").repartition(key).groupBy(key, "_c").agg(F.collect_set(column).alias("_refs"))
    at = at.withColumn("_next", F.lead("_c").over(Window.partitionBy(key).orderBy("_c")))
    refs = at.select("_c", F.to_date("_next").alias("_until"), F.explode("_refs").alias("_ref")).join(known, "_ref", "left")
    day = F.col("batch_dt")
    unknown = (
        (F.to_date("_c") <= day)
        & (F.col("_until").isNull() | (F.col("_until") > day))
        & (F.col("known_dt").isNull() | (F.col("known_dt") > day))
    )
    refs = refs.filter(F.col("known_dt").isNull() | (F.col("known_dt") > F.to_date("_c")))
    return refs.join(F.broadcast(dates), unknown).groupBy("batch_dt").agg(F.max("_c").alias("c"))
