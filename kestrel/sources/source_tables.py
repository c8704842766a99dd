"""Operational source tables captured over time, and what a nightly load sees.

Each source row is one stored state of a business row; a key repeats each
time it was updated. A state counts from ``c = coalesce(update_dt, create_dt)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import change_time, midnight, wall_time
from kestrel.schemas import DimensionSpec


def warehouse_rows(source: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Source rows under warehouse column names, exact duplicates counted once."""
    renamed = source.withColumnsRenamed(spec.source_renames) if spec.source_renames else source
    return renamed.select(*spec.columns).distinct()


def with_change_time(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_c", change_time())


def _change_time_is(test: Callable[[Column], Column]) -> Column:
    """``test`` of the change time, on the stored columns alone so that the scan can skip what fails it."""
    update, create = F.col("update_dt"), F.col("create_dt")
    return test(update) | (update.isNull() & test(create))


def source_snapshot(
    source: DataFrame, spec: DimensionSpec, batch_dt: dt.date, after: dt.datetime | None = None
) -> DataFrame:
    """Content of the source as seen at the end of ``batch_dt``.

    Per key, the visible states with the greatest change time before the next
    midnight. Two different rows sharing that time are both returned: that is
    a duplicate key and fails a batch. With ``after``, only keys that changed
    since then are returned; older states are left out before any shuffle.
    """
    seen = _change_time_is(lambda c: c < midnight(batch_dt + dt.timedelta(days=1)))
    if after is not None:
        seen = seen & _change_time_is(lambda c: c > wall_time(after))
    rows = with_change_time(warehouse_rows(source.filter(seen), spec))
    latest = F.max("_c").over(Window.partitionBy(spec.key))
    return rows.withColumn("_latest", latest).filter(F.col("_c") == F.col("_latest")).drop("_latest", "_c")


def incremental_extract(
    source: DataFrame, spec: DimensionSpec, batch_dt: dt.date, mark: dt.datetime | None
) -> DataFrame:
    """Snapshot rows changed strictly after the high-water mark ``mark``."""
    return source_snapshot(source, spec, batch_dt, after=mark)


def never_extracted_rows(sources: dict[str, DataFrame], specs: dict[str, DimensionSpec]) -> DataFrame:
    """Distinct source rows with both audit stamps NULL: ``(source, key_value)``."""
    parts = []
    for name, df in sources.items():
        spec = specs[name]
        rows = warehouse_rows(df, spec).filter(F.col("create_dt").isNull() & F.col("update_dt").isNull())
        parts.append(rows.select(F.lit(name).alias("source"), F.col(spec.key).alias("key_value")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_only_changes(sources: dict[str, DataFrame], specs: dict[str, DimensionSpec]) -> DataFrame:
    """Source updates whose tracked columns equal the previous state of the key.

    ``(source, key_value, prev_change, change)``; the merges must ignore these.
    """
    parts = []
    for name, df in sources.items():
        spec = specs[name]
        rows = with_change_time(warehouse_rows(df, spec)).filter(F.col("_c").isNotNull())
        w = Window.partitionBy(spec.key).orderBy("_c")
        tracked = F.struct(*[F.col(c) for c in spec.tracked])
        rows = rows.select(
            F.col(spec.key).alias("key_value"),
            F.col("_c").alias("change"),
            tracked.alias("_t"),
            F.lag(tracked).over(w).alias("_prev_t"),
            F.lag("_c").over(w).alias("prev_change"),
        )
        same = F.col("prev_change").isNotNull() & F.col("_t").eqNullSafe(F.col("_prev_t"))
        parts.append(
            rows.filter(same).select(
                F.lit(name).alias("source"), "key_value", "prev_change", "change"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
