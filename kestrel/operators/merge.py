"""Dimension merges: current state (SCD1) and full version history (SCD2).

Both are one ``full_outer`` join of the target with the staged rows on the
business key, so each batch shuffles the dimension once per table. The
change test is null-safe: NULL equals NULL and differs from any value, and
text compares exactly (case and trailing blanks count).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import OPEN_END, any_differs, midnight
from kestrel.schemas import DimensionSpec


def prepare_staged(staged: DataFrame, spec: DimensionSpec, batch_dt: dt.date) -> DataFrame:
    """Staged rows with a non-NULL key, carrying the stamps the dimension keeps."""
    rows = staged.filter(F.col(spec.key).isNotNull())
    if spec.batch_stamps:
        rows = rows.withColumn("create_dt", midnight(batch_dt)).withColumn(
            "update_dt", F.lit(None).cast("timestamp_ntz")
        )
    return rows.select(*spec.columns)


def scd1_merge(current: DataFrame, staged: DataFrame, spec: DimensionSpec, batch_dt: dt.date) -> DataFrame:
    """Upsert staged rows into the current-state table.

    New key: inserted with its own stamps. Changed tracked value: overwritten,
    ``update_dt`` set to the batch date's midnight, ``create_dt`` kept.
    Unchanged or absent keys: untouched. ``staged`` must hold one row per key.
    """
    s = prepare_staged(staged, spec, batch_dt).alias("s")
    t = current.select(*spec.columns).alias("t")
    k = spec.key
    joined = t.join(s, F.col(f"t.{k}") == F.col(f"s.{k}"), "full_outer")
    is_new = F.col(f"t.{k}").isNull()
    changed = F.col(f"s.{k}").isNotNull() & F.col(f"t.{k}").isNotNull() & any_differs("t", "s", spec.tracked)
    take_staged = is_new | changed
    cols = [F.coalesce(F.col(f"t.{k}"), F.col(f"s.{k}")).alias(k)]
    cols += [F.when(take_staged, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in spec.tracked]
    cols.append(F.when(is_new, F.col("s.create_dt")).otherwise(F.col("t.create_dt")).alias("create_dt"))
    cols.append(
        F.when(is_new, F.col("s.update_dt"))
        .when(changed, midnight(batch_dt))
        .otherwise(F.col("t.update_dt"))
        .alias("update_dt")
    )
    return joined.select(*cols)


def scd2_merge(history: DataFrame, staged: DataFrame, spec: DimensionSpec, batch_dt: dt.date) -> DataFrame:
    """Add versions for new or changed keys and close the replaced ones.

    A changed key's current version ends on the day before the batch and a new
    current version opens with the staged values and stamps, even when every
    tracked value is NULL. Closed versions pass through untouched, so only the
    current versions are joined.
    """
    hist_cols = spec.history_columns
    value_cols = [c for c in hist_cols if c not in ("effective_to", "is_current")]
    s = prepare_staged(staged, spec, batch_dt).alias("s")
    closed = history.filter(~F.col("is_current")).select(*hist_cols)
    h = history.filter(F.col("is_current")).select(*hist_cols).alias("h")
    k = spec.key
    joined = h.join(s, F.col(f"h.{k}") == F.col(f"s.{k}"), "full_outer")
    has_old = F.col(f"h.{k}").isNotNull()
    has_new = F.col(f"s.{k}").isNotNull()
    changed = has_old & has_new & any_differs("h", "s", spec.tracked)
    close_dt = F.lit(batch_dt - dt.timedelta(days=1))
    old_version = F.when(
        has_old,
        F.struct(
            *[F.col(f"h.{c}").alias(c) for c in value_cols],
            F.when(changed, close_dt).otherwise(F.col("h.effective_to")).alias("effective_to"),
            (~changed).alias("is_current"),
        ),
    )
    new_version = F.when(
        has_new & (~has_old | changed),
        F.struct(
            *[F.col(f"s.{c}").alias(c) for c in value_cols],
            F.lit(OPEN_END).alias("effective_to"),
            F.lit(True).alias("is_current"),
        ),
    )
    versions = F.filter(F.array(old_version, new_version), lambda v: v.isNotNull())
    opened = joined.select(F.inline(versions))
    return closed.unionByName(opened)
