"""Blacklist refresh and fact append, the two non-dimension loads of a batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.schemas import BLACKLIST_COLUMNS, FACT_COLUMNS


def blacklist_refresh(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Replace a month of the blacklist, then upsert the staged passports.

    With ``m`` the least staged ``entry_dt``: when ``m`` is the first day of a
    month, every stored entry of that month is removed first. Each staged
    passport then replaces a stored row with the same number. ``staged`` must
    hold one row per passport; with no staged rows nothing changes. ``m`` is a
    scalar subquery, so the whole refresh stays one lazy plan.
    """
    least = staged.agg(F.min("entry_dt")).scalar()
    in_month = (F.dayofmonth(least) == 1) & (F.trunc(F.col("entry_dt"), "month") == least)
    kept = stored.select(*BLACKLIST_COLUMNS).filter(~F.coalesce(in_month, F.lit(False)))
    new = staged.select(*BLACKLIST_COLUMNS)
    return kept.join(new.select("passport_num"), "passport_num", "left_anti").unionByName(new)


def stored_again(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Stored facts whose ``trans_id`` is among the staged transactions."""
    ids = staged.select("trans_id").distinct()
    return stored.select(*FACT_COLUMNS).join(ids, "trans_id", "left_semi")


def append_facts(stored: DataFrame, staged: DataFrame, batch_dt: dt.date) -> DataFrame:
    """Staged transactions to store for ``batch_dt``, reloads of stored ids skipped.

    The batch has already been validated: its ids are unique and any id that
    is stored carries identical values, so an anti join on ``trans_id`` alone
    is exact and reads one column of the stored facts.
    """
    return (
        staged.select(*FACT_COLUMNS)
        .join(stored.select("trans_id"), "trans_id", "left_anti")
        .withColumn("batch_dt", F.lit(batch_dt))
    )


def conflicting_facts(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Staged rows whose id is stored with a different value in some column."""
    s = staged.select(*FACT_COLUMNS).alias("s")
    t = stored.select(*FACT_COLUMNS).alias("t")
    differs = F.lit(False)
    for c in FACT_COLUMNS[1:]:
        differs = differs | ~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
    return s.join(t, F.col("s.trans_id") == F.col("t.trans_id"), "inner").filter(differs).select("s.*")
