"""Column expressions shared by the feed readers, merges and fraud rules.

Everything here returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; nothing runs Python per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A file name carries its business date as the first run of exactly eight
# digits, read as day, month, year.
BATCH_DATE_PATTERN = r"(?<![0-9])([0-9]{8})(?![0-9])"
BATCH_DATE_FORMAT = "ddMMyyyy"

# The only timestamp layout accepted for transaction times.
TRANS_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Open end of a history version, and the start used when nothing is known.
OPEN_END = dt.date(9999, 12, 31)

AMOUNT_TYPE = "decimal(18,2)"


def col_or_name(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def batch_date_from_name(name: Column | str) -> Column:
    """Business date written in a feed file name, or NULL when absent or invalid."""
    digits = F.regexp_extract(col_or_name(name), BATCH_DATE_PATTERN, 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), BATCH_DATE_FORMAT)


def feed_of_name(name: Column | str) -> Column:
    """Feed a file belongs to, from its extension and name; NULL for unknown files."""
    n = col_or_name(name)
    return (
        F.when(n.endswith(".xlsx") & n.contains("terminals"), F.lit("terminals"))
        .when(n.endswith(".xlsx") & n.contains("passport_blacklist"), F.lit("blacklist"))
        .when(n.endswith(".txt") & n.contains("transactions"), F.lit("transactions"))
    )


def empty_to_null(c: Column | str) -> Column:
    """An empty delivered string means no value; nothing else is changed."""
    return F.nullif(col_or_name(c), F.lit(""))


def is_blank(c: Column | str) -> Column:
    x = col_or_name(c)
    return x.isNull() | (F.trim(x) == F.lit(""))


def amount_text(c: Column | str) -> Column:
    """Decimal-comma text with every comma turned into a point."""
    return F.regexp_replace(col_or_name(c), ",", ".")


def parse_amount(c: Column | str) -> Column:
    """Amount as decimal(18,2); NULL when blank, unreadable or not exact in two decimals."""
    amount = amount_text(c).try_cast(AMOUNT_TYPE)
    return F.when(~is_blank(c) & (amount == amount_text(c).try_cast("decimal(38,18)")), amount)


def amount_is_bad(c: Column | str) -> Column:
    """True when a non-blank amount cannot be read exactly."""
    return ~is_blank(c) & parse_amount(c).isNull()


def parse_trans_date(c: Column | str) -> Column:
    """Zone-less timestamp in the form yyyy-MM-dd HH:mm:ss, else NULL."""
    x = col_or_name(c)
    return F.when(x.rlike(TRANS_DATE_PATTERN), x.try_cast("timestamp_ntz"))


def trans_date_is_bad(c: Column | str) -> Column:
    """True when a delivered, non-empty transaction time cannot be read."""
    x = col_or_name(c)
    return x.isNotNull() & (x != F.lit("")) & parse_trans_date(x).isNull()


def change_time(update_col: str = "update_dt", create_col: str = "create_dt") -> Column:
    """When a stored source state took effect."""
    return F.coalesce(F.col(update_col), F.col(create_col))


def wall_time(t: dt.datetime) -> Column:
    """A wall-clock moment as a zone-less literal; a plain datetime literal would follow the session's zone."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_start(c: Column | str) -> Column:
    """Start of the clock hour of a zone-less timestamp, whatever the session's zone."""
    x = col_or_name(c)
    zero = F.lit(0)
    return x - F.make_dt_interval(zero, zero, F.minute(x), F.date_part(F.lit("SECOND"), x))


def midnight(d: Column | str | dt.date) -> Column:
    """Start of a day as a zone-less timestamp, so comparisons stay wall-clock."""
    if isinstance(d, dt.date):
        return wall_time(dt.datetime(d.year, d.month, d.day))
    return col_or_name(d).cast("timestamp_ntz")


def any_differs(left: str, right: str, columns: Iterable[str]) -> Column:
    """True when any column differs between two aliases; NULL equals NULL."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def full_name(last: str = "last_name", first: str = "first_name", middle: str = "patronymic") -> Column:
    """Name parts joined by single spaces, NULL parts skipped, all NULL gives ''."""
    return F.concat_ws(" ", F.col(last), F.col(first), F.col(middle))


def wall_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 on the wall clock, independent of any zone.

    Used as a numeric ordering key so range frames can be stated in plain
    numbers; daylight-saving shifts of the session zone never enter.
    """
    t = col_or_name(ts)
    days = F.datediff(F.to_date(t), F.lit(dt.date(1970, 1, 1))).cast("long")
    secs = F.extract(F.lit("SECOND"), t)
    return (
        days * 86_400_000_000
        + F.hour(t).cast("long") * 3_600_000_000
        + F.minute(t).cast("long") * 60_000_000
        + (secs * 1_000_000).cast("long")
    )


def micros(delta: dt.timedelta) -> int:
    return int(delta.total_seconds() * 1_000_000)


def with_time_buckets(
    df: DataFrame,
    ts: str,
    width: dt.timedelta,
    before: dt.timedelta = dt.timedelta(0),
    after: dt.timedelta = dt.timedelta(0),
) -> DataFrame:
    """Split rows into time buckets, copying edge rows into the neighbouring bucket.

    Adds ``_t`` (wall-clock microseconds), ``_b`` (bucket number) and ``_home``
    (false for a copy). A row is copied into the next bucket when it lies
    within ``before`` of that bucket's start, and into the previous bucket when
    it lies within ``after`` of its own bucket's start. Any frame reaching at
    most ``before`` back and ``after`` ahead of a home row then lies wholly in
    its bucket, so a window partitioned by key and bucket gives exact results
    while one busy key is spread over many tasks.
    """
    w, bf, af = micros(width), micros(before), micros(after)
    if bf > w or af > w:
        raise ValueError("bucket width must be at least the look-back and look-ahead")
    t = wall_micros(ts)
    rows = df.withColumn("_t", t).withColumn("_b0", F.floor(F.col("_t") / F.lit(w)))
    off = F.col("_t") - F.col("_b0") * F.lit(w)
    targets = [F.struct(F.col("_b0").alias("_b"), F.lit(True).alias("_home"))]
    if bf > 0:
        targets.append(F.when(off >= F.lit(w - bf), F.struct((F.col("_b0") + 1).alias("_b"), F.lit(False).alias("_home"))))
    if af > 0:
        targets.append(F.when(off <= F.lit(af), F.struct((F.col("_b0") - 1).alias("_b"), F.lit(False).alias("_home"))))
    copies = F.filter(F.array(*targets), lambda x: x.isNotNull())
    return rows.select("*", F.inline(copies)).drop("_b0")
