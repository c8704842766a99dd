"""Sessions: runs of activity of a card or terminal, split by gaps longer than a limit.

A session may last arbitrarily long, so a window over a whole key would put a
busy key's history in one task. Instead rows are cut into time buckets per key
(with a ``gap`` halo from the previous bucket), where a row starts a session
when its predecessor is more than ``gap`` earlier. The start carried into a
bucket from earlier buckets comes from a small per-bucket table, and sessions
are then aggregated with a partial (map-side) ``groupBy``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import micros, with_time_buckets

DEFAULT_BUCKET = dt.timedelta(hours=2)


def with_session(rows: DataFrame, key: str, gap: dt.timedelta, bucket: dt.timedelta = DEFAULT_BUCKET) -> DataFrame:
    """Rows with a key and a time, plus ``_session`` (start of their session) and ``_t``, in microseconds.

    A gap of exactly ``gap`` continues a session.
    """
    base = rows.filter(F.col(key).isNotNull() & F.col("trans_date").isNotNull())
    split = with_time_buckets(base, "trans_date", max(bucket, gap), before=gap)
    order = Window.partitionBy(key, "_b").orderBy("_t")
    prev = F.lag("_t").over(order)
    starts = split.withColumn("_start", prev.isNull() | ((F.col("_t") - prev) > F.lit(micros(gap))))
    home = starts.filter("_home")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    home = home.withColumn("_local", F.max(F.when(F.col("_start"), F.col("_t"))).over(upto))
    # latest session start of every bucket, carried forward to later buckets of the key
    last = home.groupBy(key, "_b").agg(F.max(F.when(F.col("_start"), F.col("_t"))).alias("_last"))
    carry_w = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.withColumn("_carry", F.max("_last").over(carry_w)).select(key, "_b", "_carry")
    tagged = home.join(carried, [key, "_b"], "left")
    return tagged.withColumn("_session", F.coalesce(F.col("_local"), F.col("_carry"))).drop(
        "_b", "_home", "_start", "_local", "_carry"
    )


def card_sessions(
    rows: DataFrame,
    gap: dt.timedelta = dt.timedelta(minutes=30),
    bucket: dt.timedelta = DEFAULT_BUCKET,
) -> DataFrame:
    """Sessions of ``rows`` (``card_num, trans_date, oper_result, terminal_city, amt``) per card.

    Returns ``card_num, session_start, session_end, n_txn, n_reject, n_cities, amt_total``.
    """
    return with_session(rows, "card_num", gap, bucket).groupBy("card_num", "_session").agg(
        F.min("trans_date").alias("session_start"),
        F.max("trans_date").alias("session_end"),
        F.count(F.lit(1)).alias("n_txn"),
        F.count(F.when(F.col("oper_result") == "REJECT", 1)).alias("n_reject"),
        F.count_distinct("terminal_city").alias("n_cities"),
        F.sum("amt").alias("amt_total"),
    ).drop("_session")


def cards_ahead(rows: DataFrame, span: dt.timedelta, bucket: dt.timedelta = DEFAULT_BUCKET) -> DataFrame:
    """Distinct cards seen at a terminal in ``[t, t + span]``, for each moment ``t`` it was used.

    A use at ``e`` is seen from every ``t`` in ``[e - span, e]``. These stretches,
    cut so that those of one card don't overlap, open and close a running count,
    so the work grows with the number of uses, not with how many share a span.
    Returns ``terminal, _t, n_ahead``.
    """
    width, w = micros(max(bucket, span)), micros(span)
    uses = rows.select("terminal", "card_num", "trans_date").distinct()
    split = with_time_buckets(uses, "trans_date", max(bucket, span), before=span)
    prev = F.lag("_t").over(Window.partitionBy("terminal", "card_num", "_b").orderBy("_t"))
    seen = split.withColumn("_from", F.greatest(F.col("_t") - w, F.coalesce(prev + 1, F.col("_t") - w)))
    seen = seen.filter(F.col("_home") & F.col("card_num").isNotNull())
    # a stretch that begins in the previous bucket is counted in both
    begin = F.floor(F.col("_from") / width)
    parts = seen.select("terminal", "_from", "_t", F.explode(F.sequence(begin, F.col("_b"))).alias("_b"))
    opened = parts.select("terminal", "_b", F.greatest(F.col("_from"), F.col("_b") * width).alias("_at"), F.lit(1).alias("_n"))
    closed = parts.select("terminal", "_b", (F.col("_t") + 1).alias("_at"), F.lit(-1).alias("_n"))
    moments = split.filter("_home").select("terminal", "_b", F.col("_t").alias("_at"), F.lit(0).alias("_n"))
    steps = opened.unionByName(closed).unionByName(moments).groupBy("terminal", "_b", "_at").agg(
        F.sum("_n").alias("_n"), F.max(F.col("_n") == 0).alias("_used")
    )
    upto = Window.partitionBy("terminal", "_b").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = steps.withColumn("n_ahead", F.sum("_n").over(upto))
    return counted.filter("_used").select("terminal", F.col("_at").alias("_t"), "n_ahead")


def terminal_sessions(
    rows: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=10), bucket: dt.timedelta = DEFAULT_BUCKET
) -> DataFrame:
    """Bursts of a terminal's activity and how many cards it saw within ``gap``, a sign of skimming.

    Returns ``terminal, session_start, session_end, n_txn, n_reject, n_cards, peak_cards``.
    """
    tagged = with_session(rows, "terminal", gap, bucket)
    used = rows.filter(F.col("terminal").isNotNull() & F.col("trans_date").isNotNull())
    tagged = tagged.join(cards_ahead(used, gap, bucket), ["terminal", "_t"])
    return tagged.groupBy("terminal", "_session").agg(
        F.min("trans_date").alias("session_start"),
        F.max("trans_date").alias("session_end"),
        F.count(F.lit(1)).alias("n_txn"),
        F.count(F.when(F.col("oper_result") == "REJECT", 1)).alias("n_reject"),
        F.count_distinct("card_num").alias("n_cards"),
        F.max("n_ahead").alias("peak_cards"),
    ).drop("_session")
