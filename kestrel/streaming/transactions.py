"""Structured Streaming jobs over transaction files arriving in an inbox.

Each arriving file holds raw transaction-feed rows (``txn_feed`` columns). A
stream reads the inbox one file per micro-batch, in arrival order, types the
rows with the batch reader and keeps the valid ones. Every job runs with a
checkpoint, so stopping and restarting it continues where it left off; sinks
are append-only folders.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import hour_start, micros, wall_micros
from kestrel.operators import fraud
from kestrel.schemas import FACT_COLUMNS, FACT_SCHEMA
from kestrel.sources.feeds import scan_transactions_feed

TXN_FEED_SCHEMA = T.StructType(
    [
        T.StructField(c, T.StringType())
        for c in [
            "file_name",
            "transaction_id",
            "transaction_date",
            "amount",
            "card_num",
            "oper_type",
            "oper_result",
            "terminal",
        ]
    ]
)


def inbox_stream(spark: SparkSession, inbox: str) -> DataFrame:
    """Delivered transaction rows as a stream, one file per micro-batch."""
    reader = spark.readStream.schema(TXN_FEED_SCHEMA).option("maxFilesPerTrigger", 1)
    return reader.parquet(f"{inbox.rstrip('/')}/*")


def read_inbox(spark: SparkSession, inbox: str) -> DataFrame:
    """Valid typed transactions from the inbox as a stream."""
    return scan_transactions_feed(inbox_stream(spark, inbox)).filter(F.col("is_valid")).drop("is_valid")


def with_event_time(rows: DataFrame) -> DataFrame:
    """Add ``_event``, the wall-clock time as an instant read in UTC.

    Watermarks need an instant-typed column; reading the zone-less wall clock
    as UTC keeps every duration and hour boundary wall-clock exact whatever
    the session time zone.
    """
    return rows.withColumn("_event", F.timestamp_micros(wall_micros("trans_date")))


def run_to_end(query) -> None:
    """Block until an available-now query has drained its input, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
PARTITIONS = "spark.sql.shuffle.partitions"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def settings(spark: SparkSession, **values: str) -> Iterator[None]:
    """Streams started in this block run with these settings; others keep the session's."""
    before = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def state_on_disk(spark: SparkSession):
    """Streams started in this block keep their state in RocksDB instead of the executors' heap.

    For state that is never dropped, such as every id seen so far. A stream that
    goes on from a checkpoint keeps the store it began with.
    """
    return settings(spark, **{STATE_STORE: ROCKSDB})


def one_state_per_core(spark: SparkSession):
    """Streams started in this block split their state into at most one part per core.

    Every micro-batch commits every part as files of its own, however few rows it
    got, so more parts than cores only add commits. A stream that goes on from a
    checkpoint keeps its number of parts.
    """
    parts = min(int(spark.conf.get(PARTITIONS)), max(spark.sparkContext.defaultParallelism, 1))
    return settings(spark, **{PARTITIONS: str(parts)})


# ---- sinks written once per epoch ----------------------------------------------------


def write_epoch(rows: DataFrame, sink: str, epoch: int) -> None:
    """Write a micro-batch under ``sink`` so that a repeated attempt adds nothing.

    Every attempt has a folder of its own, so what a crash left half-written is
    never in the way; ``read_sink`` takes one finished attempt per epoch.
    """
    rows.write.parquet(f"{sink}/epoch={epoch}/attempt={uuid.uuid4().hex}")


def read_sink(spark: SparkSession, sink: str, schema: T.StructType | str = FACT_SCHEMA) -> DataFrame:
    """All rows of a sink of ``write_epoch``."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{sink}/epoch=*/attempt=*/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    finished = {}
    for status in fs.globStatus(marker) or []:
        attempt = status.getPath().getParent()
        finished[attempt.getParent().getName()] = attempt.toString()
    if not finished:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*finished.values())


# ---- exactly-once fact sink with a conflicts side output ----------------------------


def dedup_to_sink(spark: SparkSession, inbox: str, sink: str, conflicts: str, checkpoint: str) -> None:
    """Write each transaction id's first arrival to ``sink`` exactly once.

    The first arrival of every id is a running minimum in checkpointed state:
    by the file's arrival, then by values where a file repeats an id. Later
    rows with other values go to ``conflicts``.
    """
    arrival = [F.col("_metadata.file_modification_time").alias("at"), F.col("_metadata.file_path").alias("file")]
    raw = inbox_stream(spark, inbox).select("*", F.struct(*arrival).alias("_arrival"))
    rows = scan_transactions_feed(raw, "_arrival").filter("is_valid")
    firsts = rows.groupBy("trans_id").agg(
        F.min(F.struct("_arrival", *FACT_COLUMNS[1:])).alias("first"), F.max("_arrival").alias("last")
    )

    def write(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        new = batch.filter(F.col("first._arrival") == F.col("last"))
        write_epoch(new.select("trans_id", *[f"first.{c}" for c in FACT_COLUMNS[1:]]), sink, epoch)
        files = [unquote(r["file"]) for r in batch.select("last.file").distinct().collect()]
        if files:
            again = batch.sparkSession.read.schema(TXN_FEED_SCHEMA).parquet(*files)
            again = scan_transactions_feed(again).filter("is_valid").select(*FACT_COLUMNS).distinct()
            values = F.struct(*FACT_COLUMNS[1:])
            first = batch.select("trans_id", F.struct(*[f"first.{c}" for c in FACT_COLUMNS[1:]]).alias("_first"))
            write_epoch(again.join(first, "trans_id").filter(values != F.col("_first")).drop("_first"), conflicts, epoch)
        batch.unpersist()

    with state_on_disk(spark):
        q = (
            firsts.writeStream.outputMode("update")
            .foreachBatch(write)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(q)


# ---- tumbling hourly counts --------------------------------------------------------

HOURLY_SCHEMA = "terminal string, window_start timestamp_ntz, n_txn bigint, n_reject bigint, amt_total decimal(28,2)"


def terminal_hourly_counts(spark: SparkSession, inbox: str, sink: str, checkpoint: str, delay: str = "3 days") -> None:
    """One-hour tumbling counts per terminal, emitted once each window is final."""
    rows = read_inbox(spark, inbox).filter(F.col("terminal").isNotNull() & F.col("trans_date").isNotNull())
    counts = (
        with_event_time(rows)
        .withWatermark("_event", delay)
        .groupBy("terminal", F.window("_event", "1 hour"))
        .agg(
            F.min(hour_start("trans_date")).alias("window_start"),
            F.count(F.lit(1)).alias("n_txn"),
            F.count(F.when(F.col("oper_result") == "REJECT", 1)).alias("n_reject"),
            F.sum("amt").alias("amt_total"),
        )
        .select("terminal", "window_start", "n_txn", "n_reject", "amt_total")
    )
    with one_state_per_core(spark):
        q = (
            counts.writeStream.outputMode("append")
            .format("parquet")
            .option("path", sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(q)


# ---- card sessions -----------------------------------------------------------------

SESSION_SCHEMA = (
    "card_num string, session_start timestamp_ntz, session_end timestamp_ntz, n_txn bigint, "
    "n_reject bigint, n_cities bigint, amt_total decimal(28,2)"
)
# a gap of exactly thirty minutes continues a session, so the window gap is a hair longer
SESSION_GAP = "30 minutes 1 microsecond"


def card_sessions_stream(
    spark: SparkSession, inbox: str, terminals: DataFrame, sink: str, checkpoint: str, delay: str = "2 days"
) -> None:
    """Session windows per card with a thirty-minute inactivity gap.

    Rows are de-duplicated by id in checkpointed state, enriched with the
    terminal city by a stream-static join, and each session is emitted once
    the watermark passes its end.
    """
    cities = terminals.select(F.col("terminal_id").alias("terminal"), "terminal_city")
    rows = (
        with_event_time(read_inbox(spark, inbox).filter(F.col("card_num").isNotNull() & F.col("trans_date").isNotNull()))
        .withWatermark("_event", delay)
        .dropDuplicatesWithinWatermark(["trans_id"])
        .join(cities, "terminal", "left")
    )
    sessions = (
        rows.groupBy("card_num", F.session_window("_event", SESSION_GAP))
        .agg(
            F.min("trans_date").alias("session_start"),
            F.max("trans_date").alias("session_end"),
            F.count(F.lit(1)).alias("n_txn"),
            F.count(F.when(F.col("oper_result") == "REJECT", 1)).alias("n_reject"),
            F.collect_set("terminal_city").alias("_cities"),
            F.sum("amt").alias("amt_total"),
        )
        .select(
            "card_num",
            "session_start",
            "session_end",
            "n_txn",
            "n_reject",
            F.size("_cities").cast("long").alias("n_cities"),
            "amt_total",
        )
    )
    with one_state_per_core(spark):
        q = (
            sessions.writeStream.outputMode("append")
            .format("parquet")
            .option("path", sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(q)


# ---- stream-static blacklist lookup -----------------------------------------------


def blacklist_hits_stream(
    spark: SparkSession, inbox: str, enrichment: DataFrame, blacklist: DataFrame, sink: str, checkpoint: str
) -> None:
    """Each arriving transaction looked up against static card profiles and the blacklist."""
    rows = read_inbox(spark, inbox).dropDuplicates(["trans_id"])
    prof = enrichment.select("card_num", "passport_num")
    hits = fraud.blacklisted_passport(rows.join(prof, "card_num", "left"), blacklist).select(
        "trans_id", "trans_date", "passport_num", "entry_dt"
    )
    with state_on_disk(spark):
        q = (
            hits.writeStream.outputMode("append")
            .format("parquet")
            .option("path", sink)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(q)


# ---- rule alerts --------------------------------------------------------------------

# With one stateful operator, a micro-batch's late rows are judged by all micro-batches before it;
# a chain of such operators judges them by all but the last.
CHAINS = "spark.sql.streaming.statefulOperator.allowMultiple"

# Accepted rows that one micro-batch of a rule reads, in bytes on disk.
STAGE_BYTES = 256 * 1024 * 1024


ACCEPTED_SCHEMA = T.StructType([FACT_SCHEMA[c] for c in FACT_COLUMNS] + [T.StructField("_event", T.TimestampType())])


def accept_rows(spark: SparkSession, inbox: str, lateness: dt.timedelta, checkpoint: str) -> str:
    """Drain the inbox and return the folder of all rows accepted so far, which have ``ACCEPTED_SCHEMA``.

    Rows more than ``lateness`` behind the newest of earlier files are dropped,
    repeated ids too. The others are kept under ``checkpoint``, so whatever reads
    them needn't go file by file.
    """
    # Spark drops rows at the watermark itself; a row exactly at the limit is still accepted
    delay = f"{int(lateness.total_seconds() * 1000) + 1} milliseconds"
    rows = read_inbox(spark, inbox).select(*FACT_COLUMNS).filter(F.col("trans_date").isNotNull())
    accepted = with_event_time(rows).withWatermark("_event", delay).dropDuplicatesWithinWatermark(["trans_id"])
    with one_state_per_core(spark), settings(spark, **{CHAINS: "false"}):
        q = (
            accepted.writeStream.outputMode("append")
            .format("parquet")
            .option("path", f"{checkpoint}/accepted")
            .option("checkpointLocation", f"{checkpoint}/arrivals")
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(q)
    return f"{checkpoint}/accepted"


def alerts_to_sink(
    rows: DataFrame,
    key: str,
    rule: Callable[[DataFrame], DataFrame],
    lateness: dt.timedelta,
    before: dt.timedelta,
    after: dt.timedelta,
    sink: str,
    checkpoint: str,
    width: dt.timedelta = dt.timedelta(hours=2),
) -> None:
    """Apply a fraud rule to a stream of accepted rows and write each alert once, when it is final.

    Rows gather per ``key`` in windows that overlap by what the rule sees
    ``before`` and ``after`` a row. Once no row at most ``lateness`` behind the newest
    can still reach a window, the rule judges it and its state expires; so no later
    row disproves an alert.
    Rows without a key are judged together.
    """
    delay = f"{int(lateness.total_seconds() * 1000) + 1} milliseconds"
    columns = rows.columns

    def interval(span: dt.timedelta) -> str:
        return f"{int(span.total_seconds())} seconds"

    start = interval((width - before) % width)
    span = F.window("_event", interval(before + width + after), interval(width), start)
    windows = (
        with_event_time(rows)
        .withWatermark("_event", delay)
        .groupBy(F.col(key).alias("_key"), span)
        .agg(F.collect_list(F.struct(*columns)).alias("_rows"))
    )

    def write(batch: DataFrame, epoch: int) -> None:
        first = F.unix_micros("window.start") + micros(before)
        rows = batch.select("_key", first.alias("_first"), F.inline("_rows"))
        # windows share rows, so the rule must see each as a key of its own
        own = F.concat_ws("/", F.col("_first"), F.col("_key"))
        hits = rule(rows.withColumn(key, own)).withColumn(key, F.col("_key"))
        home = wall_micros("trans_date") - F.col("_first")
        write_epoch(hits.filter((home >= 0) & (home < micros(width))).select(*columns), sink, epoch)

    with one_state_per_core(rows.sparkSession):
        q = (
            windows.writeStream.outputMode("append")
            .foreachBatch(write)
            .option("checkpointLocation", f"{checkpoint}/windows")
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(q)


def amount_guessing_alerts(spark: SparkSession, inbox: str, sink: str, checkpoint: str) -> None:
    """Amount-guessing chains among card operations at most an hour late."""
    limit, hour = dt.timedelta(minutes=20), dt.timedelta(hours=1)
    accepted = accept_rows(spark, inbox, hour, checkpoint)
    rows = spark.readStream.schema(ACCEPTED_SCHEMA).option("maxBytesPerTrigger", STAGE_BYTES).parquet(accepted)
    alerts_to_sink(rows.drop("_event"), "card_num", fraud.amount_guessing, hour, limit, dt.timedelta(0), sink, checkpoint)


def multi_city_alerts(
    spark: SparkSession, inbox: str, profiles: DataFrame, terminals: DataFrame, sink: str, checkpoint: str
) -> None:
    """Clients in two cities within an hour, among transactions at most a day late.

    The stream's state only counts the accepted rows of each hour. Once no accepted row can
    come within an hour of an hour any more, that hour is final, and its transactions are
    judged by one join over the accepted rows around it, however busy a client is.
    """
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    cities = terminals.select(F.col("terminal_id").alias("terminal"), "terminal_city")
    accepted = accept_rows(spark, inbox, day, checkpoint)
    delay = f"{int((day + hour).total_seconds() * 1000) + 1} milliseconds"
    # all new rows in one micro-batch: a file's own rows are never late to each other
    times = spark.readStream.schema(ACCEPTED_SCHEMA).parquet(accepted).select("_event").withWatermark("_event", delay)
    hours = times.groupBy(F.window("_event", "1 hour")).agg(F.count(F.lit(1)).alias("n_rows"))

    def write(batch: DataFrame, epoch: int) -> None:
        # a row per hour
        final = [r[0] for r in batch.select(F.unix_micros("window.start")).collect()]
        if not final:
            return
        t = F.unix_micros("_event")

        def in_final(at: Column) -> Column:
            return (at - F.pmod(at, F.lit(micros(hour)))).isin(final)

        near = in_final(t) | in_final(t - micros(hour)) | in_final(t + micros(hour))
        first, last = (F.timestamp_micros(F.lit(at)) for at in (min(final) - micros(hour), max(final) + 2 * micros(hour)))
        # this session plans adaptively, that of a micro-batch doesn't
        rows = (
            spark.read.schema(ACCEPTED_SCHEMA)
            .parquet(accepted)
            .filter(F.col("_event").between(first, last) & near)
            .join(profiles.select("card_num", "client_id"), "card_num", "left")
            .join(cities, "terminal", "left")
            .select("trans_id", "client_id", "trans_date", "terminal_city", in_final(t).alias("_final"))
        )
        write_epoch(fraud.multi_city(rows).filter("_final").select("trans_id", "client_id", "trans_date"), sink, epoch)

    with one_state_per_core(spark):
        q = (
            hours.writeStream.outputMode("append")
            .foreachBatch(write)
            .option("checkpointLocation", f"{checkpoint}/hours")
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(q)
