"""Feed rows as delivered, and their typed staged form.

A feed table holds the rows of all files of one feed, with ``file_name``
telling which file a row came from. Readers only type and rename; they never
trim, change case or drop rows, so later checks see exactly what arrived.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import (
    amount_is_bad,
    batch_date_from_name,
    empty_to_null,
    feed_of_name,
    parse_amount,
    parse_trans_date,
    trans_date_is_bad,
)

FEED_TABLES = ("txn_feed", "terminal_feed", "blacklist_feed")
SOURCE_TABLES = ("bank_clients", "bank_accounts", "bank_cards")


@dataclass(frozen=True)
class Inputs:
    """The delivered feeds and operational source tables of one bank."""

    txn_feed: DataFrame
    terminal_feed: DataFrame
    blacklist_feed: DataFrame
    bank_clients: DataFrame
    bank_accounts: DataFrame
    bank_cards: DataFrame
    case_outcomes: DataFrame | None = None

    def source(self, table: str) -> DataFrame:
        return getattr(self, table)


def load_inputs(spark: SparkSession, folder: str, with_cases: bool = True) -> Inputs:
    """Read the feed and source tables stored as Parquet under ``folder``."""

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

    return Inputs(
        txn_feed=read("txn_feed"),
        terminal_feed=read("terminal_feed"),
        blacklist_feed=read("blacklist_feed"),
        bank_clients=read("bank_clients"),
        bank_accounts=read("bank_accounts"),
        bank_cards=read("bank_cards"),
        case_outcomes=read("case_outcomes") if with_cases else None,
    )


def distinct_file_names(rows: DataFrame) -> DataFrame:
    """Every distinct ``file_name`` of some feed rows.

    The count keeps later filters on names from being run on every row instead of once per file.
    """
    counts = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("_n"))
    return counts.select(F.when(F.col("_n") > 0, F.col("file_name")).alias("file_name"))


def feed_file_names(inputs: Inputs) -> DataFrame:
    """Every distinct file name found in the three feed tables."""
    return distinct_file_names(
        inputs.txn_feed.select("file_name")
        .unionByName(inputs.terminal_feed.select("file_name"))
        .unionByName(inputs.blacklist_feed.select("file_name"))
    )


def dated_file_batches(files: DataFrame) -> DataFrame:
    """Batch date of each file name: ``(file_name, batch_dt)``."""
    return files.select("file_name", batch_date_from_name("file_name").alias("batch_dt"))


def route_feed_files(files: DataFrame) -> DataFrame:
    """Feed of each file name, from extension and name: ``(file_name, feed, batch_dt)``."""
    return files.select(
        "file_name",
        feed_of_name("file_name").alias("feed"),
        batch_date_from_name("file_name").alias("batch_dt"),
    )


def scan_transactions_feed(txn_feed: DataFrame, *keep: str) -> DataFrame:
    """Typed staged transactions, one per delivered line, with a validity flag.

    Identifiers stay text (leading zeros kept); amounts use a decimal comma or
    point; empty strings become NULL. ``is_valid`` is false when a delivered
    time or a non-blank amount cannot be read; the failed column is NULL.
    Columns named in ``keep`` are carried along.
    """
    return txn_feed.select(
        "file_name",
        batch_date_from_name("file_name").alias("batch_dt"),
        F.col("transaction_id").alias("trans_id"),
        parse_trans_date("transaction_date").alias("trans_date"),
        empty_to_null("card_num").alias("card_num"),
        empty_to_null("oper_type").alias("oper_type"),
        parse_amount("amount").alias("amt"),
        empty_to_null("oper_result").alias("oper_result"),
        empty_to_null("terminal").alias("terminal"),
        (~trans_date_is_bad("transaction_date") & ~amount_is_bad("amount")).alias("is_valid"),
        *keep,
    )


def scan_terminals_feed(terminal_feed: DataFrame) -> DataFrame:
    """Typed staged terminals, duplicates kept, text copied unchanged."""
    return terminal_feed.select(
        "file_name",
        batch_date_from_name("file_name").alias("batch_dt"),
        F.col("terminal_id"),
        empty_to_null("terminal_type").alias("terminal_type"),
        empty_to_null("terminal_city").alias("terminal_city"),
        empty_to_null("terminal_address").alias("terminal_address"),
    )


def scan_blacklist_feed(blacklist_feed: DataFrame) -> DataFrame:
    """Blacklist rows with warehouse names: ``date`` is ``entry_dt``, ``passport`` is ``passport_num``."""
    return blacklist_feed.select(
        "file_name",
        batch_date_from_name("file_name").alias("batch_dt"),
        F.col("passport").alias("passport_num"),
        F.col("date").cast("date").alias("entry_dt"),
    )


def quarantine_bad_feed_rows(inputs: Inputs) -> DataFrame:
    """Feed rows that cannot be loaded as typed rows, one row per row and reason."""
    txn = inputs.txn_feed
    bad_date = txn.filter(trans_date_is_bad("transaction_date")).select(
        "file_name",
        F.col("transaction_id").alias("row_id"),
        F.lit("bad_date").alias("reason"),
        F.col("transaction_date").alias("raw_value"),
    )
    bad_amount = txn.filter(amount_is_bad("amount")).select(
        "file_name",
        F.col("transaction_id").alias("row_id"),
        F.lit("bad_amount").alias("reason"),
        F.col("amount").alias("raw_value"),
    )
    all_rows = (
        txn.select("file_name", F.col("transaction_id").alias("row_id"))
        .unionByName(inputs.terminal_feed.select("file_name", F.col("terminal_id").alias("row_id")))
        .unionByName(inputs.blacklist_feed.select("file_name", F.col("passport").alias("row_id")))
    )
    no_date = all_rows.filter(batch_date_from_name("file_name").isNull()).select(
        "file_name", "row_id", F.lit("no_batch_date").alias("reason"), F.col("file_name").alias("raw_value")
    )
    unknown = all_rows.filter(feed_of_name("file_name").isNull()).select(
        "file_name", "row_id", F.lit("unknown_feed").alias("reason"), F.col("file_name").alias("raw_value")
    )
    return bad_date.unionByName(bad_amount).unionByName(no_date).unionByName(unknown)


def usable_batch_dates(inputs: Inputs) -> DataFrame:
    """Distinct non-NULL batch dates over all feed files, for the date loop."""
    return (
        dated_file_batches(feed_file_names(inputs))
        .filter(F.col("batch_dt").isNotNull())
        .select("batch_dt")
        .distinct()
    )
