import datetime as dt

from pyspark.sql import functions as F

from kestrel.schemas import CARDS
from kestrel.sources.feeds import Inputs, dated_file_batches, quarantine_bad_feed_rows, route_feed_files, scan_transactions_feed
from kestrel.sources.source_tables import audit_only_changes


def test_batch_dates_and_routes(spark):
    names = [
        ("transactions_10032024.txt",),
        ("terminals_31032024.xlsx",),
        ("passport_blacklist_01042024.xlsx",),
        ("transactions_31022024.txt",),  # not a calendar date
        ("transactions_123456789.txt",),  # nine digits, no run of exactly eight
        ("notes.csv",),
        ("TRANSACTIONS_10032024.txt",),  # matching is case-sensitive
    ]
    files = spark.createDataFrame(names, "file_name string")
    got = {r["file_name"]: (r["feed"], r["batch_dt"]) for r in route_feed_files(files).collect()}
    assert got["transactions_10032024.txt"] == ("transactions", dt.date(2024, 3, 10))
    assert got["terminals_31032024.xlsx"] == ("terminals", dt.date(2024, 3, 31))
    assert got["passport_blacklist_01042024.xlsx"] == ("blacklist", dt.date(2024, 4, 1))
    assert got["transactions_31022024.txt"] == ("transactions", None)
    assert got["transactions_123456789.txt"][1] is None
    assert got["notes.csv"] == (None, None)
    assert got["TRANSACTIONS_10032024.txt"][0] is None
    assert dated_file_batches(files).count() == len(names)


def test_scan_types_text_exactly(spark):
    rows = [
        ("transactions_10032024.txt", "0001", "2024-03-10 10:00:00", "400,50", "C1", "WITHDRAW", "REJECT", "T1"),
        ("transactions_10032024.txt", "0002", "2024-03-10 10:00:01", "1500", "", "PAYMENT", "SUCCESS", "T1 "),
        ("transactions_10032024.txt", "0003", "2024-03-10 10:00:02", "12.30", "C1", "PAYMENT", "SUCCESS", "T1"),
        ("transactions_10032024.txt", "0004", "2024-03-10 10:00:03", "12,30,0", "C1", "PAYMENT", "SUCCESS", "T1"),
        ("transactions_10032024.txt", "0005", "10.03.2024 10:00", "", "C1", "PAYMENT", "SUCCESS", "T1"),
        ("transactions_10032024.txt", "0006", None, None, "C1", "PAYMENT", "SUCCESS", "T1"),
        ("transactions_10032024.txt", "0007", None, "12,345", "C1", "PAYMENT", "SUCCESS", "T1"),
        ("transactions_10032024.txt", "0008", None, "9999999999999999,990", "C1", "PAYMENT", "SUCCESS", "T1"),
    ]
    cols = "file_name string, transaction_id string, transaction_date string, amount string, card_num string, oper_type string, oper_result string, terminal string"
    out = {r["trans_id"]: r for r in scan_transactions_feed(spark.createDataFrame(rows, cols)).collect()}
    assert str(out["0001"]["amt"]) == "400.50" and out["0001"]["is_valid"]
    assert str(out["0002"]["amt"]) == "1500.00" and out["0002"]["card_num"] is None
    assert out["0002"]["terminal"] == "T1 "
    assert str(out["0003"]["amt"]) == "12.30"
    assert out["0004"]["amt"] is None and not out["0004"]["is_valid"]
    assert out["0005"]["trans_date"] is None and not out["0005"]["is_valid"] and out["0005"]["amt"] is None
    assert out["0007"]["amt"] is None and not out["0007"]["is_valid"]
    assert str(out["0008"]["amt"]) == "9999999999999999.99" and out["0008"]["is_valid"]
    assert out["0006"]["is_valid"] and out["0006"]["trans_date"] is None
    assert out["0001"]["trans_date"] == dt.datetime(2024, 3, 10, 10, 0, 0)
    assert out["0001"]["batch_dt"] == dt.date(2024, 3, 10)
    assert scan_transactions_feed(spark.createDataFrame(rows, cols)).filter(F.col("trans_id") == "0001").count() == 1


def test_rows_that_cannot_be_loaded_are_listed_with_each_reason(spark):
    good, undated = "transactions_10032024.txt", "transactions_31022024.txt"
    txn = [
        (good, "fine", "2024-03-10 10:00:00", "1,5"),
        (good, "blank", None, " "),
        (good, "both", "10.03.2024", "1,2,3"),
        (undated, "undated", "2024-03-10 10:00:00", "1"),
    ]
    inputs = Inputs(
        txn_feed=spark.createDataFrame(txn, "file_name string, transaction_id string, transaction_date string, amount string"),
        terminal_feed=spark.createDataFrame([("list_10032024.xlsx", "t")], "file_name string, terminal_id string"),
        blacklist_feed=spark.createDataFrame([("passport_blacklist_10032024.xlsx", "p")], "file_name string, passport string"),
        bank_clients=None,
        bank_accounts=None,
        bank_cards=None,
    )
    assert {tuple(r) for r in quarantine_bad_feed_rows(inputs).collect()} == {
        (good, "both", "bad_date", "10.03.2024"),
        (good, "both", "bad_amount", "1,2,3"),
        (undated, "undated", "no_batch_date", undated),
        ("list_10032024.xlsx", "t", "unknown_feed", "list_10032024.xlsx"),
    }


def test_updates_of_stamps_alone(spark):
    def at(day):
        return dt.datetime(2024, 3, day)

    rows = [
        ("k", "a", at(1), None), ("k", "a", at(1), at(2)), ("k", "b", at(1), at(3)), ("k", "b", at(1), at(4)),
        ("empty", None, at(1), None), ("empty", None, at(1), at(5)), ("undated", "a", None, None),
    ]
    cards = spark.createDataFrame(rows, "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz")
    got = {tuple(r) for r in audit_only_changes({"bank_cards": cards}, {"bank_cards": CARDS}).collect()}
    assert got == {("bank_cards", "k", at(1), at(2)), ("bank_cards", "k", at(3), at(4)), ("bank_cards", "empty", at(1), at(5))}
