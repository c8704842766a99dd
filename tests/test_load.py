"""The nightly load over five made-up days: failures, re-sent rows, rule priority, a stop and a late file."""

import datetime as dt
from dataclasses import replace

import pytest

from kestrel.operators import fraud
from kestrel.plans.jobs import compare_warehouses
from kestrel.plans.warehouse import CommitRefused, Interrupted, Warehouse
from kestrel.sources.feeds import FEED_TABLES, Inputs


def day(d):
    return dt.date(2024, 3, d)


TXN = "file_name string, transaction_id string, transaction_date string, amount string, card_num string, oper_type string, oper_result string, terminal string"


def lines(spark, rows):
    """``rows`` are (file's day, id, time, card, terminal, amount)."""
    full = [(f"transactions_{d:02d}032024.txt", i, at, amount, card, "PAYMENT", "SUCCESS", t) for d, i, at, card, t, amount in rows]
    return spark.createDataFrame(full, TXN)


@pytest.fixture(scope="module")
def delivered(spark):
    old = dt.datetime(2020, 1, 1)
    valid = {"expired": day(1), "listed": day(1), "closed": dt.date(2030, 1, 1), "mover": dt.date(2030, 1, 1)}
    clients = [(c, "L", "F", None, old.date(), f"p-{c}", until, "1", old, None) for c, until in valid.items()]
    accounts = [(f"a-{c}", day(2) if c == "closed" else dt.date(2030, 1, 1), c, old, None) for c in valid]
    cards = [(f"k-{c}", f"a-{c}", old, None) for c in valid]
    stamps = "create_dt timestamp_ntz, update_dt timestamp_ntz"
    txn = [
        (1, "first", "2024-03-01 10:00:00", "k-mover", "t1", "1,50"),
        (2, "stranger", "2024-03-02 10:00:00", "k-nobody", "t1", "1"),
        (3, "first", "2024-03-01 10:00:00", "k-mover", "t1", "1,50"),
        (3, "expired", "2024-03-03 10:00:00", "k-expired", "t1", "1"),
        (3, "listed", "2024-03-03 10:00:00", "k-listed", "t1", "1"),
        (3, "closed", "2024-03-03 10:00:00", "k-closed", "t1", "1"),
        (3, "before midnight", "2024-03-03 23:50:00", "k-mover", "t1", "1"),
        (4, "after midnight", "2024-03-04 00:10:00", "k-mover", "t2", "1"),
        (5, "first", "2024-03-01 10:00:00", "k-mover", "t1", "99"),
    ]
    terminals = [("terminals_01032024.xlsx", "t1", "POS", "X", "x"), ("terminals_01032024.xlsx", "t2", "POS", "Y", "y")]
    return Inputs(
        txn_feed=lines(spark, txn),
        terminal_feed=spark.createDataFrame(
            terminals, "file_name string, terminal_id string, terminal_type string, terminal_city string, terminal_address string"
        ),
        blacklist_feed=spark.createDataFrame(
            [("passport_blacklist_03032024.xlsx", day(2), "p-listed")], "file_name string, date date, passport string"
        ),
        bank_clients=spark.createDataFrame(
            clients,
            "client_id string, last_name string, first_name string, patronymic string, date_of_birth date, "
            f"passport_num string, passport_valid_to date, phone string, {stamps}",
        ),
        bank_accounts=spark.createDataFrame(accounts, f"account string, valid_to date, client string, {stamps}"),
        bank_cards=spark.createDataFrame(cards, f"card_num string, account string, {stamps}"),
    )


def test_five_days(spark, delivered, tmp_path):
    root = str(tmp_path / "warehouse")

    def stop(date, table):
        if date == day(3) and table == "facts":
            raise Interrupted("stopped for the test")

    with pytest.raises(Interrupted):
        Warehouse(spark, delivered, root).replay(interrupt=stop)
    stopped = Warehouse(spark, delivered, root)
    assert {r["trans_id"] for r in stopped.facts().collect()} == {"first"}
    assert stopped.table("blacklist").count() == 0

    assert [r.batch_dt for r in stopped.replay()] == [day(3), day(4), day(5)]
    assert {(r["batch_dt"], r["passed"], *r["reasons"]) for r in stopped.batch_log().collect()} == {
        (day(1), True),
        (day(2), False, "unknown_reference"),
        (day(3), True),
        (day(4), True),
        (day(5), False, "conflicting_fact"),
    }
    stored = {(r["trans_id"], r["batch_dt"], str(r["amt"])) for r in stopped.facts().collect()}
    assert stored == {
        ("first", day(1), "1.50"),
        *((i, day(3), "1.00") for i in ("expired", "listed", "closed", "before midnight")),
        ("after midnight", day(4), "1.00"),
    }
    report = [(r["trans_id"], r["event_type"], r["report_dt"]) for r in stopped.report().collect()]
    assert sorted(report) == sorted([
        ("expired", fraud.LABEL_EXPIRED_PASSPORT, day(3)),
        ("listed", fraud.LABEL_BLACKLISTED, day(3)),
        ("closed", fraud.LABEL_INVALID_ACCOUNT, day(3)),
        ("before midnight", fraud.LABEL_MULTI_CITY, day(4)),
        ("after midnight", fraud.LABEL_MULTI_CITY, day(4)),
    ])

    late = lines(spark, [(1, "late", "2024-03-01 10:30:00", "k-mover", "t2", "1")])
    late = late.replace("transactions_01032024.txt", "transactions_late_01032024.txt", "file_name")
    more = Warehouse(spark, replace(delivered, txn_feed=delivered.txn_feed.unionByName(late)), root)
    assert [(r.batch_dt, r.passed) for r in more.replay()] == [(day(1), True)]
    assert more.facts().count() == len(stored) + 1 and more.replay() == []
    assert {r["trans_id"] for r in more.report().collect() if r["report_dt"] == day(1)} == {"first", "late"}


def test_second_commit_of_a_date_is_refused(spark, delivered, tmp_path):
    one, other = (Warehouse(spark, delivered, str(tmp_path)) for _ in range(2))

    def overtake(d, step):
        if step == "log":
            one.replay()

    with pytest.raises(CommitRefused):
        other.replay(overtake)
    assert [(r["batch_dt"], r["passed"]) for r in other.read_log(refused=True).collect()] == [(day(1), True)]
    ids = [r["trans_id"] for r in other.facts().collect()]
    assert len(ids) == len(set(ids)) and "first" in ids
    assert other.replay() == [] and one.batch_log().count() == len(one.batch_dates())


def rows_of(df):
    return sorted(df.collect(), key=str)


def test_merged_files_hold_the_same_rows(spark, delivered, tmp_path):
    warehouse = Warehouse(spark, delivered, str(tmp_path))
    assert warehouse.compact().count() == 0
    warehouse.replay()
    # two late files give a day of the first batch more data files
    for n in (1, 2):
        late = lines(spark, [(1, f"late {n}", "2024-03-03 10:30:00", "k-mover", "t1", "1"), (1, f"undated {n}", None, "k-mover", "t1", "1")])
        late = late.replace("transactions_01032024.txt", f"transactions_late{n}_01032024.txt", "file_name")
        delivered = replace(delivered, txn_feed=delivered.txn_feed.unionByName(late))
        warehouse = Warehouse(spark, delivered, str(tmp_path))
        warehouse.replay()
    reader = warehouse.facts()
    facts, report, log = rows_of(reader), rows_of(warehouse.report()), rows_of(warehouse.batch_log())
    days = warehouse.compact().collect()
    files = {(r["table_name"], r["day"]): (r["n_rows"], r["files_before"] > 1, r["files_after"]) for r in days}
    assert files["transactions", day(3)] == (6, True, 1) and files["transactions", None] == (2, True, 1)
    assert all(r["files_after"] == 1 for r in days)
    assert sum(r["n_rows"] for r in days) == len(facts) + len(report)
    again = Warehouse(spark, delivered, str(tmp_path))
    assert rows_of(reader) == facts == rows_of(again.facts())
    assert rows_of(again.report()) == report and rows_of(again.batch_log()) == log
    stored = sorted(p.name for p in tmp_path.rglob("*.parquet"))
    assert all(r["files_before"] == r["files_after"] for r in again.compact().collect())
    assert sorted(p.name for p in tmp_path.rglob("*.parquet")) == stored

    # an id sent again is still known, and new rows of a merged day are seen beside it
    more = lines(spark, [(6, "first", "2024-03-01 10:00:00", "k-mover", "t1", "1,50"), (6, "sixth", "2024-03-03 12:00:00", "k-mover", "t1", "1")])
    next_day = Warehouse(spark, replace(delivered, txn_feed=delivered.txn_feed.unionByName(more)), str(tmp_path))
    assert [(r.batch_dt, r.passed) for r in next_day.replay()] == [(day(6), True)]
    assert next_day.facts().count() == len(facts) + 1
    assert {r["table_name"]: r["n_rows"] for r in next_day.compact().collect() if r["files_before"] > r["files_after"]} == {"transactions": 7}


def without(inputs, *files):
    feeds = {t: getattr(inputs, t) for t in FEED_TABLES}
    return replace(inputs, **{t: rows.filter(~rows["file_name"].isin(*files)) for t, rows in feeds.items()})


def test_loaded_date_is_taken_back(spark, delivered, tmp_path):
    wrong = ["transactions_03032024.txt", "passport_blacklist_03032024.xlsx"]
    spared = Warehouse(spark, without(delivered, *wrong), str(tmp_path / "spared"))
    spared.replay()
    warehouse = Warehouse(spark, delivered, str(tmp_path / "undone"))
    warehouse.replay()
    warehouse.compact()
    assert warehouse.take_back(day(2)) == []
    before, reader = rows_of(warehouse.facts()), warehouse.facts()

    def stop(date, step):
        if date == day(4) and step == "log":
            raise Interrupted("stopped for the test")

    with pytest.raises(Interrupted):
        warehouse.take_back(day(3), stop)
    assert rows_of(warehouse.facts()) == before
    with pytest.raises(ValueError, match="transactions_04032024.txt"):
        Warehouse(spark, without(delivered, "transactions_04032024.txt"), warehouse.root).take_back(day(3))

    assert [(r.batch_dt, r.passed) for r in warehouse.take_back(day(3))] == [(day(4), True), (day(5), False)]
    compare_warehouses(spared, warehouse)
    assert rows_of(reader) == before
    assert warehouse.take_back(day(3)) == [] and warehouse.replay() == []

    # the date's right rows come in another file; the wrong ones stay out even if an earlier date goes too
    right = lines(spark, [(3, "right", "2024-03-03 10:00:00", "k-mover", "t1", "1")])
    right = right.replace("transactions_03032024.txt", "transactions_right_03032024.txt", "file_name")
    corrected = Warehouse(spark, replace(delivered, txn_feed=delivered.txn_feed.unionByName(right)), warehouse.root)
    assert [(r.batch_dt, r.passed) for r in corrected.replay()] == [(day(3), True)]
    assert {r["trans_id"] for r in corrected.facts().collect()} == {"first", "after midnight", "right"}
    corrected.take_back(day(1))
    assert {r["batch_dt"]: r["passed"] for r in corrected.batch_log().collect()} == {day(d): False for d in (2, 3, 4, 5)}
    assert corrected.facts().count() == 0


def test_failing_dates_are_judged_together(spark, delivered, tmp_path):
    """Dates that can't pass cost no look at the tables each, however many there are."""

    def load(n):
        # made up for the test: each day uses a card nobody has
        txn = lines(spark, [(d, f"id {d}", f"2024-03-{d:02d} 10:00:00", "k-nobody", "t1", "1") for d in range(1, n + 1)])
        spark.sparkContext.setJobGroup(f"{n} dates", "load")
        try:
            results = Warehouse(spark, replace(without(delivered, "passport_blacklist_03032024.xlsx"), txn_feed=txn), str(tmp_path / str(n))).replay()
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert [r.reasons for r in results] == [["unknown_reference"]] * n
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{n} dates"))

    assert load(5) - load(2) <= 3 * 2


def test_references_known_from_the_day_they_come(spark, delivered, tmp_path):
    """An unknown account fails dates until it comes, and a terminal is lost with the failed date that brought it."""
    stamps = "create_dt timestamp_ntz, update_dt timestamp_ntz"
    at = [dt.datetime(2024, 3, d, 12) for d in (1, 2)]
    cards = spark.createDataFrame([("k-new", "a-new", at[0], None)], f"card_num string, account string, {stamps}")
    accounts = spark.createDataFrame([("a-new", None, None, at[1], None)], f"account string, valid_to date, client string, {stamps}")
    terminals = delivered.terminal_feed.unionByName(
        spark.createDataFrame([("terminals_03032024.xlsx", "t3", "POS", "X", "x")], delivered.terminal_feed.schema)
    )
    txn = [(d, f"id {d}", f"2024-03-{d:02d} 10:00:00", "k-new", t) for d, t in ((1, "t1"), (2, None), (3, "t1"), (4, "t3"), (5, "t3"))]
    given = replace(
        delivered,
        txn_feed=lines(spark, [(*row, "1") for row in txn]),
        terminal_feed=terminals,
        bank_cards=delivered.bank_cards.unionByName(cards),
        bank_accounts=delivered.bank_accounts.unionByName(accounts),
    )
    results = Warehouse(spark, given, str(tmp_path)).replay()
    unknown = {r.batch_dt: r.reasons for r in results}
    # the terminals of day 1 went with it, so day 3 doesn't know t1 and takes t3 with it
    assert unknown == {day(1): ["unknown_reference"], day(2): [], **{day(d): ["unknown_reference"] for d in (3, 4, 5)}}
