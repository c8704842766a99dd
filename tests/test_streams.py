"""Streams over small made-up files, with late, repeated and conflicting rows, and restarts."""

import datetime as dt

import pytest

from kestrel.streaming import transactions as tx


@pytest.fixture
def inbox(spark, tmp_path):
    def land(name, rows):
        """``rows`` are (id, minute of the day, card, amount, result)."""
        day = dt.datetime(2024, 3, 1)
        lines = [
            (name, i, str(day + dt.timedelta(minutes=m)), amount, card, "PAYMENT", result, "t")
            for i, m, card, amount, result in rows
        ]
        spark.createDataFrame(lines, tx.TXN_FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/inbox/{name}")

    land.path = f"{tmp_path}/inbox"
    return land


def chain(card, start):
    """Three falling rejections and a success, one minute apart."""
    steps = [("30,5", "REJECT"), ("20", "REJECT"), ("10", "REJECT"), ("5", "SUCCESS")]
    return [(f"{card}{i}", start + i, card, amount, result) for i, (amount, result) in enumerate(steps)]


def test_late_rows_break_a_chain_before_it_alerts(spark, tmp_path, inbox):
    sink = f"{tmp_path}/alerts"
    # chain c lies across the edge of a window; d waits for a row that breaks it
    files = [
        chain("c", 118) + chain("d", 100),
        [("late", 102, "d", "50", "REJECT"), ("c3", 121, "c", "5", "SUCCESS")],
        [("far", 600, "e", "1", "SUCCESS")],
        [("too late", 120, "c", "50", "REJECT")],
        [("closing", 9000, "e", "1", "SUCCESS")],
    ]
    for i, rows in enumerate(files):
        inbox(f"f{i}", rows)
        tx.amount_guessing_alerts(spark, inbox.path, sink, f"{tmp_path}/checkpoint")
    got = tx.read_sink(spark, sink).select("trans_id", "card_num").collect()
    assert [tuple(r) for r in got] == [("c3", "c")]


def test_each_file_is_judged_late_by_all_before_it_in_one_run(spark, tmp_path, inbox):
    """The rejection in f1 would break chain c, but it comes over an hour behind f0's newest row."""
    inbox("f0", chain("c", 118) + [("new", 190, "e", "1", "SUCCESS")])
    inbox("f1", [("late", 120, "c", "50", "REJECT")])
    inbox("f2", [("closing", 9000, "e", "1", "SUCCESS")])
    tx.amount_guessing_alerts(spark, inbox.path, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")
    got = tx.read_sink(spark, f"{tmp_path}/alerts").select("trans_id").collect()
    assert [r[0] for r in got] == ["c3"]


def test_first_arrivals_survive_a_restart(spark, tmp_path, inbox):
    sink, conflicts = f"{tmp_path}/facts", f"{tmp_path}/conflicts"
    args = (spark, inbox.path, sink, conflicts, f"{tmp_path}/checkpoint")
    inbox("f0", [("a", 5, "c", "1", "SUCCESS"), ("b", 5, "c", "2", "SUCCESS"), ("b", 5, "c", "1,5", "SUCCESS")])
    tx.dedup_to_sink(*args)
    # what a crash during the next write would leave behind
    half = tmp_path / "facts" / "epoch=1" / "attempt=broken"
    half.mkdir(parents=True)
    (half / "part-0.parquet").write_bytes(b"PAR1")
    inbox("f1", [("a", 5, "c", "1", "SUCCESS"), ("b", 5, "c", "3", "SUCCESS"), ("d", 1, "c", "4", "REJECT")])
    tx.dedup_to_sink(*args)
    tx.dedup_to_sink(*args)

    def stored(folder):
        return sorted((r["trans_id"], str(r["amt"])) for r in tx.read_sink(spark, folder).collect())

    assert stored(sink) == [("a", "1.00"), ("b", "1.50"), ("d", "4.00")]
    assert stored(conflicts) == [("b", "2.00"), ("b", "3.00")]


def test_ids_seen_so_far_are_kept_on_disk(spark, tmp_path, inbox):
    before = spark.conf.get(tx.STATE_STORE)
    inbox("f0", [("a", 5, "c", "1", "SUCCESS")])
    tx.dedup_to_sink(spark, inbox.path, f"{tmp_path}/facts", f"{tmp_path}/conflicts", f"{tmp_path}/checkpoint")
    assert "RocksDBStateStoreProvider" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.get(tx.STATE_STORE) == before


def test_unknown_clients_are_not_one_client(spark, tmp_path):
    """Made-up cards: c1 belongs to a client seen in two cities, the others to nobody known."""
    day = dt.datetime(2024, 3, 1)
    files = [[("a", 5, "c1", "t1"), ("b", 15, "c1", "t2"), ("x", 5, "u1", "t1"), ("y", 15, "u2", "t2")], [("end", 9000, "c1", "t1")]]
    profiles = spark.createDataFrame([("c1", "client")], "card_num string, client_id string")
    terminals = spark.createDataFrame([("t1", "A"), ("t2", "B")], "terminal_id string, terminal_city string")
    for i, rows in enumerate(files):
        lines = [(f"f{i}", n, str(day + dt.timedelta(minutes=m)), "1", card, "PAYMENT", "SUCCESS", t) for n, m, card, t in rows]
        spark.createDataFrame(lines, tx.TXN_FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/inbox/f{i}")
        tx.multi_city_alerts(spark, f"{tmp_path}/inbox", profiles, terminals, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")
    got = tx.read_sink(spark, f"{tmp_path}/alerts", "trans_id string, client_id string").collect()
    assert sorted(tuple(r) for r in got) == [("a", "client"), ("b", "client")]


def test_rows_of_unknown_cards_make_earlier_city_alerts_final(spark, tmp_path):
    """A made-up client seen in two cities at the edge of an hour; only an unknown card is used later."""
    day = dt.datetime(2024, 3, 1)
    files = [[("a", 59, "c1", "t1"), ("b", 119, "c1", "t2"), ("c", 180, "c1", "t1")], [("end", 9000, "u", "t1")]]
    profiles = spark.createDataFrame([("c1", "client")], "card_num string, client_id string")
    terminals = spark.createDataFrame([("t1", "A"), ("t2", "B")], "terminal_id string, terminal_city string")
    for i, rows in enumerate(files):
        lines = [(f"f{i}", n, str(day + dt.timedelta(minutes=m)), "1", card, "PAYMENT", "SUCCESS", t) for n, m, card, t in rows]
        spark.createDataFrame(lines, tx.TXN_FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/inbox/f{i}")
    for _ in range(2):
        tx.multi_city_alerts(spark, f"{tmp_path}/inbox", profiles, terminals, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")
    got = tx.read_sink(spark, f"{tmp_path}/alerts", "trans_id string").collect()
    assert sorted(r[0] for r in got) == ["a", "b"]


def test_city_alerts_leave_out_rows_over_a_day_late_in_one_run(spark, tmp_path):
    """A made-up client: the visit to B comes a day and more behind the newest row of the file before."""
    day = dt.datetime(2024, 3, 1)
    files = [[("a", 5, "t1"), ("new", 1500, "t1"), ("c", 1510, "t2")], [("late", 15, "t2")], [("end", 9000, "t1")]]
    profiles = spark.createDataFrame([("c1", "client")], "card_num string, client_id string")
    terminals = spark.createDataFrame([("t1", "A"), ("t2", "B")], "terminal_id string, terminal_city string")
    for i, rows in enumerate(files):
        lines = [(f"f{i}", n, str(day + dt.timedelta(minutes=m)), "1", "c1", "PAYMENT", "SUCCESS", t) for n, m, t in rows]
        spark.createDataFrame(lines, tx.TXN_FEED_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/inbox/f{i}")
    tx.multi_city_alerts(spark, f"{tmp_path}/inbox", profiles, terminals, f"{tmp_path}/alerts", f"{tmp_path}/checkpoint")
    got = tx.read_sink(spark, f"{tmp_path}/alerts", "trans_id string").collect()
    assert sorted(r[0] for r in got) == ["c", "new"]


def test_hours_sessions_and_blacklist_hits_of_one_inbox(spark, tmp_path, inbox):
    """A gap of exactly thirty minutes goes on with a session; what a later row could still change isn't written."""
    inbox("f0", [("a", 0, "c", "1", "SUCCESS"), ("b", 30, "c", "2,5", "REJECT"), ("d", 61, "c", None, "SUCCESS"), ("u", 61, None, "4", "SUCCESS")])
    inbox("f1", [("a", 0, "c", "1", "SUCCESS"), ("closing", 9000, "e", "1", "SUCCESS")])
    start = dt.datetime(2024, 3, 1)

    def written(name):
        rows = spark.read.parquet(f"{tmp_path}/{name}").collect()
        return sorted(tuple(str(v) if k == "amt_total" else v for k, v in r.asDict().items()) for r in rows)

    terminals = spark.createDataFrame([("t", "A")], "terminal_id string, terminal_city string")
    tx.card_sessions_stream(spark, inbox.path, terminals, f"{tmp_path}/sessions", f"{tmp_path}/c1")
    assert written("sessions") == [
        ("c", start, start + dt.timedelta(minutes=30), 2, 1, 1, "3.50"),
        ("c", start + dt.timedelta(minutes=61), start + dt.timedelta(minutes=61), 1, 0, 1, "None"),
    ]
    tx.terminal_hourly_counts(spark, inbox.path, f"{tmp_path}/hours", f"{tmp_path}/c2")
    assert written("hours") == [("t", start, 3, 1, "4.50"), ("t", start + dt.timedelta(hours=1), 2, 0, "4.00")]

    profiles = spark.createDataFrame([("c", "p"), ("e", None)], "card_num string, passport_num string")
    listed = spark.createDataFrame([("p", start.date()), (None, start.date())], "passport_num string, entry_dt date")
    for _ in range(2):
        tx.blacklist_hits_stream(spark, inbox.path, profiles, listed, f"{tmp_path}/hits", f"{tmp_path}/c3")
    assert [(r[0], r[2]) for r in written("hits")] == [("a", "p"), ("b", "p"), ("d", "p")]
    # every id seen is kept for good, so on disk
    assert "RocksDBStateStoreProvider" in (tmp_path / "c3" / "offsets" / "0").read_text()


def test_state_has_no_more_parts_than_cores(spark, tmp_path, inbox):
    inbox("f0", [("a", 0, "c", "1", "SUCCESS")])
    terminals = spark.createDataFrame([("t", "A")], "terminal_id string, terminal_city string")
    cores = spark.sparkContext.defaultParallelism
    with tx.settings(spark, **{tx.PARTITIONS: str(cores + 1)}):
        tx.terminal_hourly_counts(spark, inbox.path, f"{tmp_path}/hours", f"{tmp_path}/c0")
        tx.card_sessions_stream(spark, inbox.path, terminals, f"{tmp_path}/sessions", f"{tmp_path}/c1")
    for checkpoint in ("c0", "c1"):
        assert f'"{tx.PARTITIONS}":"{cores}"' in (tmp_path / checkpoint / "offsets" / "0").read_text()
