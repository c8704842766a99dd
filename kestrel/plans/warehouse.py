"""The nightly warehouse load: one business date at a time, all or nothing.

Layout under the warehouse root (every write goes to a folder named by the
run that made it, so nothing is ever overwritten or removed)::

    dims/<table>/batch_dt=D/run=R      current dimensions and histories, blacklist
    facts/trans_day=T/batch_dt=D/run=R transactions, by transaction day and batch
    report/report_dt=D/run=R           fraud report rows added by batch D
    batch_log/batch_dt=D/run=R         one row per judgement of a date
    commits/N                          names row N of the batch log, written last

The commit file is what counts: readers see only the folders of the run that a
committed log row names for each date, so a date interrupted part-way leaves no
visible writes, and a restart simply runs it again under a new run id. Of two
loads that build on the same state only one can create the next commit file; the
other is refused, and what it wrote stays invisible. Each date's state is read
back from what was written, which keeps lineage short.

``compact`` merges small files of facts and report. Its log row names the folders it
replaces; they stay on disk, so readers that began earlier still find them.

``take_back`` undoes a loaded date. It starts from the state before that date, which is
still on disk, and loads the later dates again. One commit file names the log rows of them all.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import change_time
from kestrel.operators.constraints import check_foreign_key
from kestrel.operators.fraud import enrich_transactions, new_report_rows, report_hits
from kestrel.operators.loads import append_facts, blacklist_refresh, conflicting_facts, stored_again
from kestrel.operators.merge import scd1_merge, scd2_merge
from kestrel.operators.references import dates_with_unknown, known_from, latest_change, latest_unknown, states_after
from kestrel.schemas import (
    ACCOUNTS,
    ALL_DIMENSIONS,
    BLACKLIST_SCHEMA,
    CARDS,
    CLIENTS,
    FACT_COLUMNS,
    FACT_SCHEMA,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    SOURCE_DIMENSIONS,
    SOURCE_TABLE,
    TERMINALS,
    DimensionSpec,
    dimension_schema,
    history_schema,
)
from kestrel.session import create_once, new_run_id, path_exists, write_all
from kestrel.sources.feeds import (
    Inputs,
    dated_file_batches,
    feed_file_names,
    scan_blacklist_feed,
    scan_terminals_feed,
    scan_transactions_feed,
)
from kestrel.sources.source_tables import incremental_extract, source_snapshot

LOG_SCHEMA = T.StructType(
    [
        T.StructField("passed", T.BooleanType()),
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("marks", T.MapType(T.StringType(), T.TimestampNTZType())),
        T.StructField("tables", T.MapType(T.StringType(), T.StringType())),
        T.StructField("files", T.ArrayType(T.StringType())),
        T.StructField("seq", T.LongType()),
        # folders whose rows this run merged; NULL if it judged a date
        T.StructField("replaced", T.ArrayType(T.StringType())),
        # last log row that still counts, if this row takes back its date's files; else NULL
        T.StructField("back_to", T.LongType()),
        T.StructField("batch_dt", T.DateType()),
        T.StructField("run", T.StringType()),
    ]
)

FACT_STORE_SCHEMA = T.StructType(
    FACT_SCHEMA.fields
    + [
        # batch of a fact in a merged file, which holds facts of several
        T.StructField("merged_from", T.DateType()),
        T.StructField("trans_day", T.DateType()),
        T.StructField("batch_dt", T.DateType()),
        T.StructField("run", T.StringType()),
    ]
)

REPORT_STORE_SCHEMA = T.StructType(
    [f for f in REPORT_SCHEMA.fields if f.name != "report_dt"]
    + [T.StructField("report_dt", T.DateType()), T.StructField("run", T.StringType())]
)

# Tables whose small files can be merged: folder, schema and the column that names a row's day.
DAILY_TABLES = {
    "transactions": ("facts", FACT_STORE_SCHEMA, "trans_day"),
    "report": ("report", REPORT_STORE_SCHEMA, "report_dt"),
}

# Data per file that merging aims at.
FILE_BYTES = 128 * 1024 * 1024

# Failure reasons of a batch date.
REASONS = ("duplicate_key", "unknown_reference", "bad_row", "conflicting_fact")


def scd1_table(spec) -> str:
    return f"scd1_{spec.name}"


def scd2_table(spec) -> str:
    return f"scd2_{spec.name}"


def table_schema(name: str) -> T.StructType:
    if name == "blacklist":
        return BLACKLIST_SCHEMA
    kind, dim = name.split("_", 1)
    spec = {d.name: d for d in ALL_DIMENSIONS}[dim]
    return dimension_schema(spec) if kind == "scd1" else history_schema(spec)


@dataclass
class BatchResult:
    batch_dt: dt.date
    passed: bool
    reasons: list[str]
    report_rows: int | None = None


@dataclass
class Staged:
    """Everything staged for one business date; staging holds only this batch."""

    batch_dt: dt.date
    transactions: DataFrame
    terminals: DataFrame
    blacklist: DataFrame
    extracts: dict[str, DataFrame]


@dataclass
class Foreseen:
    """What the delivered rows tell about every pending date before any is loaded."""

    # failure reasons that hold whichever dates pass
    reasons: dict[dt.date, set[str]] = field(default_factory=dict)
    # dates with rows in the terminal or blacklist files
    delivered: set[tuple[str, dt.date]] = field(default_factory=set)
    # dates that use a terminal neither stored before nor in their own files
    other_terminals: set[dt.date] = field(default_factory=set)
    # last change of each source up to a date, and that of its rows with an unknown reference
    changes: dict[tuple[str, dt.date], dt.datetime] = field(default_factory=dict)
    unknown: dict[tuple[str, dt.date], dt.datetime] = field(default_factory=dict)


@dataclass
class LoadState:
    """What the last committed date left behind."""

    marks: dict[str, dt.datetime | None] = field(default_factory=dict)
    tables: dict[str, str] = field(default_factory=dict)
    committed: list[tuple[dt.date, str]] = field(default_factory=list)
    judged: dict[dt.date, tuple[bool, list[str]]] = field(default_factory=dict)
    # delivered files some date was judged with, and those whose rows are stored
    seen: frozenset[str] = frozenset()
    loaded: frozenset[str] = frozenset()
    judgements: int = 0
    # runs that merged files, and the folders they replaced
    merges: frozenset[str] = frozenset()
    replaced: frozenset[str] = frozenset()
    # files taken back, which are never loaded again
    dropped: frozenset[str] = frozenset()
    # log rows written from here on wait for one commit of them all
    held: bool = False

    def after(self, batch_dt: dt.date, passed: bool, reasons: list[str], files: list[str], **changes) -> LoadState:
        """The state once a date was judged with ``files``."""
        return replace(
            self,
            judged={**self.judged, batch_dt: (passed, reasons)},
            seen=self.seen | set(files),
            loaded=self.loaded | set(files if passed else []),
            judgements=self.judgements + 1,
            **changes,
        )

    def after_merge(self, run: str, replaced: list[str]) -> LoadState:
        """The state once ``run`` has merged the rows of the folders ``replaced``."""
        return replace(
            self,
            judgements=self.judgements + 1,
            merges=self.merges | {run},
            replaced=self.replaced | set(replaced),
        )


class Interrupted(RuntimeError):
    """Raised by a test hook to stop a load part-way through a date's writes."""


class CommitRefused(RuntimeError):
    """Another load has committed since this one read the warehouse's state."""


class Warehouse:
    """A warehouse root plus the scanned feeds it loads from."""

    def __init__(self, spark: SparkSession, inputs: Inputs, root: str):
        self.spark = spark
        self.inputs = inputs
        self.root = root.rstrip("/")
        self.txn = scan_transactions_feed(inputs.txn_feed)
        self.terminal_rows = scan_terminals_feed(inputs.terminal_feed)
        self.blacklist_rows = scan_blacklist_feed(inputs.blacklist_feed)
        self._foreseen = Foreseen()
        self._files: dict[dt.date, list[str]] | None = None

    # ---- paths and reads -------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def read_table(self, name: str, state: LoadState) -> DataFrame:
        path = state.tables.get(name)
        if path is None:
            return self.spark.createDataFrame([], table_schema(name))
        return self.spark.read.schema(table_schema(name)).parquet(path)

    def _visible_rows(self, table: str, state: LoadState) -> DataFrame:
        """Stored rows of a daily table that ``state`` shows, with ``_folder``, the folder of each.

        Folders are told apart by set lookups on partition columns, however many there are.
        """
        name, schema, day = DAILY_TABLES[table]
        root = self.path(name)
        if not state.committed or not path_exists(self.spark, root):
            return self.spark.createDataFrame([], schema).withColumn("_folder", F.lit(""))
        rows = self.spark.read.schema(schema).option("basePath", root).parquet(root)
        batch = "batch_dt" if table == "transactions" else "report_dt"
        of_run = F.concat_ws("/", F.col(batch).cast("string"), F.col("run"))
        shown = of_run.isin([f"{d.isoformat()}/{run}" for d, run in state.committed])
        folder = F.concat_ws("/", F.lit(name), F.coalesce(F.col(day).cast("string"), F.lit("no day")), of_run)
        if state.merges:
            shown = (shown | F.col("run").isin(sorted(state.merges))) & ~folder.isin(sorted(state.replaced))
        return rows.filter(shown).withColumn("_folder", folder)

    def read_facts(self, state: LoadState, days: tuple[dt.date, dt.date] | None = None) -> DataFrame:
        """Committed facts; ``days`` prunes to transaction-day partitions in a range."""
        df = self._visible_rows("transactions", state)
        if days is not None:
            df = df.filter(F.col("trans_day").between(F.lit(days[0]), F.lit(days[1])))
        batch = F.coalesce("merged_from", "batch_dt").alias("batch_dt")
        return df.select(*[f.name for f in FACT_SCHEMA.fields], batch)

    def read_report(self, state: LoadState, since: dt.date | None = None) -> DataFrame:
        """Committed report rows; ``since`` leaves out the partitions of earlier dates."""
        df = self._visible_rows("report", state)
        if since is not None:
            df = df.filter(F.col("report_dt") >= F.lit(since))
        return df.select(*REPORT_COLUMNS)

    def read_log(self, refused: bool = False) -> DataFrame:
        """Log rows of all commits, or of those that were refused or never finished."""
        root, commits = self.path("batch_log"), self.path("commits")
        if not path_exists(self.spark, commits):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        rows = self.spark.read.schema(LOG_SCHEMA).option("basePath", root).parquet(root)
        named = self.spark.read.option("pathGlobFilter", "*[0-9]").text(commits)
        same = F.concat_ws("/", F.col("batch_dt").cast("string"), "run") == F.col("value")
        return rows.join(named, same, "left_anti" if refused else "left_semi")

    def _history(self) -> tuple[list[Row], frozenset[str], int]:
        """Log rows that still count, in order; the files taken back; and the number of the last log row."""
        rows: list[Row] = []
        dropped: set[str] = set()
        last = 0
        for r in sorted(self.read_log().collect(), key=lambda r: r["seq"]):
            last = r["seq"]
            if r["back_to"] is None:
                rows.append(r)
            else:
                rows = [kept for kept in rows if kept["seq"] <= r["back_to"]]
                dropped.update(r["files"])
        return rows, frozenset(dropped), last

    def recorded_state(self) -> LoadState:
        """State after the last judged date, rebuilt from the batch log."""
        rows, dropped, last = self._history()
        return replace(self._state_after(rows), dropped=dropped, judgements=last)

    def _state_after(self, rows: list[Row]) -> LoadState:
        """The state that some log rows led to."""
        state = LoadState(marks={d.name: None for d in SOURCE_DIMENSIONS})
        for r in rows:
            changes = {}
            if r["replaced"] is not None:
                state = state.after_merge(r["run"], r["replaced"])
                continue
            if r["passed"]:
                changes = {
                    "committed": [*state.committed, (r["batch_dt"], r["run"])],
                    "marks": dict(r["marks"] or {}),
                    "tables": dict(r["tables"] or {}),
                }
            state = state.after(r["batch_dt"], r["passed"], list(r["reasons"]), list(r["files"]), **changes)
        for d in SOURCE_DIMENSIONS:
            state.marks.setdefault(d.name, None)
        return state

    def waiting_files(self, batch_dt: dt.date, state: LoadState) -> list[str]:
        """Files of a date whose rows aren't stored: new ones, and those of a failed attempt."""
        return sorted(set(self.files_by_date().get(batch_dt, [])) - state.loaded - state.dropped)

    def foresee(self, pending: list[dt.date], state: LoadState) -> Foreseen:
        """Judge the pending dates by all that doesn't depend on which of them pass, in one job.

        Duplicate keys of the feeds and of the full source snapshots and unreadable
        transaction rows are found here. So are unknown references: a key is stored or
        staged on a date if it was stored before this load or changed since, whatever
        became of the dates between. Only terminals are lost with a failed date.
        """
        from kestrel.operators.quality import primary_key_violations_by_date

        waiting = [(f, d) for d in pending for f in self.waiting_files(d, state)]
        # one row per file, which saves reading the date from the name again for every row
        files = F.broadcast(self.spark.createDataFrame(waiting, "file_name string, batch_dt date"))
        dated = F.col("file_name").isin([f for f, _ in waiting])
        txn, terminals, blacklist = (
            rows.filter(dated).drop("batch_dt").join(files, "file_name")
            for rows in (self.txn, self.terminal_rows, self.blacklist_rows)
        )
        # one row per business date
        dates = self.spark.createDataFrame([(d,) for d in pending], "batch_dt date")
        parts = []

        def add(rows: DataFrame, kind: str, name: str) -> None:
            change = F.col("c") if "c" in rows.columns else F.lit(None).cast("timestamp_ntz").alias("c")
            parts.append(rows.select("batch_dt", F.lit(kind).alias("kind"), F.lit(name).alias("name"), change))

        for rows, key in ((txn, "trans_id"), (terminals, "terminal_id"), (blacklist, "passport_num")):
            counts = rows.groupBy("batch_dt", key).agg(F.count(F.lit(1)).alias("n"))
            add(counts.filter(F.col(key).isNull() | (F.col("n") > 1)), "reason", "duplicate_key")
        add(txn.filter(~F.col("is_valid")), "reason", "bad_row")
        add(terminals, "delivered", TERMINALS.name)
        add(blacklist, "delivered", "blacklist")

        known, states = {}, {}
        for spec in SOURCE_DIMENSIONS:
            source = self.inputs.source(SOURCE_TABLE[spec.name])
            add(primary_key_violations_by_date(source, spec, dates), "reason", "duplicate_key")
            states[spec.name] = states_after(source, spec, state.marks.get(spec.name))
            known[spec.name] = known_from(states[spec.name], self.read_table(scd1_table(spec), state), spec.key)
            add(latest_change(states[spec.name], dates), "changes", spec.name)
        add(dates_with_unknown(txn, "card_num", known[CARDS.name]), "reason", "unknown_reference")
        for spec, column, parent in ((CARDS, "account_num", ACCOUNTS), (ACCOUNTS, "client", CLIENTS)):
            add(latest_unknown(states[spec.name], spec.key, column, known[parent.name], dates), "unknown", spec.name)
        stored = self.read_table(scd1_table(TERMINALS), state).select(F.col("terminal_id").alias("terminal"))
        used = txn.select("batch_dt", "terminal").filter("terminal is not null").distinct()
        own = terminals.select("batch_dt", F.col("terminal_id").alias("terminal"))
        add(used.join(own, ["batch_dt", "terminal"], "left_anti").join(stored, "terminal", "left_anti"), "other", TERMINALS.name)

        found = Foreseen()
        for r in reduce(DataFrame.unionByName, parts).groupBy("batch_dt", "kind", "name").agg(F.max("c").alias("c")).collect():
            d, kind, name = r["batch_dt"], r["kind"], r["name"]
            if kind == "reason":
                found.reasons.setdefault(d, set()).add(name)
            elif kind == "delivered":
                found.delivered.add((name, d))
            elif kind == "other":
                found.other_terminals.add(d)
            else:
                getattr(found, kind)[name, d] = r["c"]
        return found

    def files_by_date(self) -> dict[dt.date, list[str]]:
        """Names of the delivered files of every usable batch date."""
        if self._files is None:
            found: dict[dt.date, list[str]] = {}
            for r in dated_file_batches(feed_file_names(self.inputs)).filter("batch_dt is not null").collect():
                found.setdefault(r["batch_dt"], []).append(r["file_name"])
            self._files = found
        return self._files

    def batch_dates(self) -> list[dt.date]:
        """Every usable batch date, ascending (never in listing order)."""
        return sorted(self.files_by_date())

    # ---- one date --------------------------------------------------------
    def stage(self, batch_dt: dt.date, state: LoadState) -> Staged:
        # file names, unlike the date computed from them, can be pushed down to the scan
        on = F.col("file_name").isin(self.waiting_files(batch_dt, state))
        extracts = {}
        for spec in SOURCE_DIMENSIONS:
            src = self.inputs.source(SOURCE_TABLE[spec.name])
            extracts[spec.name] = incremental_extract(src, spec, batch_dt, state.marks.get(spec.name))
        return Staged(
            batch_dt=batch_dt,
            transactions=self.txn.filter(on),
            terminals=self.terminal_rows.filter(on).drop("file_name", "batch_dt"),
            blacklist=self.blacklist_rows.filter(on).select("passport_num", "entry_dt"),
            extracts=extracts,
        )

    def merged(self, staged: Staged, state: LoadState) -> dict[str, DataFrame]:
        """Every table merged with this date's staged rows, not yet written.

        Files that arrive after a later date was loaded only add terminals and
        passports still unknown; what the later date said stays.
        """
        d = staged.batch_dt
        newest = max([d, *(done for done, _ in state.committed)])
        if d < newest:
            d = newest
            terminals = self.read_table(scd1_table(TERMINALS), state).select("terminal_id")
            listed = self.read_table("blacklist", state)
            staged = replace(staged, terminals=staged.terminals.join(terminals, "terminal_id", "left_anti"))
            added = staged.blacklist.join(listed.select("passport_num"), "passport_num", "left_anti")
            blacklist = listed.unionByName(added)
        else:
            blacklist = blacklist_refresh(self.read_table("blacklist", state), staged.blacklist)
        out: dict[str, DataFrame] = {}
        for spec in ALL_DIMENSIONS:
            rows = staged.terminals if spec is TERMINALS else staged.extracts[spec.name]
            out[scd1_table(spec)] = scd1_merge(self.read_table(scd1_table(spec), state), rows, spec, d)
            out[scd2_table(spec)] = scd2_merge(self.read_table(scd2_table(spec), state), rows, spec, d)
        out["blacklist"] = blacklist
        return out

    def judge(self, staged: Staged, known: DataFrame | None, state: LoadState) -> list[str]:
        """All reasons against a date, in the order of ``REASONS``; none if it passes.

        Most were foreseen. Left are terminals that only files of earlier dates of this load
        hold, and facts that conflict with ``known``, those stored and delivered again. Neither
        needs a look before a date of this load has passed or facts were stored.
        """
        d, seen = staged.batch_dt, self._foreseen
        found = set(seen.reasons.get(d, ()))

        def since_mark(changes: dict[tuple[str, dt.date], dt.datetime], name: str) -> bool:
            mark = state.marks.get(name)
            return (name, d) in changes and (mark is None or changes[name, d] > mark)

        if any(since_mark(seen.unknown, spec.name) for spec in SOURCE_DIMENSIONS):
            found.add("unknown_reference")
        checks = {}
        if d in seen.other_terminals and "unknown_reference" not in found:
            key = TERMINALS.key
            keys = self.read_table(scd1_table(TERMINALS), state).select(key).unionByName(staged.terminals.select(key))
            checks["unknown_reference"] = check_foreign_key(staged.transactions, "terminal", keys, key)
        if known is not None:
            checks["conflicting_fact"] = conflicting_facts(known, staged.transactions)
        if checks:
            rows = [df.limit(1).select(F.lit(reason).alias("reason")) for reason, df in checks.items()]
            found |= {r["reason"] for r in reduce(DataFrame.unionByName, rows).collect()}
        return [r for r in REASONS if r in found]

    def changed(self, batch_dt: dt.date, state: LoadState) -> dict[str, dt.datetime | None]:
        """Tables a date has staged rows for, each with the last change among them (NULL for feeds)."""
        out = {name: None for name, d in self._foreseen.delivered if d == batch_dt}
        for spec in SOURCE_DIMENSIONS:
            last, mark = self._foreseen.changes.get((spec.name, batch_dt)), state.marks.get(spec.name)
            if last is not None and (mark is None or last > mark):
                out[spec.name] = last
        return out

    def _write_log(
        self,
        batch_dt: dt.date,
        run: str,
        files: list[str],
        state: LoadState,
        replaced: list[str] | None = None,
        back_to: int | None = None,
    ) -> None:
        """Log how ``batch_dt`` was judged, merged files or files taken back, and commit it unless ``state`` is held.

        ``state`` is the state after it.
        """
        judged = state.judged.get(batch_dt, (None, None))
        row = [(*judged, state.marks, state.tables, files, state.judgements, replaced, back_to)]
        schema = T.StructType(LOG_SCHEMA.fields[:-2])
        self.spark.createDataFrame(row, schema).coalesce(1).write.parquet(
            self.path("batch_log", f"batch_dt={batch_dt.isoformat()}", f"run={run}")
        )
        if not state.held:
            self._commit(state.judgements, [(batch_dt, run)])

    def _commit(self, number: int, log_rows: list[tuple[dt.date, str]]) -> None:
        """Make log rows visible, all at once; ``number`` is that of the first."""
        names = "\n".join(f"{d.isoformat()}/{run}" for d, run in log_rows)
        if not create_once(self.spark, self.path("commits", f"{number:09d}"), names):
            raise CommitRefused(f"another load has committed since {log_rows[0][0]} was read")

    def run_date(
        self,
        batch_dt: dt.date,
        state: LoadState,
        run: str,
        interrupt: Callable[[dt.date, str], None] | None = None,
    ) -> tuple[BatchResult, LoadState]:
        """Stage, validate and, when the date passes, write it and its report.

        ``interrupt`` is called with the date and a table's name right before
        that table is written; what it raises stops the load there.
        """
        staged = self.stage(batch_dt, state)
        if not state.committed:
            return self._run_staged(staged, None, state, run, interrupt)
        # stored facts are read once a date; only the few delivered again are kept
        known = stored_again(self.read_facts(state), staged.transactions).persist()
        try:
            return self._run_staged(staged, known, state, run, interrupt)
        finally:
            known.unpersist()

    def _run_staged(
        self,
        staged: Staged,
        known: DataFrame | None,
        state: LoadState,
        run: str,
        interrupt: Callable[[dt.date, str], None] | None,
    ) -> tuple[BatchResult, LoadState]:
        batch_dt = staged.batch_dt
        files = self.waiting_files(batch_dt, state)
        reasons = self.judge(staged, known, state)
        if reasons:
            new_state = state.after(batch_dt, False, reasons, files)
            self._write_log(batch_dt, run, files, new_state)
            return BatchResult(batch_dt, False, reasons), new_state

        def step(name: str) -> None:
            if interrupt is not None:
                interrupt(batch_dt, name)

        changed = self.changed(batch_dt, state)
        merged = {name: df for name, df in self.merged(staged, state).items() if name.split("_", 1)[-1] in changed}
        tables = dict(state.tables)
        jobs = {}
        for name, df in merged.items():
            path = self.path("dims", name, f"batch_dt={batch_dt.isoformat()}", f"run={run}")
            jobs[name] = lambda df=df, path=path: df.write.parquet(path)
            tables[name] = path
        known = self.read_facts(state) if known is None else known
        new_facts = append_facts(known, staged.transactions, batch_dt)
        jobs["facts"] = lambda: (
            new_facts.withColumn("trans_day", F.to_date("trans_date"))
            .withColumn("run", F.lit(run))
            .write.mode("append")
            .partitionBy("trans_day", "batch_dt", "run")
            .parquet(self.path("facts"))
        )

        def write(name: str) -> None:
            step(name)
            jobs[name]()

        write_all({name: (lambda name=name: write(name)) for name in jobs})
        visible = state.committed + [(batch_dt, run)]
        after = replace(state, tables=tables, committed=visible)
        one = dt.timedelta(days=1)
        facts = self.read_facts(after, days=(batch_dt - one, batch_dt + one))
        enriched = enrich_transactions(
            facts,
            self.read_table(scd1_table(CARDS), after),
            self.read_table(scd1_table(ACCOUNTS), after),
            self.read_table(scd1_table(CLIENTS), after),
            self.read_table(scd1_table(TERMINALS), after),
        )
        hits = report_hits(enriched, facts, self.read_table("blacklist", after), batch_dt)
        # a transaction is only ever reported from the day before it to the day after
        added = new_report_rows(hits, self.read_report(state, since=batch_dt - 2 * one), batch_dt)
        (
            added.withColumn("run", F.lit(run))
            .write.mode("append")
            .partitionBy("report_dt", "run")
            .parquet(self.path("report"))
        )
        step("log")
        marks = state.marks | {name: last for name, last in changed.items() if last is not None}
        new_state = state.after(batch_dt, True, [], files, marks=marks, tables=tables, committed=visible)
        self._write_log(batch_dt, run, files, new_state)
        return BatchResult(batch_dt, True, []), new_state

    # ---- all dates -------------------------------------------------------
    def replay(
        self,
        interrupt: Callable[[dt.date, str], None] | None = None,
        committed: Callable[[dt.date, LoadState], None] | None = None,
    ) -> list[BatchResult]:
        """Run every batch date with files not yet judged, oldest first, resuming from the log.

        A date whose files were all judged is left alone. New files of a failed
        date are judged together with its earlier ones; new files of a loaded date
        are added to it. ``committed`` is called after each stored date with the state
        it left. Raises ``CommitRefused`` if another load gets ahead.
        """
        return self._load_from(self.recorded_state(), new_run_id(), interrupt, committed)

    def _load_from(
        self,
        state: LoadState,
        run: str,
        interrupt: Callable[[dt.date, str], None] | None,
        committed: Callable[[dt.date, LoadState], None] | None = None,
    ) -> list[BatchResult]:
        results = []
        settled = state.seen | state.dropped
        pending = [d for d in self.batch_dates() if not settled.issuperset(self.files_by_date()[d])]
        if pending:
            self._foreseen = self.foresee(pending, state)
        for d in pending:
            res, state = self.run_date(d, state, run, interrupt)
            results.append(res)
            if res.passed and committed is not None:
                committed(d, state)
        return results

    def take_back(
        self, batch_dt: dt.date, interrupt: Callable[[dt.date, str], None] | None = None
    ) -> list[BatchResult]:
        """Undo a loaded date as if the files it was judged with had never come; returns the dates loaded again.

        The load goes back to the state before the date was first judged. From
        there it runs every date judged since, and files that still wait, so the feeds
        must hold all of these; otherwise it raises ``ValueError``. Readers see
        none of it before the commit at its end, and earlier dates' report rows stay.
        A file taken back is never loaded again under its name: deliver the right rows
        under another one. If ``batch_dt`` isn't loaded, nothing changes.
        """
        rows, dropped, last = self._history()
        own = [r for r in rows if r["batch_dt"] == batch_dt and r["replaced"] is None]
        if not any(r["passed"] for r in own):
            return []
        wrong = {f for r in own for f in r["files"]}
        undone = [r for r in rows if r["seq"] >= own[0]["seq"]]
        delivered = {f for files in self.files_by_date().values() for f in files}
        missing = {f for r in undone for f in r["files"]} - wrong - delivered
        if missing:
            raise ValueError(f"later dates can't be loaded again without {sorted(missing)}")
        earlier = rows[: len(rows) - len(undone)]
        state = replace(self._state_after(earlier), dropped=dropped | wrong, judgements=last + 1, held=True)
        undo, run = new_run_id(), new_run_id()
        self._write_log(batch_dt, undo, sorted(wrong), state, back_to=own[0]["seq"] - 1)
        results = self._load_from(state, run, interrupt)
        self._commit(last + 1, [(batch_dt, undo), *((r.batch_dt, run) for r in results)])
        return results

    # ---- small files -----------------------------------------------------
    def stored_days(self, state: LoadState) -> DataFrame:
        """Rows, data files, bytes and folders of each day of facts and report."""
        parts = []
        for table, (_, _, day) in DAILY_TABLES.items():
            if not state.committed or not path_exists(self.spark, self.path(DAILY_TABLES[table][0])):
                continue
            rows = self._visible_rows(table, state)
            files = rows.groupBy(F.col(day).alias("day"), "_folder", F.col("_metadata.file_path").alias("path")).agg(
                F.count(F.lit(1)).alias("n"), F.max("_metadata.file_size").alias("size")
            )
            parts.append(
                files.groupBy(F.lit(table).alias("table_name"), "day").agg(
                    F.sum("n").alias("n_rows"),
                    F.count(F.lit(1)).alias("n_files"),
                    F.sum("size").alias("n_bytes"),
                    F.collect_set("_folder").alias("folders"),
                )
            )
        empty = "table_name string, day date, n_rows long, n_files long, n_bytes long, folders array<string>"
        return reduce(DataFrame.unionByName, parts, self.spark.createDataFrame([], empty))

    def compact(self, file_bytes: int = FILE_BYTES) -> DataFrame:
        """Merge the files of each day of facts and report into as few as ``file_bytes`` allows.

        Returns ``table_name, day, n_rows, files_before, files_after``, one row per day.
        All merged files become visible at once; a day merged before is only
        touched again after a load has added files to it.
        """
        state = self.recorded_state()
        run = new_run_id()
        # a row per table and calendar day
        before = self.stored_days(state).collect()
        todo: dict[str, list] = {}
        for r in before:
            pieces = -(-r["n_bytes"] // file_bytes)
            merged_before = len(r["folders"]) == 1 and r["folders"][0].rsplit("/", 1)[-1] in state.merges
            if r["n_files"] > pieces and not merged_before:
                todo.setdefault(r["table_name"], []).append((r["day"], pieces, r["folders"]))
        if todo:
            newest = max(d for d, _ in state.committed)
            write_all({t: (lambda t=t, days=days: self._merge_days(t, days, state, run, newest)) for t, days in todo.items()})
            replaced = sorted(f for days in todo.values() for _, _, folders in days for f in folders)
            state = state.after_merge(run, replaced)
            self._write_log(newest, run, [], state, replaced)
        after = {(r["table_name"], r["day"]): r["n_files"] for r in (self.stored_days(state).collect() if todo else before)}
        rows = [(r["table_name"], r["day"], r["n_rows"], r["n_files"], after[r["table_name"], r["day"]]) for r in before]
        return self.spark.createDataFrame(
            rows, "table_name string, day date, n_rows long, files_before long, files_after long"
        )

    def _merge_days(self, table: str, days: list, state: LoadState, run: str, newest: dt.date) -> None:
        """Write the visible rows of some days anew, each day in its number of pieces."""
        name, schema, day = DAILY_TABLES[table]
        pieces = self.spark.createDataFrame([(d, n) for d, n, _ in days], "_day date, _pieces long")
        rows = self._visible_rows(table, state)
        rows = rows.join(F.broadcast(pieces), F.col(day).eqNullSafe(F.col("_day")))
        partitions = [day, "run"]
        if table == "transactions":
            partitions = [day, "batch_dt", "run"]
            rows = rows.withColumns({"merged_from": F.coalesce("merged_from", "batch_dt"), "batch_dt": F.lit(newest)})
        piece = F.pmod(F.xxhash64("trans_id"), "_pieces").alias("_piece")
        (
            rows.withColumn("run", F.lit(run))
            .select(*[f.name for f in schema.fields], piece)
            .repartition(day, "_piece")
            .drop("_piece")
            .write.mode("append")
            .partitionBy(*partitions)
            .parquet(self.path(name))
        )

    # ---- final tables ----------------------------------------------------
    def state(self) -> LoadState:
        return self.recorded_state()

    def table(self, name: str) -> DataFrame:
        return self.read_table(name, self.recorded_state())

    def facts(self) -> DataFrame:
        return self.read_facts(self.recorded_state())

    def report(self) -> DataFrame:
        return self.read_report(self.recorded_state())

    def batch_log(self) -> DataFrame:
        """The last judgement of every date: ``batch_dt, passed, reasons``."""
        judged = [(d, *judgement) for d, judgement in self.recorded_state().judged.items()]
        return self.spark.createDataFrame(judged, "batch_dt date, passed boolean, reasons array<string>")

    def validation(self) -> DataFrame:
        """One row per judged date and reason; a passing date has reason NULL."""
        log = self.batch_log()
        return log.select(
            "batch_dt",
            "passed",
            F.explode_outer(F.when(F.size("reasons") > 0, F.col("reasons"))).alias("reason"),
        )
