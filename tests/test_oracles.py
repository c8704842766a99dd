"""Jobs compared with their reference SQL, run by DuckDB over the sample tables."""

import os

import duckdb
import pytest

from kestrel.oracles import ORACLE_SQL
from kestrel.plans import jobs

TABLES = ["txn_feed", "terminal_feed", "blacklist_feed", "bank_clients", "bank_accounts", "bank_cards"]


def _rows(records):
    def norm(v):
        if isinstance(v, float):
            return round(v, 6)
        return str(v) if v is not None else None

    return sorted((tuple(norm(v) for v in r) for r in records), key=lambda t: tuple("" if x is None else x for x in t))


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, sample_folder, name):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sample_folder, t + '.parquet')}')")
    expected = con.execute(ORACLE_SQL[name]).fetchall()
    got = getattr(jobs, name)(spark, sample_folder).collect()
    assert _rows(got) == _rows(expected)
