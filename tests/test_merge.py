"""Dimension merges on small rows built here."""

import datetime as dt

from kestrel.operators.merge import scd1_merge, scd2_merge
from kestrel.schemas import CARDS, dimension_schema, history_schema

D = dt.date(2024, 3, 10)
T0 = dt.datetime(2024, 1, 1)


def test_scd1_and_scd2_cases(spark):
    current = spark.createDataFrame(
        [("C1", "A1", T0, None), ("C2", "A2", T0, None), ("C3", "A3", T0, None), ("C4", None, T0, None)],
        dimension_schema(CARDS),
    )
    history = spark.createDataFrame(
        [(c, a, t, u, dt.date(9999, 12, 31), True) for c, a, t, u in current.collect()], history_schema(CARDS)
    )
    noon = dt.datetime(2024, 3, 10, 12)
    staged = spark.createDataFrame(
        [
            ("C1", "A9", T0, noon),  # tracked change
            ("C2", None, T0, noon),  # change to NULL
            ("C3", "A3", T0, noon),  # only the stamp changes
            ("C4", None, T0, noon),  # NULL equals NULL
            ("C5", "A5", noon, None),  # new key
        ],
        dimension_schema(CARDS),
    )
    s1 = {r["card_num"]: r for r in scd1_merge(current, staged, CARDS, D).collect()}
    assert s1["C1"]["account_num"] == "A9" and s1["C1"]["update_dt"] == dt.datetime(2024, 3, 10)
    assert s1["C1"]["create_dt"] == T0
    assert s1["C2"]["account_num"] is None and s1["C2"]["update_dt"] == dt.datetime(2024, 3, 10)
    assert s1["C3"]["update_dt"] is None and s1["C4"]["update_dt"] is None
    assert s1["C5"]["create_dt"] == noon and s1["C5"]["update_dt"] is None

    s2 = scd2_merge(history, staged, CARDS, D).collect()
    by_key = {}
    for r in s2:
        by_key.setdefault(r["card_num"], []).append(r)
    assert len(by_key["C1"]) == 2 and len(by_key["C2"]) == 2
    closed = [r for r in by_key["C1"] if not r["is_current"]][0]
    assert closed["effective_to"] == dt.date(2024, 3, 9) and closed["account_num"] == "A1"
    opened = [r for r in by_key["C2"] if r["is_current"]][0]
    assert opened["account_num"] is None and opened["update_dt"] == noon
    assert len(by_key["C3"]) == 1 and len(by_key["C4"]) == 1 and len(by_key["C5"]) == 1
    assert all(sum(r["is_current"] for r in v) == 1 for v in by_key.values())
    assert scd2_merge(history, staged.limit(0), CARDS, D).count() == history.count()
