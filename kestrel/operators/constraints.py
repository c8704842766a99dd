"""Key, reference and required-column checks, run before anything is written.

Parquet enforces none of these, so a batch is judged by these queries and
written only when all of them come back empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import OPEN_END


def check_primary_key(staged: DataFrame, key: str) -> DataFrame:
    """Key values that are NULL or held by more than one row: ``(key_value, n_rows)``.

    Identical repeated rows count as a violation. Counting is an aggregate
    with map-side combine, so a hot key costs one partial row per task.
    """
    return (
        staged.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("key_value").isNull() | (F.col("n_rows") > 1))
    )


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows whose non-NULL reference has no parent row; NULL references pass."""
    parents = parent.select(F.col(parent_key).alias("_ref")).distinct()
    return child.filter(F.col(column).isNotNull()).join(
        parents, F.col(column) == F.col("_ref"), "left_anti"
    )


def fill_history_defaults(history: DataFrame) -> DataFrame:
    """Give omitted history columns their defaults: open end and current."""
    out = history
    if "effective_to" not in out.columns:
        out = out.withColumn("effective_to", F.lit(OPEN_END))
    if "is_current" not in out.columns:
        out = out.withColumn("is_current", F.lit(True))
    return out


def check_required_columns(history: DataFrame, name: str, key: str, required: list[str]) -> DataFrame:
    """History rows with a NULL required column: ``(history, key_value, column)``."""
    filled = fill_history_defaults(history)
    checks = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull()
    )
    return filled.select(
        F.lit(name).alias("history"), F.col(key).alias("key_value"), F.explode(checks).alias("column")
    )
