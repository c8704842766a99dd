"""Intermediate tables shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the cluster's shared folder and read it back.

    The table survives lost executors, cuts the plan's lineage and lets later
    steps see one fixed state of the rows. It stays in the shared folder, which
    the cluster cleans like any other checkpoint.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python at most ``rows`` rows at once in jobs run meanwhile, for rows that can be very long."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def fold(doc_id: Column | str, parts: int) -> Column:
    """Stable fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % parts


def whole_vectors(vectors: DataFrame, scale: int, most: int) -> DataFrame:
    """``vectors`` with ``vector``, its ``embedding`` scaled and rounded down to whole numbers within ``most``.

    Rows whose embedding is null or holds null or non-finite components are left out.
    """
    finite = "embedding is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    whole = F.transform(
        F.col("embedding").cast("array<double>"),
        lambda x: F.floor(F.greatest(F.least(x * scale, F.lit(float(most))), F.lit(float(-most)))).cast("int"),
    )
    return vectors.filter(finite).withColumn("vector", whole)
