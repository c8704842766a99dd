"""From raw documents to packed training windows.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, folder)`` and
returns what the next one reads: ``docs`` without the documents it rejects, in
the columns of the ``documents`` table. The last returns the packed pieces.
``run`` applies them all and writes a Parquet table after each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.mixture_packing import pack_mixture
from kestrel.llm.near_duplicates import duplicate_classes
from kestrel.llm.quality_views import fit_quality, quality
from kestrel.llm.tables import stored
from kestrel.llm.token_ids import read_vocabulary
from kestrel.llm.toxicity import fit_toxicity, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not."""
    model = fit_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(toxicity(F.col("text"), model) < 0.5)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that are likelier of poor quality than not."""
    model = fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.filter(quality(model)["score"] >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate class, and each of its texts once.

    Rows without an id are compared under temporary ids above all others, so
    that a document with an id is kept before its copies without one.
    """
    last = docs.agg(F.max("doc_id")).first()[0]
    above = F.lit(max(last or 0, 0) + 1)
    # Equal texts without an id get one temporary id, whatever order the rows come in.
    nameless = docs.filter("doc_id is null").select(F.coalesce("text", F.lit("")).alias("text")).distinct()
    nameless = stored(nameless.select("text", (above + F.monotonically_increasing_id()).alias("key")), "temporary-ids")
    if nameless.take(1):
        keyed = docs.filter("doc_id is not null").withColumn("key", F.col("doc_id").cast("long")).unionByName(
            docs.filter("doc_id is null")
            .withColumn("words", F.coalesce("text", F.lit("")))
            .join(nameless.withColumnRenamed("text", "words"), "words")
            .drop("words")
        )
    else:
        keyed = docs.withColumn("key", F.col("doc_id").cast("long"))
    copies = duplicate_classes(keyed.select(F.col("key").alias("doc_id"), "text")).filter("class_id != doc_id")
    kept = keyed.join(copies.select(F.col("doc_id").alias("key")), "key", "left_anti")
    repeated = kept.groupBy("key").count().filter("count > 1").select("key")
    once = kept.join(repeated, "key", "left_semi").dropDuplicates(["key", "text"])
    return kept.join(repeated, "key", "left_anti").unionByName(once).select(*docs.columns)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the remaining documents into windows of one mixture of sources."""
    return pack_mixture(docs, read_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
