"""Corpus jobs over a folder of Parquet tables, each a function of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.byte_pairs import decode, encode, read_ranks
from kestrel.llm.centroids import cluster_vectors
from kestrel.llm.context_tree import score_texts
from kestrel.llm.hard_negatives import mine
from kestrel.llm.mixture_packing import pack_mixture
from kestrel.llm.near_duplicates import duplicate_classes
from kestrel.llm.neighbours import nearest
from kestrel.llm.page_text import extract_pages
from kestrel.llm.quality_views import fit_quality, score_quality
from kestrel.llm.rule_votes import judge
from kestrel.llm.shards import assign_shards
from kestrel.llm.tables import fold
from kestrel.llm.token_ids import read_vocabulary
from kestrel.llm.token_matrices import pack_rows
from kestrel.llm.toxicity import fit_toxicity, score_toxicity


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from training."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_toxicity(documents, labels.filter(fold("doc_id", 5) != 0))
    return score_toxicity(documents, model).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document into token ids and decode them again, as digests of both."""
    ranks = read_ranks()
    documents = table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode(documents, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        "ids",
    )
    return decode(encoded, ranks).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Code lengths of all documents under a context tree; a tenth of the ids is held out."""
    held_out = fold("doc_id", 10) == 0
    scored = score_texts(table(spark, folder, "documents"), ~held_out)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def main_text_of_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract_pages(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def rule_vote_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the quality rules on every document, with the counts behind it."""
    return judge(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality",
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return duplicate_classes(table(spark, folder, "documents"))


def packed_token_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of a packed token-id matrix."""
    return pack_rows(table(spark, folder, "documents"), read_vocabulary())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def mixture_packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies when all windows hold the corpus's mixture of sources."""
    return pack_mixture(table(spark, folder, "documents"), read_vocabulary()).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by text and page views; a fifth of the ids is held out from training."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    model = fit_quality(documents, labels.filter(fold("doc_id", 5) != 0))
    return score_quality(documents, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text_score", "page_score", "score", (F.col("score") >= 0.5).alias("kept")
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size, equal texts together."""
    return assign_shards(table(spark, folder, "documents"), 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every hundredth vector; every seventh row's label is moved on by one first."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine(table(spark, folder, "embeddings").withColumn("label", label))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Eight clusters of the vectors with 64 components, after ten rounds."""
    return cluster_vectors(table(spark, folder, "embeddings"))
