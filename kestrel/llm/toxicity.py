"""Toxicity scores from character n-grams.

A document is the set of its character 3-, 4- and 5-grams (lower case, white
space as one space), hashed into 2**20 buckets. Each bucket is scaled by its
naive Bayes log-count ratio between toxic and clean documents, and a logistic
regression on the scaled features gives the score. Only the buckets whose
ratio stands out most from noise enter the regression, which keeps the model
small and long clean documents from piling up weak evidence.

Training reads at most ``max_rows`` labelled documents. Scoring is one pass
over the documents without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.linear import fit_sparse, sigmoid

BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Bucket weights (ratio times regression weight) and the intercept."""

    buckets: np.ndarray
    weights: np.ndarray
    bias: float


def ngram_buckets(text: str | None) -> np.ndarray:
    """Bucket of every 3-, 4- and 5-gram of the text, repeats included."""
    chars = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "replace"), np.uint32)
    chars = np.where(chars <= 32, np.uint32(32), chars)
    prime, found = np.uint32(0x01000193), []
    grams = (chars[:-1] * prime) ^ chars[1:]
    for n in (3, 4, 5):
        if len(grams) < 2:
            break
        grams = (grams[:-1] * prime) ^ chars[n - 1 :]
        mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n)
        found.append(mixed >> np.uint32(32 - BITS))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text, y`` of at most ``max_rows`` labelled documents, chosen by a hash of their id.

    The chosen ids are few by construction, so they are broadcast and the
    documents are read without a shuffle.
    """
    chosen = (
        labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("y"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "y")


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_features: int = 1_024
) -> ToxicityModel:
    """Fit on ``documents(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Null labels are left out and null texts count as empty. Without both
    classes among the labels the model gives every text the share of toxic
    labels, or 0 if there are none.
    """
    tasks = 8
    sample = labelled_sample(documents, labels, "toxic", max_rows).repartition(tasks).persist()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, rows = np.zeros((2, 1 << BITS), np.int32), [0, 0]
        for batch in batches:
            for text, y in zip(batch["text"], batch["y"], strict=True):
                seen[y][np.unique(ngram_buckets(text))] += 1
                rows[y] += 1
        if sum(rows):
            used = np.flatnonzero(seen.sum(axis=0) > 1).astype(np.int32)
            yield pd.DataFrame(
                {
                    "clean": [rows[0]],
                    "toxic": [rows[1]],
                    "used": [used.tobytes()],
                    "seen": [seen[:, used].tobytes()],
                }
            )

    seen, rows = np.zeros((2, 1 << BITS)), np.zeros(2)
    for r in sample.mapInPandas(count, "clean long, toxic long, used binary, seen binary").toLocalIterator():
        used = np.frombuffer(r["used"], np.int32)
        seen[:, used] += np.frombuffer(r["seen"], np.int32).reshape(2, -1)
        rows += (r["clean"], r["toxic"])
    if not rows.all():
        sample.unpersist()
        odds = np.log((rows[1] + 1e-6) / (rows[0] + 1e-6)) if rows.any() else -30.0
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(odds))

    ratio = np.log((seen[1] + 0.5) / (rows[1] + 1)) - np.log((seen[0] + 0.5) / (rows[0] + 1))
    stands_out = np.abs(ratio) / np.sqrt(1 / (seen[1] + 0.5) + 1 / (seen[0] + 0.5))
    stands_out[seen.sum(axis=0) < 3] = 0
    chosen = np.sort(np.argsort(-stands_out, kind="stable")[:max_features])
    place = np.full(1 << BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen))

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held = [np.unique(p[p >= 0]).tobytes() for p in (place[ngram_buckets(t)] for t in batch["text"])]
            yield pd.DataFrame({"y": batch["y"], "held": held})

    index, sizes, y = [], [], []
    for r in sample.mapInPandas(features, "y int, held binary").toLocalIterator():
        index.append(np.frombuffer(r["held"], np.int32))
        sizes.append(len(index[-1]))
        y.append(r["y"])
    sample.unpersist()
    starts = np.concatenate([[0], np.cumsum(sizes)])
    scale = ratio[chosen]
    weights, bias = fit_sparse(np.concatenate(index), starts, scale, np.array(y, float))
    return ToxicityModel(chosen, weights * scale, bias)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1, higher for likelier toxic; a null text scores as an empty one."""

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.zeros(1 << BITS)
        table[model.buckets] = model.weights
        used = table != 0
        for batch in texts:
            out = np.empty(len(batch))
            for i, t in enumerate(batch):
                held = ngram_buckets(t)
                out[i] = table[np.unique(held[used[held]])].sum()
            yield pd.Series(sigmoid(out + model.bias))

    return score(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row of ``documents``, in one pass over whole texts."""
    return documents.select("doc_id", toxicity(F.col("text"), model).alias("score"))
