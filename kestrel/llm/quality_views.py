"""Document quality by co-training two views.

One classifier sees only the text's content: how letters, capitals, digits,
spaces, punctuation and symbols follow each other, and how varied the words
are. The other sees only what is known about the page: its source, language,
size and line layout. Both start from the labelled documents. In each round,
either view labels the unlabelled documents it is surest about and hands them
to the other, which learns from them. Finally both are calibrated on labelled
documents that neither has seen, and the calibrated log odds are combined.

Training reads at most ``max_labelled`` labelled and ``max_unlabelled`` other
documents. Scoring is one pass over whole texts without a shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.linear import fit_dense, sigmoid

_KINDS = 6
_TEXT_SIZE, _SOURCES, _LANGUAGES = _KINDS**3 + 4, 32, 8
_PAGE_SIZE = _SOURCES + _LANGUAGES + 5


def _kind_table() -> np.ndarray:
    """Kind of each code point below 256: 0 small letter, 1 capital, 2 digit, 3 space, 4 punctuation, 5 symbol."""
    table = np.zeros(256, np.int64)
    for code in range(256):
        char = chr(code)
        if char.isspace():
            table[code] = 3
        elif char.isdigit():
            table[code] = 2
        elif char in ".,;:?'\"()-":
            table[code] = 4
        elif char.isalpha():
            table[code] = int(char.isupper())
        else:
            table[code] = 5
    return table


_KIND = _kind_table()


def text_view(text: str | None) -> np.ndarray:
    text = text or ""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    kinds = _KIND[np.minimum(codes, 255)]
    out = np.zeros(_TEXT_SIZE, np.float32)
    if len(kinds) >= 3:
        runs = (kinds[:-2] * _KINDS + kinds[1:-1]) * _KINDS + kinds[2:]
        out[: _KINDS**3] = np.sqrt(np.bincount(runs, minlength=_KINDS**3) / len(runs))
    words = text.split()
    if words:
        pairs = len(set(zip(words, words[1:], strict=False)))
        out[-4:] = (
            len(set(words)) / len(words),
            pairs / max(len(words) - 1, 1),
            min(len(text) / len(words), 20) / 10,
            np.log1p(len(words)) / 10,
        )
    return out


def page_view(text: str | None, source: str | None, lang: str | None, size: float | None) -> np.ndarray:
    text = text or ""
    out = np.zeros(_PAGE_SIZE, np.float32)
    out[zlib.crc32((source or "").encode()) % _SOURCES] = 1
    out[_SOURCES + zlib.crc32((lang or "").encode()) % _LANGUAGES] = 1
    size = len(text) if size is None or size != size else max(float(size), 0)
    lines = text.split("\n")
    long = [len(x) for x in lines]
    out[-5:] = (
        np.log1p(size) / 10,
        (np.log1p(size) / 10) ** 2,
        np.log1p(len(lines)) / 5,
        np.log1p(len(text) / len(lines)) / 8,
        np.log1p(max(long) - min(long)) / 8,
    )
    return out


@dataclass(frozen=True)
class QualityModel:
    """Weights and bias of the text view, of the page view, and of both views' log odds."""

    text: tuple[np.ndarray, float]
    page: tuple[np.ndarray, float]
    both: tuple[np.ndarray, float]

    def scores(self, text: np.ndarray, page: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by text, by page and by both."""
        odds = np.column_stack([text @ self.text[0] + self.text[1], page @ self.page[0] + self.page[1]])
        return sigmoid(odds[:, 0]), sigmoid(odds[:, 1]), sigmoid(odds @ self.both[0] + self.both[1])


def _calibrated(model: tuple[np.ndarray, float], x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    slope, shift = fit_dense((x @ model[0] + model[1])[:, None], y, l2=1e-3)
    return model[0] * slope[0], model[1] * slope[0] + shift


def co_train(
    text: np.ndarray, page: np.ndarray, y: np.ndarray, pool_text: np.ndarray, pool_page: np.ndarray, rounds: int = 4
) -> QualityModel:
    """Train on labelled rows ``y`` (0 or 1) and an unlabelled pool, given the features of both views."""
    held = np.arange(len(y)) % 5 == 0
    views, pools = (text, page), (pool_text, pool_page)
    share = y[~held].mean()
    label = [np.full(len(pool_text), -1), np.full(len(pool_text), -1)]

    def fit(v: int) -> tuple[np.ndarray, float]:
        given = label[v] >= 0
        x = np.vstack([views[v][~held], pools[v][given]])
        target = np.r_[y[~held], label[v][given]].astype(float)
        weight = np.r_[np.ones((~held).sum()), np.full(given.sum(), 0.5)]
        return fit_dense(x, target, weight, l2=1e-4, steps=12)

    models = [fit(0), fit(1)]
    for _ in range(rounds if len(pool_text) else 0):
        for v in (0, 1):
            other = 1 - v
            sure = pools[v] @ models[v][0] + models[v][1]
            free = np.flatnonzero(label[other] < 0)
            free = free[np.argsort(sure[free], kind="stable")]
            step = len(pool_text) // 10
            bad, good = free[: int(step * (1 - share))], free[len(free) - int(step * share) :]
            label[other][bad[sigmoid(sure[bad]) < 0.05]] = 0
            label[other][good[sigmoid(sure[good]) > 0.95]] = 1
        models = [fit(0), fit(1)]
    models = [_calibrated(m, x[held], y[held]) for m, x in zip(models, views, strict=True)]
    odds = np.column_stack([x[held] @ m[0] + m[1] for m, x in zip(models, views, strict=True)])
    return QualityModel(models[0], models[1], fit_dense(odds, y[held], l2=1e-3))


def _views(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    text = [text_view(t) for t in rows["text"]]
    page = [page_view(*r) for r in zip(rows["text"], rows["source"], rows["lang"], rows["n_chars"], strict=True)]
    return np.array(text, np.float32).reshape(-1, _TEXT_SIZE), np.array(page, np.float32).reshape(-1, _PAGE_SIZE)


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_labelled: int = 10_000, max_unlabelled: int = 10_000
) -> QualityModel:
    """Fit on ``documents(doc_id, text, source, lang, n_chars)`` and ``labels(doc_id, quality)``.

    Null labels are left out. Without at least ten labels of both classes
    every document is taken to be as good as the share of good labels, or good
    if there are no labels.
    """
    ids = documents.select("doc_id").filter("doc_id is not null").distinct()
    labelled = labels.filter("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("int").alias("y"))
    order = (F.xxhash64("doc_id"), F.col("doc_id"))
    chosen = ids.join(labelled, "doc_id").orderBy(*order).limit(max_labelled)
    pool = ids.join(labelled, "doc_id", "left_anti").orderBy(*order).limit(max_unlabelled)
    sample = documents.select("doc_id", "text", "source", "lang", "n_chars").join(
        F.broadcast(chosen.unionByName(pool.withColumn("y", F.lit(-1)))), "doc_id"
    )

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text, page = _views(batch)
            yield pd.DataFrame(
                {"doc_id": batch["doc_id"], "y": batch["y"], "text": [x.tobytes() for x in text], "page": [x.tobytes() for x in page]}
            )

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = sorted(sample.mapInPandas(features, f"doc_id {kind}, y int, text binary, page binary").collect())
    y = np.array([r["y"] for r in rows], int)
    if min((y == 0).sum(), (y == 1).sum()) < 10:
        share = (y == 1).sum() / max((y >= 0).sum(), 1) if (y >= 0).any() else 1.0
        return QualityModel(
            (np.zeros(_TEXT_SIZE), 0.0), (np.zeros(_PAGE_SIZE), 0.0), (np.zeros(2), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
        )
    text = np.array([np.frombuffer(r["text"], np.float32) for r in rows])
    page = np.array([np.frombuffer(r["page"], np.float32) for r in rows])
    known = y >= 0
    return co_train(text[known], page[known], y[known], text[~known], page[~known])


def quality(model: QualityModel) -> Column:
    """Struct of ``text_score``, ``page_score`` and ``score``, each the probability of good quality.

    Reads the columns ``text, source, lang, n_chars``; any of them may be null.
    """

    @F.pandas_udf("text_score double, page_score double, score double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for columns in batches:
            rows = pd.concat(columns, axis=1, keys=["text", "source", "lang", "n_chars"])
            yield pd.DataFrame(dict(zip(("text_score", "page_score", "score"), model.scores(*_views(rows)), strict=True)))

    return score(F.col("text"), F.col("source"), F.col("lang"), F.col("n_chars").cast("double"))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id, text_score, page_score, score`` for every row of ``documents``."""
    return documents.select("doc_id", quality(model).alias("q")).select("doc_id", "q.*")
