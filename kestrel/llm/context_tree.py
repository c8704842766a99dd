"""Language-model scores by context-tree weighting over bytes.

A text is read as its words (ASCII letters in lower case), one space between
two words and a closing line end. Every byte is coded as eight binary choices.
For each choice the tree holds one node per context of 0 to ``DEPTH`` previous
bytes. A node's Krichevsky-Trofimov estimate and the estimates of its deeper
contexts are mixed with the weights that the training text gives them, so the
score is the code length under a mixture over all depths, without a smoothing
parameter to tune.

How the work is spread: documents are bundled into blocks of bounded size.
Each block lists its distinct byte runs and words with their training counts,
dealt into buckets by a hash. The counts are summed bucket by bucket, Spark
builds the tree level by level with grouped sums, and each block gets back
just the values for its own lists. The model therefore never has to fit into
one process, and a run or word that is in every text costs one entry per
block, not per text. Blocks and lists travel compressed.
"""

from __future__ import annotations

import io
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import stored

DEPTH = 5
BLOCK_CHARS = 12_000_000
_PART_CHARS = 2_000_000
_PAD = b"\n" * DEPTH


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").lower().split()


def _runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with its ``DEPTH`` predecessors as one number, and where each text's numbers start."""
    parts = [_PAD + b" ".join(words) + b"\n" for words in texts]
    sizes = np.array([len(p) for p in parts])
    letters = np.frombuffer(b"".join(parts), np.uint8)
    runs = np.zeros(max(len(letters) - DEPTH, 0), np.int64)
    for k in range(DEPTH + 1):
        runs <<= 8
        runs |= letters[k : len(letters) - DEPTH + k]
    starts = np.cumsum(sizes) - sizes
    real = np.ones(len(runs), bool)
    for k in range(DEPTH):
        crossing = starts[1:] - DEPTH + k
        real[crossing] = False
    return runs[real], starts - DEPTH * np.arange(len(parts))


class _Lookup:
    """Open-addressing table from distinct numbers to values, for whole arrays at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = max(4, int(len(keys) * 2).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.zeros(1 << self.bits)
        at = self._first(keys)
        while len(keys):
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]
            won = self.keys[at] == keys
            self.values[at[won]] = values[won]
            keys, values, at = keys[~won], values[~won], (at[~won] + 1) & ((1 << self.bits) - 1)

    def _first(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        at = self._first(keys)
        out = self.values[at]
        missed = np.flatnonzero(self.keys[at] != keys)
        at = at[missed]
        while len(missed):
            at = (at + 1) & ((1 << self.bits) - 1)
            out[missed] = self.values[at]
            wrong = self.keys[at] != keys[missed]
            missed, at = missed[wrong], at[wrong]
        return out


def _parts(texts: pd.Series):
    """The words of the texts, a few million characters at a time, to bound memory."""
    part, size = [], 0
    for text in texts:
        part.append(_words(text))
        size += len(text or "")
        if size > _PART_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs and their summed counts from those of several parts."""
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    runs, place = np.unique(np.concatenate([r for r, _ in found]), return_inverse=True)
    counts = np.bincount(place, weights=np.concatenate([n for _, n in found]), minlength=len(runs))
    return runs, counts.astype(np.int64)


def _count(docs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, Counter]:
    """A block's distinct runs in order, and its distinct words, with their counts in its training texts."""
    learn = docs["learn"].to_numpy(bool)
    words: Counter = Counter()
    found = []
    for part in _parts(docs["text"][learn]):
        for held in part:
            words.update(held)
        found.append(np.unique(_runs(part)[0], return_counts=True))
    for part in _parts(docs["text"][~learn]):
        for held in part:
            for word in held:
                if word not in words:
                    words[word] = 0
        other = np.unique(_runs(part)[0])
        found.append((other, np.zeros(len(other), np.int64)))
    return *_merged(found), words


def _pack(values: bytes | np.ndarray) -> bytes:
    """Compressed bytes; numbers are stored byte by byte of equal weight, which compresses better."""
    if not isinstance(values, bytes):
        values = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T).tobytes()
    return zstandard.ZstdCompressor(3).compress(values)


def _unpack(packed: bytes, kind: str | None = None):
    data = zstandard.ZstdDecompressor().decompress(packed)
    if kind is None:
        return data
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind)[:, 0]


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Whole documents as compressed blocks of about ``BLOCK_CHARS``, each with a number of its own."""
    number = TaskContext.get().partitionId() << 32
    held, size = [], 0

    def block() -> pa.RecordBatch:
        sink = io.BytesIO()
        with pa.ipc.new_stream(sink, held[0].schema) as out:
            for part in held:
                out.write_batch(part)
        return pa.RecordBatch.from_pydict(
            {"block": pa.array([number], pa.int64()), "docs": pa.array([_pack(sink.getvalue())], pa.binary())}
        )

    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            held.append(batch.slice(start, 200))
            size += held[-1].nbytes
            if size >= BLOCK_CHARS:
                yield block()
                number, held, size = number + 1, [], 0
    if held:
        yield block()


def _documents(packed: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(_unpack(packed)).read_pandas()


def _run_bucket(runs: np.ndarray, buckets: int) -> np.ndarray:
    return runs % 1_000_003 % buckets


def _dealt(words: Counter, buckets: int) -> list[list[bytes]]:
    dealt: list[list[bytes]] = [[] for _ in range(buckets)]
    for word in words:
        dealt[zlib.crc32(word) % buckets].append(word)
    for part in dealt:
        part.sort()
    return dealt


def _ask(blocks: DataFrame, buckets: int) -> DataFrame:
    """Each block's runs and words with their counts, one row per bucket."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block, packed in zip(batch["block"], batch["docs"], strict=True):
                runs, counts, words = _count(_documents(packed))
                place, dealt = _run_bucket(runs, buckets), _dealt(words, buckets)
                order = np.argsort(place, kind="stable")
                cuts = np.searchsorted(place[order], np.arange(1, buckets))
                yield pd.DataFrame(
                    {
                        "bucket": np.arange(buckets),
                        "block": block,
                        "runs": [_pack(x) for x in np.split(runs[order], cuts)],
                        "run_counts": [_pack(x) for x in np.split(counts[order], cuts)],
                        "words": [_pack(b" ".join(x)) for x in dealt],
                        "word_counts": [_pack(np.array([words[w] for w in x], np.int64)) for x in dealt],
                    }
                )

    return blocks.mapInPandas(
        ask, "bucket int, block long, runs binary, run_counts binary, words binary, word_counts binary"
    )


def _word_totals(asked: pd.DataFrame) -> Counter:
    totals: Counter = Counter()
    for words, counts in zip(asked["words"], asked["word_counts"], strict=True):
        for word, n in zip(_unpack(words).split(), _unpack(counts, "i8").tolist(), strict=True):
            totals[word] += n
    return totals


def _total(asked: pd.DataFrame) -> pd.DataFrame:
    """A bucket's runs with their counts over all blocks; two more rows count its words and known words."""
    runs, counts = _merged(
        [(_unpack(r, "i8"), _unpack(n, "i8")) for r, n in zip(asked["runs"], asked["run_counts"], strict=True)]
    )
    totals = _word_totals(asked)
    known = sum(n > 0 for n in totals.values())
    return pd.DataFrame({"run": np.r_[runs, -1, -2], "n": np.r_[counts, sum(totals.values()), known]})


def _answer(asked: pd.DataFrame, scores: pd.DataFrame) -> pd.DataFrame:
    """For each block, the values of what it asked of this bucket, in the order of its lists."""
    if asked.empty:
        return pd.DataFrame({"block": [], "bucket": [], "run_values": [], "word_values": []})
    table = _Lookup(scores["run"].to_numpy(np.int64), scores["log10_p"].to_numpy(float))
    totals = _word_totals(asked)
    held = [_unpack(w).split() for w in asked["words"]]
    return pd.DataFrame(
        {
            "block": asked["block"],
            "bucket": asked["bucket"],
            "run_values": [_pack(table[_unpack(r, "i8")].astype(np.float32)) for r in asked["runs"]],
            "word_values": [_pack(np.array([totals[w] for w in words], np.int64)) for words in held],
        }
    )


def _log_gamma(x: Column) -> Column:
    """Natural log of the gamma function for x > 0: Stirling's series at x + 6."""
    y = x + F.lit(6.0)
    below = x
    for k in range(1, 6):
        below = below * (x + F.lit(float(k)))
    series = 1 / (12 * y) - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y)
    return (y - 0.5) * F.log(y) - y + F.lit(0.5 * math.log(2 * math.pi)) + series - F.log(below)


def _log_sum(a: Column, b: Column) -> Column:
    return F.greatest(a, b) + F.log1p(F.exp(-F.abs(a - b)))


def run_scores(runs: DataFrame) -> DataFrame:
    """``run, log10_p`` from ``run, n``: the tree's log10 probability of each run's last byte.

    A node's key is its context bytes followed by the choice's place in the
    byte (1 to 255), so the node one byte shallower has the same key modulo a
    power of 256. Counts and weighted probabilities go up the tree by grouped
    sums, the mixture comes down it by joins.
    """
    step = F.explode(F.sequence(F.lit(0), F.lit(7))).alias("i")
    byte = F.col("run").bitwiseAND(255)
    choices = runs.select("run", "n", step).select(
        "run",
        "n",
        (
            F.expr("shiftleft(shiftright(run, 8), 8)")
            + F.expr("shiftleft(1, i)")
            + F.expr("shiftright(cast(run & 255 as int), 8 - i)")
        ).alias("node"),
        F.expr("shiftright(cast(run & 255 as int), 7 - i) & 1").alias("bit"),
        byte.alias("byte"),
    )
    tree, below = {}, None
    for depth in range(DEPTH, -1, -1):
        if below is None:
            ones = F.sum(F.when(F.col("bit") == 1, F.col("n")).otherwise(0)).alias("n1")
            zeros = F.sum(F.when(F.col("bit") == 0, F.col("n")).otherwise(0)).alias("n0")
            counts = choices.groupBy("node").agg(zeros, ones).withColumn("deeper", F.lit(None).cast("double"))
        else:
            up = below.select((F.col("node") % F.lit(256 ** (depth + 1))).alias("node"), "n0", "n1", "weighted")
            counts = up.groupBy("node").agg(
                F.sum("n0").alias("n0"), F.sum("n1").alias("n1"), F.sum("weighted").alias("deeper")
            )
        own = (
            _log_gamma(F.col("n0") + 0.5)
            + _log_gamma(F.col("n1") + 0.5)
            - _log_gamma(F.col("n0") + F.col("n1") + 1.0)
            - F.lit(math.log(math.pi))
        )
        half = F.lit(math.log(0.5))
        level = counts.withColumn("own", own)
        level = level.withColumn(
            "weighted", F.when(F.col("deeper").isNull(), F.col("own")).otherwise(_log_sum(F.col("own"), F.col("deeper")) + half)
        )
        below = tree[depth] = stored(level, f"context-depth-{depth}")

    estimate = (F.col("n1") + 0.5) / (F.col("n0") + F.col("n1") + 1.0)
    mixed = None
    for depth in range(DEPTH + 1):
        share = F.lit(1.0) if depth == DEPTH else F.exp(F.col("own") + math.log(0.5) - F.col("weighted"))
        level = tree[depth].select("node", share.alias("stop"), estimate.alias("kt"))
        if mixed is None:
            mixed = level.select("node", (F.col("stop") * F.col("kt")).alias("p1"), (1 - F.col("stop")).alias("rest"))
        else:
            upper = mixed.withColumnRenamed("node", "upper")
            mixed = level.join(upper, F.col("node") % F.lit(256**depth) == F.col("upper")).select(
                "node",
                (F.col("p1") + F.col("rest") * F.col("stop") * F.col("kt")).alias("p1"),
                (F.col("rest") * (1 - F.col("stop"))).alias("rest"),
            )
    taken = F.when(F.col("bit") == 1, F.col("p1")).otherwise(1 - F.col("p1"))
    return choices.join(mixed, "node").groupBy("run").agg(F.sum(F.log10(taken)).alias("log10_p"))


def _score_block(blocks: pd.DataFrame, answers: pd.DataFrame, buckets: int) -> pd.DataFrame:
    """Scores of a block's documents, given the values for its lists from every bucket."""
    docs = _documents(blocks["docs"].iloc[0])
    runs, _, words = _count(docs)
    place, dealt = _run_bucket(runs, buckets), _dealt(words, buckets)
    values, counts = np.zeros(len(runs)), {}
    for bucket, of_runs, of_words in zip(answers["bucket"], answers["run_values"], answers["word_values"], strict=True):
        values[place == bucket] = _unpack(of_runs, "f4")
        counts.update(zip(dealt[bucket], _unpack(of_words, "i8").tolist(), strict=True))
    table = _Lookup(runs, values)
    out = {"doc_id": docs["doc_id"], "n_tokens": [], "n_known": [], "log10_counts": []}
    scores = []
    for part in _parts(docs["text"]):
        for held in part:
            known = np.fromiter(map(counts.__getitem__, held), float, len(held))
            out["n_tokens"].append(len(held))
            out["n_known"].append(int((known > 0).sum()))
            out["log10_counts"].append(float(np.log10(known + 0.1).sum()))
        found, starts = _runs(part)
        scores.append(np.add.reduceat(table[found], starts))
    return pd.DataFrame(out | {"score": np.concatenate(scores)})


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """Score every text of ``documents(doc_id, text)``, learning from rows where ``learn`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. ``score`` is
    the tree's log10 probability of the text. ``base_score`` is that of a
    unigram word model with 0.1 added to each count; its tokens are the words
    and one end per text, of which ``n_known`` occur in training. A null text
    counts as empty: it has only its end. Repeated rows are scored each.
    """
    source = documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = stored(source.mapInArrow(_bundle, "block long, docs binary"), "text-blocks")
    ends = source.filter("learn").count()
    buckets = max(1, blocks.count())

    asked = stored(_ask(blocks, buckets), "block-lists")
    totals = stored(asked.groupBy("bucket").applyInPandas(_total, "run long, n long"), "run-counts")
    sums = {r["run"]: r["n"] for r in totals.filter("run < 0").groupBy("run").agg(F.sum("n").alias("n")).collect()}
    scores = run_scores(totals.filter("run >= 0")).withColumn("bucket", F.expr(f"cast(run % 1000003 % {buckets} as int)"))
    # Blocks are small when compressed but take seconds each, so the number of tasks follows their number.
    tasks = min(2 * buckets, 20_000)
    answers = (
        asked.drop("run_counts")
        .repartition(tasks, "bucket")
        .groupBy("bucket")
        .cogroup(scores.repartition(tasks, "bucket").groupBy("bucket"))
        .applyInPandas(_answer, "block long, bucket int, run_values binary, word_values binary")
    )
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    scored = (
        blocks.repartition(tasks, "block")
        .groupBy("block")
        .cogroup(answers.repartition(tasks, "block").groupBy("block"))
        .applyInPandas(
            lambda b, a: _score_block(b, a, buckets),
            f"doc_id {doc_id}, n_tokens long, n_known long, log10_counts double, score double",
        )
    )
    n, distinct = sums.get(-1, 0) + ends, sums.get(-2, 0) + (ends > 0)
    norm = math.log10(n + 0.1 * (distinct + 1))
    return scored.select(
        "doc_id",
        (F.col("n_tokens") + 1).alias("n_tokens"),
        (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("log10_counts") + math.log10(ends + 0.1) - (F.col("n_tokens") + 1) * norm).alias("base_score"),
        "score",
    )
