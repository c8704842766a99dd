"""Pack documents into windows that all hold the target mixture of sources.

Every source is a queue of token ids. Windows are filled by deficit
round-robin: each queue earns its target share of every window as credit and
serves whole tokens from it, what is left over (its deficit) carries on to
the next window, and tokens that rounding leaves free go to the queue at which
the deficits of the queues so far add up to a token. With targets equal to the sources' shares of all
tokens, every queue runs dry with the last window, so no window is off target
and nothing is padded.

The credit a queue has spent after any number of windows follows from that
number alone. A task can therefore fill its part of any window without seeing
the windows before it: deficits carry over between partitions as exactly as
within one, and no partition waits for another. Tasks need only know how many
tokens of each source lie in the partitions before theirs.

A source that earns less than two tokens a window could not keep its share, so
all such sources share one queue. There each source's documents are spread
evenly over the whole queue.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import stored
from kestrel.llm.token_ids import Tokenizer, Vocabulary

#: Tokens of the shared queue that are put in order together.
SLOT_TOKENS = 1_000_000


class Schedule:
    """What each queue serves to each window. ``totals`` holds the queues' tokens."""

    def __init__(self, totals: list[int], length: int):
        self.totals, self.length = np.array(totals, np.int64), length
        self.tokens = int(self.totals.sum())
        self.windows = self.tokens // length
        self.until = np.r_[0, np.cumsum(self.totals)]
        last = np.array([self.windows])
        self.left = self.totals - np.diff([int(self.served(q, last)[0]) for q in range(len(self.until))])

    def served(self, queues: int, windows: np.ndarray) -> np.ndarray:
        """Tokens the first ``queues`` queues together have served before each window."""
        due = windows * self.length
        if self.until[queues] == self.tokens:
            return due
        return np.floor(due / max(self.tokens, 1) * self.until[queues]).astype(np.int64)

    def pieces(self, queue: int, start: np.ndarray, size: np.ndarray):
        """Cut runs of a queue's tokens at window borders.

        ``start`` and ``size`` describe documents in their order in the queue.
        Returns, per piece: the document's place in the input, the tokens of
        it before the piece, the piece's length, its sequence and the offset
        there. What full windows leave over fills sequences whose lengths are
        powers of two.
        """
        total = max(int(self.totals[queue]), 1)
        first = max(0, int(start[0] * self.tokens / total / self.length) - 3)
        last = min(self.windows, int((start[-1] + size[-1]) * self.tokens / total / self.length) + 4)
        windows = np.arange(min(first, self.windows), last + 1)
        before = self.served(queue, windows)
        bounds = self.served(queue + 1, windows) - before
        offsets = np.diff(before)
        sequences = windows[:-1]
        rest = self.tokens - self.windows * self.length
        tail, at = [], 0
        for bit in range(rest.bit_length() - 1, -1, -1):
            if rest >> bit & 1:
                tail.append((at, at + (1 << bit)))
                at += 1 << bit
        if windows[-1] == self.windows and self.left[queue]:
            before, own = int(self.left[:queue].sum()), int(self.left[queue])
            held = [(n, max(a, before), min(b, before + own), a) for n, (a, b) in enumerate(tail) if a < before + own and b > before]
            bounds = np.r_[bounds, [bounds[-1] + end - before for _, _, end, _ in held]]
            offsets = np.r_[offsets, [begin - a for _, begin, _, a in held]]
            sequences = np.r_[sequences, [self.windows + n for n, _, _, _ in held]]
        a = np.searchsorted(bounds, start, side="right") - 1
        b = np.searchsorted(bounds, start + size, side="left")
        count = b - a
        document = np.repeat(np.arange(len(start)), count)
        at = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + a[document]
        begin = np.maximum(bounds[at], start[document])
        length = np.minimum(bounds[at + 1], (start + size)[document]) - begin
        real = length > 0
        document, at, begin, length = document[real], at[real], begin[real], length[real]
        return document, begin - start[document], length, sequences[at], offsets[at] + begin - bounds[at]


def _spread(documents: DataFrame, tokens: int) -> DataFrame:
    """Order the shared queue so that every stretch of it holds each source's share: new ``start``, and ``run``."""
    # A source begins at a place of its own in the first document, or all sources of one document would meet.
    phase = F.pmod(F.xxhash64("source"), F.lit(1 << 20)) / (1 << 20)
    at = (F.col("start") + phase * F.col("doc_tokens")) / F.col("total")
    slots = -(-tokens // SLOT_TOKENS)
    documents = documents.withColumn("at", at).withColumn("run", F.floor(F.col("at") * slots))
    sizes = documents.groupBy("run").agg(F.sum("doc_tokens").alias("n"))
    earlier = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sizes.select("run", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")), "slot-starts")
    inside = Window.partitionBy("run").orderBy("at", "source", "part", "before").rowsBetween(Window.unboundedPreceding, -1)
    return documents.join(F.broadcast(starts), "run").withColumn(
        "start", F.col("first") + F.coalesce(F.sum("doc_tokens").over(inside), F.lit(0))
    )


def pack_mixture(
    documents: DataFrame, vocabulary: Vocabulary, end_id: int = 1, length: int = 2048, source: str = "source"
) -> DataFrame:
    """One row per piece of a document: which tokens lie where.

    ``documents`` has ``doc_id``, ``text`` and the source column. Returns
    ``doc_id, start, length, ids, doc_tokens, sequence_id, offset`` with ``ids``
    as little-endian unsigned 32-bit numbers. A null text is empty and gives
    just its end. Rows without a source form one source. Repeated rows are
    packed each.
    """
    rows = documents.select("doc_id", F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), "text")
    narrow = max(vocabulary.values(), default=0) < 65536 and end_id < 65536
    kind = np.dtype("<u2" if narrow else "<u4")

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, part, held = Tokenizer(vocabulary, end_id), TaskContext.get().partitionId(), {}
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = batch.iloc[at : at + 1000]
                ids, before = [tokenizer(t) for t in rows["text"]], []
                for name, i in zip(rows["source"], ids, strict=True):
                    before.append(held.get(name, 0))
                    held[name] = before[-1] + len(i)
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"],
                        "source": rows["source"],
                        "part": part,
                        "before": before,
                        "doc_tokens": [len(i) for i in ids],
                        "ids": [i.astype(kind).tobytes() for i in ids],
                    }
                )

    doc_type = rows.schema["doc_id"].dataType.simpleString()
    tokens = stored(
        rows.mapInPandas(
            tokenize, f"doc_id {doc_type}, source string, part int, before long, doc_tokens long, ids binary"
        ),
        "token-ids",
    )
    held = stored(tokens.groupBy("source", "part").agg(F.sum("doc_tokens").alias("n")), "tokens-by-source")
    totals = held.groupBy("source").agg(F.sum("n").alias("n"))
    everything = totals.agg(F.sum("n")).first()[0] or 0
    own = totals.filter(F.col("n") * length >= 2 * everything).orderBy(F.desc("n"), "source").collect()
    own_tokens = sum(r["n"] for r in own)
    if own and 0 < (everything - own_tokens) * length < 2 * everything:
        own_tokens -= own.pop()["n"]
    schedule = Schedule([r["n"] for r in own] + [everything - own_tokens], length)
    queues = rows.sparkSession.createDataFrame([(r["source"], i) for i, r in enumerate(own)], "source string, queue int")

    order = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(
        held.join(F.broadcast(queues), "source", "left")
        .join(totals.withColumnRenamed("n", "total"), "source")
        .select(
            "source", "part", F.coalesce("queue", F.lit(len(own))).alias("queue"), "total", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("base")
        ),
        "queue-starts",
    )
    if bases.count() <= 1_000_000:
        bases = F.broadcast(bases)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (queue, _), rows in batch.groupby(["queue", "run"], sort=False):
                rows = rows.sort_values("start", kind="stable")
                document, start, size, sequence, offset = schedule.pieces(
                    int(queue), rows["start"].to_numpy(), rows["doc_tokens"].to_numpy()
                )
                ids = [np.frombuffer(i, kind).astype("<u4") for i in rows["ids"]]
                yield pd.DataFrame(
                    {
                        "doc_id": rows["doc_id"].to_numpy()[document],
                        "start": start,
                        "length": size,
                        "ids": [ids[d][a : a + n].tobytes() for d, a, n in zip(document, start, size, strict=True)],
                        "doc_tokens": rows["doc_tokens"].to_numpy()[document],
                        "sequence_id": sequence,
                        "offset": offset,
                    }
                )

    placed = tokens.join(bases, ["source", "part"]).withColumn("start", F.col("base") + F.col("before"))
    columns = ["doc_id", "queue", "run", "start", "doc_tokens", "ids"]
    alone = placed.filter(F.col("queue") < len(own)).withColumn("run", F.col("part").cast("long")).select(columns)
    if own_tokens < everything:
        placed = alone.unionByName(_spread(placed.filter(F.col("queue") == len(own)), everything - own_tokens).select(columns))
    else:
        placed = alone
    return placed.mapInPandas(
        cut,
        f"doc_id {doc_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
