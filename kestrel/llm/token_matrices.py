"""Packed token-id matrices by best-fit-decreasing.

Documents become token ids. One that is longer than a row is cut into full
rows and a rest, so no token is lost. The pieces of a block of documents are
placed from the longest to the shortest, each into the open row where the
least space remains after it. A segment tree over the free space of open rows
finds that row in logarithmic time.

A matrix row holds the ids padded to a fixed length, the cumulative lengths
of its pieces (for attention that stays inside a document) and positions that
start anew with each piece. Ids and positions are little-endian unsigned
integers of 16 bits, or 32 where the vocabulary or the length needs them, so a
trainer can map them without parsing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kestrel.llm.token_ids import Tokenizer, Vocabulary


class FreeSpace:
    """Open rows by free space, with a segment tree to find the least space that suffices."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.held = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def add(self, space: int, row: int) -> None:
        self.rows.setdefault(space, []).append(row)
        self._change(space, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return ``(space, row)`` with the least ``space >= size``, if there is any."""
        node = size + self.leaves
        while not self.held[node]:
            while node & 1:
                node >>= 1
            if node == 0:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.held[2 * node])
        space = node - self.leaves
        self._change(space, -1)
        return space, self.rows[space].pop()

    def _change(self, space: int, by: int) -> None:
        node = space + self.leaves
        while node:
            self.held[node] += by
            node >>= 1


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Places of ``sizes``, none above ``length``, by row; longest first, each where it fits best."""
    space, rows = FreeSpace(length), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = space.take(sizes[i])
        if found is None:
            found = length, len(rows)
            rows.append([])
        free, row = found
        rows[row].append(i)
        if free > sizes[i]:
            space.add(free - sizes[i], row)
    return rows


def pack_rows(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int = 1,
    length: int = 2048,
    block_tokens: int = 4_000_000,
    pad_id: int = 0,
) -> DataFrame:
    """Matrix rows of all ``documents(doc_id, text)``; write them with ``.write.parquet``.

    Returns ``row_id, n_tokens, doc_ids, doc_starts, cu_seqlens, input_ids,
    position_ids``. ``doc_starts`` tells how many tokens of each document lie in
    earlier rows, and ``cu_seqlens`` starts at 0. Documents are packed in
    blocks of about ``block_tokens`` within a partition, without a shuffle. A
    null text is empty and gives just its end. Repeated rows are packed each.
    """
    small = max([end_id, pad_id, length, *vocabulary.values()]) < 65536
    kind = np.dtype("<u2" if small else "<u4")

    def rows_of(block: list[tuple[int, int, np.ndarray]], first: int) -> pd.DataFrame:
        packed = best_fit([len(ids) for _, _, ids in block], length)
        out: dict[str, list] = {
            c: [] for c in ("row_id", "n_tokens", "doc_ids", "doc_starts", "cu_seqlens", "input_ids", "position_ids")
        }
        for n, places in enumerate(packed):
            pieces = [block[i] for i in places]
            ends = np.cumsum([0, *(len(ids) for _, _, ids in pieces)])
            ids, positions = np.full(length, pad_id, kind), np.zeros(length, kind)
            ids[: ends[-1]] = np.concatenate([i for _, _, i in pieces])
            positions[: ends[-1]] = np.concatenate([np.arange(len(i)) for _, _, i in pieces])
            row = (first + n, ends[-1], [d for d, _, _ in pieces], [s for _, s, _ in pieces], ends, ids.tobytes(), positions.tobytes())
            for column, value in zip(out.values(), row, strict=True):
                column.append(value)
        return pd.DataFrame(out)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer, row = Tokenizer(vocabulary, end_id), TaskContext.get().partitionId() << 33
        block, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = tokenizer(text)
                block.extend((doc_id, at, ids[at : at + length]) for at in range(0, len(ids), length))
                held += len(ids)
                if held >= block_tokens:
                    yield (packed := rows_of(block, row))
                    row, block, held = row + len(packed), [], 0
        if block:
            yield rows_of(block, row)

    kind_of_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInPandas(
        run,
        f"row_id long, n_tokens int, doc_ids array<{kind_of_id}>, doc_starts array<int>, cu_seqlens array<int>,"
        " input_ids binary, position_ids binary",
    )
