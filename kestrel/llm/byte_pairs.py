"""Byte-level BPE encoding and decoding with a bitmap rank queue.

A text is split into pre-tokens by a pattern and each pre-token is merged on
its own. The merge queue keeps, for every merge rank, the linked-list
positions where that merge is possible. A two-level bitmap marks the ranks in
use: finding the lowest set bit twice gives the next rank, whatever the length
of the pre-token, so one that is megabytes long takes time in proportion to
its length. Positions whose pair has changed since they were queued are
recognised as stale and skipped.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pre-tokens in one generation of a worker's memory, which holds two, and the longest one kept.
REMEMBERED, REMEMBERED_CHARS = 500_000, 64


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to rank from a file of ``base64 rank`` lines, read on the driver.

    ``path`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pieces(pieces: list[bytes], ranks: dict[bytes, int]) -> list[tuple[int, ...]]:
    """Token ids of each pre-token: always its lowest rank first, ties from the left.

    All pre-tokens share one queue, so each rank is looked up once for all of
    them; no pair crosses from one pre-token into the next.
    """
    rank_of, text = ranks.get, b"".join(pieces)
    n = len(text)
    first = bytearray(n + 1)
    ends, at = [], 0
    for piece in pieces:
        first[at] = 1
        at += len(piece)
        ends.append(at)
    first[n] = 1
    after, before = list(range(1, n + 2)), list(range(-1, n))
    queued: list[int | None] = [None if first[i + 1] else rank_of(text[i : i + 2]) for i in range(n)]
    places: dict[int, list[int]] = {}
    words: dict[int, int] = {}
    groups = 0

    def open_rank(rank: int) -> None:
        nonlocal groups
        high = rank >> 8
        words[high] = words.get(high, 0) | 1 << (rank & 255)
        groups |= 1 << high

    for i, rank in enumerate(queued):
        if rank is not None:
            if rank in places:
                places[rank].append(i)
            else:
                places[rank] = [i]
                open_rank(rank)

    while groups:
        high = (groups & -groups).bit_length() - 1
        word = words[high]
        rank = high << 8 | (word & -word).bit_length() - 1
        words[high] = word = word & (word - 1)
        if not word:
            groups &= groups - 1
        waiting = places.pop(rank)
        waiting.sort(reverse=True)
        lower = False
        while waiting and not lower:
            i = waiting.pop()
            if queued[i] != rank:
                continue
            gone = after[i]
            queued[gone] = None
            after[i] = end = after[gone]
            before[end] = i
            new = queued[i] = None if first[end] else rank_of(text[i : after[end]])
            if new is not None:
                lower = new < rank
                if new in places:
                    places[new].append(i)
                else:
                    places[new] = [i]
                    open_rank(new)
            if not first[i]:
                left = before[i]
                new = queued[left] = rank_of(text[left:end])
                if new is not None:
                    lower = lower or new < rank
                    if new in places:
                        places[new].append(left)
                    else:
                        places[new] = [left]
                        open_rank(new)
        if waiting:
            places.setdefault(rank, []).extend(waiting)
            open_rank(rank)

    merged, at = [], 0
    for piece, end in zip(pieces, ends, strict=True):
        whole = rank_of(piece)
        ids = []
        if whole is not None:
            ids, at = [whole], end
        while at < end:
            ids.append(ranks[text[at : after[at]]])
            at = after[at]
        merged.append(tuple(ids))
    return merged


class Encoder:
    """Encodes texts and remembers the ids of recent pre-tokens; new ones are merged together."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.newer: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        found = [self.split(t or "") for t in texts]
        unmet = set().union(*found).difference(self.newer)
        known = {p: self.older[p] for p in unmet if p in self.older}
        fresh = [p for p in unmet if p not in known]
        known.update(zip(fresh, merge_pieces([p.encode("utf-8", "replace") for p in fresh], self.ranks), strict=True))
        self.newer.update(known)
        ids_of = self.newer.__getitem__
        encoded = [np.fromiter(chain.from_iterable(map(ids_of, pieces)), np.int32) for pieces in found]
        for piece in known:
            if len(piece) > REMEMBERED_CHARS:
                del self.newer[piece]
        if len(self.newer) > REMEMBERED:
            self.older, self.newer = self.newer, {}
        return encoded


_ENCODERS: dict[tuple[int, int, str], Encoder] = {}


def _encoder(ranks: dict[bytes, int], pattern: str) -> Encoder:
    """One encoder for a worker's tasks of one vocabulary, so that later tasks find its memory filled."""
    key = (len(ranks), hash(frozenset(ranks.items())), pattern)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(ranks, pattern)
    return _ENCODERS[key]


def encode(
    documents: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids", pattern: str = PATTERN
) -> DataFrame:
    """Replace column ``text`` by ``ids``, an array of token ids; other columns stay.

    A null text counts as empty and gives no ids. A column already named
    ``ids`` is replaced.
    """
    kept = [c for c in documents.columns if c not in (text, ids)]
    source = documents.select(*kept, documents[text].alias("__text"))
    schema = T.StructType(
        [*source.select(*kept).schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType(), False), False)]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, pattern)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                found = encoder.encode(part.column(part.num_columns - 1).to_pylist())
                ends = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=[*kept, ids])

    return source.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: dict[bytes, int], ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Replace column ``ids`` by ``into``, the bytes its tokens stand for; null ids give no bytes."""
    kept = [c for c in encoded.columns if c not in (ids, into)]
    source = encoded.select(*kept, encoded[ids].alias("__ids"))
    schema = T.StructType([*source.select(*kept).schema.fields, T.StructField(into, T.BinaryType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        lengths = np.array([len(t) for t in tokens])
        firsts, letters = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                out = []
                for one in part.column(part.num_columns - 1):
                    held = one.values.to_numpy() if one.is_valid else np.zeros(0, np.int32)
                    long = lengths[held]
                    ends = np.cumsum(long)
                    total = int(ends[-1]) if len(ends) else 0
                    place = np.repeat(firsts[held] - (ends - long), long) + np.arange(total)
                    out.append(letters[place].tobytes())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(out, pa.binary())], names=[*kept, into])

    return source.mapInArrow(run, schema)
