"""Near-duplicate documents by ProbMinHash over weighted word shingles.

A document is its five-word shingles (lower case, any white space between
words), each weighted by how often it occurs. Every shingle sends Poisson
arrivals at a rate equal to its weight to random registers, and a register
keeps the shingle that arrives first. Two documents agree in a register with
a probability equal to their probability Jaccard similarity. A document's
shingles stop sending as soon as their next arrival comes later than
everything its registers hold.

Registers are grouped into bands; documents with an equal band are
candidates. A large group of copies shares its bands, so not all pairs are
compared at once. Each member is first compared with the band's most connected
document, and, inside the finer groups that also agree in the following band,
with that group's. Each comparison is the exact similarity of the whole texts,
and verified links are joined into classes.

Bands that still hold several classes get a second look: their documents get a
longer signature, and all pairs of different classes are compared that it
doesn't rule out. That happens where a band's documents lie together, so only
links leave the task, never more than there are classes to join. Equal texts are
folded into one document first.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import batches_of, stored
from kestrel.operators.components import connected_components

WORDS = 5
BANDS, BAND_ROWS = 24, 6
REGISTERS = BANDS * BAND_ROWS
#: Registers of the second signature.
LONG = 1024
#: About how many bytes of a band's documents one task holds on either side of a comparison.
BLOCK_BYTES = 24_000_000
_BATCH_BYTES = 4_000_000
#: Pairs whose texts are handed to Python at once.
_BATCH_PAIRS = 256
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def normal_words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").split()


def weighted_shingles(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``document, shingle, weight`` of all shingles, ordered by document and then shingle.

    A shingle's number is a hash of its bytes, taken as a difference of prefix
    sums over the joined texts. A document of fewer than five words is one
    shingle; one without words has none.
    """
    sizes = np.array([len(w) for w in documents])
    if not sizes.sum():
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0)
    joined = b" ".join(b" ".join(w) for w in documents if w)
    letters = np.frombuffer(joined, np.uint8).astype(np.uint64) + np.uint64(1)
    sums = np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(letters * _powers(_BASE, len(letters)), out=sums[1:])
    gaps = np.flatnonzero(letters == 33)
    begin, end = np.r_[0, gaps + 1], np.r_[gaps, len(letters)]
    first = np.cumsum(sizes) - sizes
    counts = np.where(sizes > 0, np.maximum(sizes - WORDS + 1, 1), 0)
    document = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + first[document]
    last = np.minimum(at + WORDS - 1, (first + sizes - 1)[document])
    number = _mix((sums[end[last]] - sums[begin[at]]) * _powers(_BASE_INVERSE, len(letters))[begin[at]])
    keys = np.sort((document.astype(np.uint64) << np.uint64(44)) | (number >> np.uint64(20)))
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    keys, weight = keys[starts], np.diff(np.r_[starts, len(keys)]).astype(float)
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), weight


def signatures(documents: list[list[bytes]], registers: int = REGISTERS) -> np.ndarray:
    """The shingle that arrives first at each register, one row per document (0 without shingles)."""
    document, shingle, weight = weighted_shingles(documents)
    earliest = np.full((len(documents), registers), np.inf)
    holder = np.zeros((len(documents), registers), np.uint64)
    flat_time, flat_holder = earliest.reshape(-1), holder.reshape(-1)
    state, time = _mix(shingle + np.uint64(0x1234567)), np.zeros(len(shingle))
    while len(document):
        state += _BASE
        drawn = _mix(state)
        time = time - np.log1p(-((drawn >> np.uint64(11)).astype(float) * 2.0**-53)) / weight
        place = document * registers + (_mix(drawn) >> np.uint64(33)).astype(np.int64) % registers
        sooner = np.flatnonzero(time < flat_time[place])
        sooner = sooner[np.argsort(-time[sooner], kind="stable")]
        flat_time[place[sooner]] = time[sooner]
        flat_holder[place[sooner]] = shingle[sooner]
        going = time < earliest.max(axis=1)[document]
        document, shingle, weight, state, time = (x[going] for x in (document, shingle, weight, state, time))
    return holder


Shingles = tuple[np.ndarray, np.ndarray]


@lru_cache(maxsize=32)
def shingles_of(text: str | None) -> Shingles:
    """Shingles and weights of one text; a document that many are compared with is read once."""
    return weighted_shingles([normal_words(text)])[1:]


def probability_jaccard(a: Shingles, b: Shingles) -> float:
    """Exact similarity of two texts given by their weighted shingles; 1 for two texts without words."""
    (left, x), (right, y) = a, b
    both, i, j = np.intersect1d(left, right, assume_unique=True, return_indices=True)
    if not len(both):
        return float(not len(left) and not len(right))
    alone_x, alone_y = x.sum() - x[i].sum(), y.sum() - y[j].sum()
    x, y = x[i], y[j]
    order = np.argsort(y / x, kind="stable")
    x, y = x[order], y[order]
    below = np.cumsum(x)
    above = y.sum() - np.cumsum(y)
    return float((1 / ((below + alone_x) / x + (above + alone_y) / y)).sum())


def _by_size(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows in parts whose texts are of bounded size together, but for a single longer one."""
    for batch in batches:
        sizes = batch["text"].str.len().fillna(0).to_numpy()
        for _, part in batch.groupby((np.cumsum(sizes) // _BATCH_BYTES).astype(int), sort=False):
            yield part


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    scale = (np.arange(BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(3)) * _BASE
    for part in _by_size(batches):
        words = [normal_words(t) for t in part["text"]]
        held = signatures(words)
        banded = (_mix(held.reshape(len(words), BANDS, BAND_ROWS)) * scale).sum(axis=2)
        yield pd.DataFrame(
            {
                "doc_id": part["doc_id"].to_numpy(),
                "same": [hashlib.blake2b(b" ".join(w), digest_size=16).digest() for w in words],
                "bands": list(_mix(banded + np.arange(1, BANDS + 1, dtype=np.uint64)).view(np.int64)),
            }
        )


def _long_sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts with their long signatures, at a byte a register: enough to count equal ones."""
    for part in _by_size(batches):
        held = signatures([normal_words(t) for t in part["text"]], LONG)
        yield part.assign(registers=[r.tobytes() for r in (held & np.uint64(255)).astype(np.uint8)])


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        likeness = [probability_jaccard(shingles_of(a), shingles_of(b)) for a, b in zip(batch["text_a"], batch["text_b"], strict=True)]
        yield pd.DataFrame({"src": batch["src"], "dst": batch["dst"], "similarity": likeness})


def _star(groups: DataFrame, key: str) -> DataFrame:
    """Each document with the most connected one of its group; equal ones go to the smaller id."""
    hub = groups.groupBy(key).agg(F.max(F.struct("reach", (-F.col("doc_id")).alias("id"))).alias("hub"))
    return groups.join(hub, key).select(F.col("doc_id").alias("src"), (-F.col("hub.id")).alias("dst")).filter("src != dst")


def _only(source: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``source`` with one of ``ids(doc_id)``; as a table of known size, few ids reach the texts without a shuffle."""
    return source.join(stored(ids, "ids"), "doc_id", "left_semi")


def _links(source: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs(src, dst)`` whose texts are similar."""
    involved = pairs.select(F.col("src").alias("doc_id")).unionByName(pairs.select(F.col("dst").alias("doc_id"))).distinct()
    texts = stored(_only(source, involved), "candidate-texts")
    compared = (
        pairs.join(texts.select(F.col("doc_id").alias("src"), F.col("text").alias("text_a")), "src")
        .join(texts.select(F.col("doc_id").alias("dst"), F.col("text").alias("text_b")), "dst")
        .select("src", "dst", "text_a", "text_b")
        .mapInPandas(_verify, "src long, dst long, similarity double")
    )
    with batches_of(source.sparkSession, _BATCH_PAIRS):
        return stored(compared.filter(F.col("similarity") >= threshold).select("src", "dst"), "links")


def _equal_registers(asking: np.ndarray, others: np.ndarray) -> np.ndarray:
    """How many registers each asking document has in common with each other one."""
    if asking.shape[0] * others.size <= 4_000_000:
        return np.count_nonzero(asking[:, None] == others[None], axis=2)
    return np.stack([np.count_nonzero(others == own, axis=1) for own in asking])


def _links_apart(rows: pd.DataFrame, least: int, threshold: float) -> pd.DataFrame:
    """``src, dst``: links that join classes of a band, found among pairs with at least ``least`` equal registers.

    Documents of the band's main class don't ask; of two others the one with the
    smaller id does. A pair that shares several bands is compared in the first.
    """
    rows = rows.sort_values(["band", "i", "j", "asks", "doc_id"], ascending=[True, True, True, False, True])
    held = np.frombuffer(b"".join(rows["registers"]), np.uint8).reshape(len(rows), -1)
    bands = np.stack(rows["bands"])
    ids, classes, main, asks, texts, band = (rows[c].to_numpy() for c in ("doc_id", "class_id", "main", "asks", "text", "band"))
    place = rows[["band", "i", "j"]].to_numpy()
    starts = np.flatnonzero(np.r_[True, (place[1:] != place[:-1]).any(axis=1), True])
    links = []
    for start, end in zip(starts, starts[1:], strict=False):
        middle = start + int(asks[start:end].sum())
        joined: dict[int, int] = {}
        shingles: dict[int, Shingles] = {}

        def class_of(place: int, joined: dict[int, int] = joined) -> int:
            found = classes[place]
            while found in joined:
                found = joined[found]
            return found

        def read(place: int, shingles: dict[int, Shingles] = shingles) -> Shingles:
            if ids[place] not in shingles:
                shingles[ids[place]] = shingles_of(texts[place])
            return shingles[ids[place]]

        for first in range(start, middle, 500):
            a, o = slice(first, min(first + 500, middle)), slice(middle, end)
            equal = _equal_registers(held[a], held[o])
            src, dst = np.nonzero((equal >= least) & (classes[a, None] != classes[o]) & (main[o] | (ids[a, None] < ids[o])))
            equal, src, dst = equal[src, dst], src + first, dst + middle
            shared = bands[src] == bands[dst]
            here = bands[src, shared.argmax(axis=1)] == band[start] if len(src) else np.zeros(0, bool)
            order = np.flatnonzero(here)[np.argsort(-equal[here], kind="stable")]
            for x, y in zip(src[order].tolist(), dst[order].tolist(), strict=True):
                left, right = class_of(x), class_of(y)
                if left != right and probability_jaccard(read(x), read(y)) >= threshold:
                    joined[left] = right
                    links.append((ids[x], ids[y]))
    return pd.DataFrame(np.array(links, np.int64).reshape(-1, 2), columns=["src", "dst"])


def _second_look(source: DataFrame, sketched: DataFrame, grouped: DataFrame, classes: DataFrame, threshold: float) -> DataFrame:
    """``src, dst``: links between documents of one band that are still in different classes."""
    members = grouped.select("band", "doc_id").join(classes, "doc_id")
    bands = (
        members.groupBy("band", "class_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("band")
        .agg(F.count(F.lit(1)).alias("classes"), F.max(F.struct("n", "class_id")).alias("largest"))
        .filter("classes > 1")
        .select("band", F.col("largest.class_id").alias("main_class"))
    )
    members = stored(members.join(bands, "band").withColumn("main", F.expr("class_id = main_class")), "members-apart")
    texts = _only(source, members.select("doc_id").distinct()).mapInPandas(_long_sketch, "doc_id long, text string, registers binary")
    texts = stored(texts.withColumn("bytes", F.coalesce(F.octet_length("text"), F.lit(0)) + LONG + 8 * BANDS), "long-sketches")
    members = members.join(texts.select("doc_id", "bytes"), "doc_id")
    asking = F.sum(F.when(F.col("main"), 0).otherwise(F.col("bytes")))
    blocks = stored(
        members.groupBy("band").agg(
            F.ceil(asking / BLOCK_BYTES).alias("asking_blocks"),
            F.ceil(F.sum("bytes") / BLOCK_BYTES).alias("blocks"),
            F.sum("bytes").alias("band_bytes"),
        ),
        "blocks",
    )
    copied = blocks.agg(F.sum(F.expr("band_bytes * (blocks + asking_blocks)"))).first()[0] or 0
    tasks = max(1, math.ceil(copied / BLOCK_BYTES))
    # Similar texts have fewer equal registers than this about once in ten million pairs.
    least = math.floor(LONG * threshold - 5.25 * math.sqrt(LONG * threshold * (1 - threshold)))
    members = members.drop("bytes").join(blocks, "band").join(texts, "doc_id").join(sketched.select("doc_id", "bands"), "doc_id")

    def side(rows: DataFrame, asks: bool, dealt: str, copied: str) -> DataFrame:
        own, every = ("i", "j") if asks else ("j", "i")
        return rows.select(
            "band", "doc_id", "class_id", "main", "registers", "bands", "text", F.lit(asks).alias("asks"),
            F.expr(f"pmod(xxhash64(doc_id), {dealt})").alias(own), F.explode(F.expr(f"sequence(0L, {copied} - 1)")).alias(every),
        )

    both = side(members.filter("not main"), True, "asking_blocks", "blocks").unionByName(
        side(members, False, "blocks", "asking_blocks")
    )
    task = F.expr(f"pmod(xxhash64(band, i, j), {tasks})")
    return both.groupBy(task).applyInPandas(lambda rows: _links_apart(rows, least, threshold), "src long, dst long")


def _joined(classes: DataFrame, links: DataFrame) -> DataFrame:
    """``classes`` with those joined into one that ``links`` connect."""
    of_src, of_dst = (classes.select(F.col("doc_id").alias(c), F.col("class_id").alias(f"{c}_class")) for c in ("src", "dst"))
    between = links.join(of_src, "src").join(of_dst, "dst").select(F.col("src_class").alias("src"), F.col("dst_class").alias("dst"))
    joined = connected_components(between.filter("src != dst").distinct())
    return stored(
        classes.join(joined, classes["class_id"] == joined["node"], "left").select(
            "doc_id", F.coalesce("component", "class_id").alias("class_id")
        ),
        "classes",
    )


def duplicate_classes(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` for every distinct id of ``documents(doc_id, text)``.

    ``class_id`` is the least id of the documents linked, directly or through
    others, by a similarity of at least ``threshold``. Null texts count as
    empty, and texts without words are copies of each other. Rows without an
    id are left out. Rows with one id are one document: the class of any of
    its texts is its class.
    """
    source = documents.filter("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = stored(source.mapInPandas(_sketch, "doc_id long, same binary, bands array<long>"), "sketches")
    same = sketched.groupBy("same").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copies = sketched.select("doc_id", "same").join(same.filter("copies > 1"), "same").select(
        F.col("doc_id").alias("src"), F.col("first").alias("dst")
    )

    distinct = sketched.groupBy("same").agg(F.min_by(F.struct("doc_id", "bands"), "doc_id").alias("d")).select("d.*")
    banded = distinct.select("doc_id", F.posexplode("bands").alias("i", "band"), "bands").select(
        "doc_id", "band", F.xxhash64("band", F.expr(f"bands[(i + 1) % {BANDS}]")).alias("fine")
    )
    sizes = banded.groupBy("band").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    grouped = stored(banded.join(sizes, "band"), "bands")
    reach = grouped.groupBy("doc_id").agg(F.sum("n").alias("reach"))
    grouped = stored(grouped.join(reach, "doc_id"), "connected-bands")
    pairs = _star(grouped, "band").unionByName(_star(grouped.filter("n > 2"), "fine"))
    pairs = stored(pairs.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "candidates")

    linked = connected_components(_links(source, pairs, threshold).unionByName(copies))
    ids = sketched.select("doc_id").distinct()
    classes = ids.join(linked, ids["doc_id"] == linked["node"], "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("class_id")
    )
    classes = stored(classes, "classes")

    return _joined(classes, stored(_second_look(source, distinct, grouped, classes, threshold), "late-links"))
