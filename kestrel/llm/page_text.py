"""Main text of web pages, with boilerplate found by a suffix array per host.

A page becomes a stream of words that remembers which block of the page each
word came from. The streams of a host's pages are joined and their suffixes
sorted by their first ``MIN_RUN`` words; neighbours that agree in all of them
are one long passage. A passage found on two or more pages is boilerplate
unless it lies in the part of the page that the page itself marks as its
article, where repetition means a copied article and not a menu.

Elements that never hold article text (navigation, forms, scripts, ...) and
those whose class or id says advert, comment, cookie notice and the like are
left out whether they repeat or not, unless they enclose the page's article.
Of all other text outside the article, the unique runs stay.

Hosts with more than ``SHARD_CHARS`` characters are cut into shards of whole
pages, so no task ever holds an entire large host. If such a host has text
outside its articles, the runs of all its shards are counted together by their
hashes, and every shard drops the same passages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.llm.tables import stored

MIN_RUN = 16
SHARD_CHARS = 16_000_000

_RAW = "script|style|template|noscript|textarea|title|svg|iframe|select|object|math|canvas|xmp|noembed|noframes"
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({_RAW})\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>",
    re.S | re.I,
)
_ARTICLE = re.compile(r"<(?:article|main)\b", re.I)
_SPACE = re.compile(r"\s+")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that end the running block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
#: Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold no article text.
_CHROME = frozenset("nav footer aside form button menu dialog head".split())
#: Words in a class, id or role that mark such elements.
_CHROME_NAMES = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus dialog footer gdpr header masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promoted recommended related replies reply respond search share sharing sidebar "
    "signup social sponsor sponsored subscribe subscription tags toolbar topbar widget widgets".split()
)


def _is_chrome(name: str, attributes: str, in_article: bool) -> bool:
    if name in _CHROME or (name == "header" and not in_article):
        return True
    if name in ("html", "body", "article", "main", "h1") or not attributes:
        return False
    words = (w for m in _NAMES.finditer(attributes) for w in re.split(r"[^a-z]+", (m[1] or m[2] or m[3] or "").lower()))
    return any(w in _CHROME_NAMES for w in words)


def _around_article(page: str) -> frozenset[int]:
    """Where the elements start that enclose the page's article.

    That is its longest ``<main>``, and its longest ``<article>`` unless a
    ``<main>`` has most of its text elsewhere. One named like a comment or an
    advert counts only if there is no other, one in a ``<nav>``, ``<aside>``
    and the like never.
    """
    stack: list[tuple[str, int, int, str]] = []
    found: dict[str, tuple[bool, int, list[int]]] = {}
    size = at = 0

    def leave(depth: int) -> None:
        while len(stack) > depth:
            name, _, before, attributes = stack.pop()
            if name in ("article", "main") and not any(n in _CHROME and n != "form" for n, *_ in stack):
                named = _is_chrome("div", attributes, True)
                held = (not named, size - before, [start for _, start, *_ in stack])
                found[name] = max(found.get(name, held), held)

    for tag in _MARKUP.finditer(page):
        size += len(page[at : tag.start()].strip())
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in _VOID or tag[4].endswith("/"):
            continue
        if tag[2]:
            depth = next((d for d in range(len(stack) - 1, -1, -1) if stack[d][0] == name), len(stack))
            leave(depth)
        else:
            stack.append((name, tag.start(), size, tag[4]))
    size += len(page[at:].strip())
    leave(0)
    main, article = found.get("main"), found.get("article")
    around = set(main[2]) if main else set()
    if article and (not main or 2 * article[1] >= main[1]):
        around.update(article[2])
    return frozenset(around)


def page_blocks(page: str | None) -> list[tuple[str, int]]:
    """The page's blocks of text in order, each with its place.

    Place 2 is inside the marked article, 1 is elsewhere in the page, 0 is in
    an element that never holds article text. White space inside a block is
    one space and character references are decoded.
    """
    blocks: list[tuple[str, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = []
    place, at, page = 1, 0, page or ""
    around = _around_article(page) if _ARTICLE.search(page) else frozenset()

    def close() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            blocks.append((text, place))

    for tag in _MARKUP.finditer(page):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name:
            continue
        if name in _BLOCKS:
            close()
        if name in _VOID or tag[4].endswith("/"):
            continue
        if tag[2]:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == name:
                    del stack[depth:]
                    break
            now = stack[-1][1] if stack else 1
        else:
            if name in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and stack and stack[-1][0] == name:
                stack.pop()
            now = stack[-1][1] if stack else 1
            if now and tag.start() not in around and _is_chrome(name, tag[4], now == 2):
                now = 0
            elif now and name in ("article", "main"):
                now = 2
            stack.append((name, now))
        if now != place:
            close()
            place = now
    parts.append(page[at:])
    close()
    return blocks


def run_hashes(distinct: list[str], words: np.ndarray, page: np.ndarray, run: int = MIN_RUN) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of ``run`` words on one page starts, and a hash that is the same in every shard."""
    if len(words) < run:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    held = pd.util.hash_array(np.array(distinct, object), categorize=False)[words]
    span = 1
    while span < run:
        step = min(span, run - span)
        held = held[:-step] * np.uint64(0x9E3779B97F4A7C15) + held[step:]
        held = (held ^ (held >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
        held ^= held >> np.uint64(29)
        span += step
    starts = np.flatnonzero(page[: len(held)] == page[run - 1 :])
    return starts, held[starts].view(np.int64)


def repeated_words(words: np.ndarray, page: np.ndarray, run: int = MIN_RUN) -> np.ndarray:
    """Which words lie in a run of at least ``run`` words that occurs on two or more pages.

    Suffixes are ranked by prefix doubling: after each pass a rank stands for
    twice as many words. ``page`` holds each word's page and never decreases;
    runs do not cross pages.
    """
    n = len(words)
    covered = np.zeros(n + 1, np.int64)
    if n < run:
        return np.zeros(n, bool)
    ends = np.searchsorted(page, page, side="right")
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64) + 1
    span = 1
    while span < run:
        step = min(span, run - span)
        second = np.zeros(n, np.int64)
        second[:-step] = rank[step:]
        key = rank * (rank.max() + 1) + second
        rank = np.unique(key, return_inverse=True)[1].astype(np.int64) + 1
        span += step
    whole = np.flatnonzero(np.arange(n) + run <= ends)
    order = whole[np.argsort(rank[whole], kind="stable")]
    sorted_rank, sorted_page = rank[order], page[order]
    first = np.flatnonzero(np.r_[True, sorted_rank[1:] != sorted_rank[:-1]]) if len(order) else np.zeros(0, np.int64)
    if len(order):
        last = np.r_[first[1:], len(order)] - 1
        shared = np.repeat(sorted_page[first] != sorted_page[last], last - first + 1)
        starts = order[shared]
        np.add.at(covered, starts, 1)
        np.add.at(covered, starts + run, -1)
    return np.cumsum(covered)[:n] > 0


def _word_stream(split: list[list[tuple[str, int]]]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of all blocks, and for each word in order its number, page and place."""
    seen: dict[str, int] = {}
    words, pages, places, sizes = [], [], [], []
    for page, blocks in enumerate(split):
        for text, place in blocks:
            held = text.split(" ")
            words.extend([seen.setdefault(w, len(seen)) for w in held])
            pages.append(page)
            places.append(place)
            sizes.append(len(held))
    return list(seen), np.array(words, np.int64), np.repeat(np.array(pages, np.int64), sizes), np.repeat(np.array(places, np.int64), sizes)


def shard_runs(pages: list[str | None]) -> pd.DataFrame:
    """``run, pages, beside``: each distinct run's hash, whether it is on one page or more (2), and if it reaches beside the article."""
    distinct, words, page, place = _word_stream([page_blocks(p) for p in pages])
    starts, held = run_hashes(distinct, words, page)
    open_words = np.r_[0, np.cumsum(place == 1)]
    beside = open_words[starts + MIN_RUN] > open_words[starts] if len(starts) else np.zeros(0, bool)
    order = np.argsort(held, kind="stable")
    held, on, beside = held[order], page[starts[order]], beside[order]
    first = np.flatnonzero(np.r_[True, held[1:] != held[:-1]][: len(held)])
    last = np.r_[first[1:], len(held)][: len(first)] - 1
    reaches = np.logical_or.reduceat(beside, first) if len(first) else beside
    return pd.DataFrame({"run": held[first], "pages": 1 + (on[first] != on[last]).astype(np.int64), "beside": reaches})


def extract_shard(pages: list[str | None], known: np.ndarray | None = None) -> list[str]:
    """Main text of each page, given pages of one host.

    ``known`` holds hashes of runs that other pages of the host have too.
    """
    split = [page_blocks(p) for p in pages]
    distinct, words, page, _ = _word_stream(split)
    repeated = repeated_words(words, page)
    if known is not None and len(known):
        starts, held = run_hashes(distinct, words, page)
        starts = starts[np.isin(held, known)]
        for step in range(MIN_RUN):
            repeated[starts + step] = True
    texts, at = [], 0
    for blocks in split:
        kept = []
        for text, place in blocks:
            size = text.count(" ") + 1
            if place == 2:
                kept.append(text)
            elif place == 1:
                unique = [w for w, drop in zip(text.split(" "), repeated[at : at + size], strict=True) if not drop]
                if unique:
                    kept.append(" ".join(unique))
            at += size
        texts.append("\n\n".join(kept))
    return texts


def extract_pages(pages: DataFrame, shard_chars: int = SHARD_CHARS) -> DataFrame:
    """``page_id, url, text`` for every row of ``pages(page_id, url, html)``.

    A null or empty page gives an empty text. Pages without a host in their
    url count as one host. Repeated rows give repeated results.
    """
    source = pages.select(
        "page_id", "url", "html", F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^\w+://([^/?#]*)", 1)).alias("host")
    )
    # At most one host per shard_chars characters of input is large: a bounded list.
    large = (
        source.groupBy("host")
        .agg(F.ceil(F.sum(F.length("html")) / shard_chars).alias("shards"))
        .filter("shards > 1")
    )
    dealt = source.join(F.broadcast(large), "host", "left").withColumn(
        "shard", F.pmod(F.xxhash64("page_id", "url"), F.coalesce("shards", F.lit(1)))
    )

    dealt = dealt.select("page_id", "url", "html", "host", "shard", "shards")

    def beside(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[[any(place == 1 for _, place in page_blocks(p)) for p in batch["html"]], ["host"]]

    def runs(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return shard_runs(list(rows["html"])).assign(host=key[0], shard=key[1])

    def extract(rows: pd.DataFrame, known: np.ndarray | None) -> pd.DataFrame:
        texts = extract_shard(list(rows["html"]), known)
        return pd.DataFrame({"page_id": rows["page_id"], "url": rows["url"], "text": texts})

    schema = T.StructType([*source.select("page_id", "url").schema.fields, T.StructField("text", T.StringType(), False)])
    cut = dealt.filter("shards > 1")
    mixed = stored(cut.select("host", "html").mapInPandas(beside, "host string").distinct(), "hosts-with-text-beside-articles")
    if not mixed.take(1):
        return dealt.groupBy("host", "shard").applyInPandas(lambda rows: extract(rows, None), schema)
    shared = (
        cut.join(F.broadcast(mixed), "host", "left_semi")
        .groupBy("host", "shard")
        .applyInPandas(runs, "run long, pages long, beside boolean, host string, shard long")
        .groupBy("host", "run")
        .agg(F.sum("pages").alias("pages"), F.collect_set(F.when(F.col("beside"), F.col("shard"))).alias("shards"))
        .filter("pages > 1")
        .select("host", F.explode("shards").alias("shard"), "run")
    )
    return (
        dealt.groupBy("host", "shard")
        .cogroup(shared.groupBy("host", "shard"))
        .applyInPandas(lambda rows, known: extract(rows, known["run"].to_numpy()), schema)
    )
