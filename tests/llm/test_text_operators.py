"""Corpus operators against brute-force versions and round trips, on small rows made up for the tests.

Every table holds null and empty texts, repeated rows, a very long text and
an extra column named like one of the operator's own.
"""

import collections
import math
import random
import re
from itertools import combinations

import corpus_pipeline
import pytest
import tiktoken
from kestrel.llm import byte_pairs, context_tree, near_duplicates, page_text, quality_views, rule_votes, toxicity
from pyspark.sql import functions as F

DOCS = "doc_id long, text string, source string, lang string, n_chars long, score string"


def sentence(rnd, words=80):
    return " ".join("".join(rnd.choice(["an", "the", "or", "Is", "é"]) for _ in range(rnd.randrange(1, 4))) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    found = {i: sentence(rnd) for i in range(40)}
    found |= {50: None, 51: "", 52: " \n\t ", 53: "one", 54: "a b c a b c a b c\n\na b c", 55: sentence(rnd, 20_000), 56: "x" * 50_000}
    found[60] = found[1]
    found[61] = found[1].replace(" ", "  ").upper()
    found[62] = found[2] + " more"
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "s", None, None, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_byte_pairs_match_the_library_and_decode(documents, texts, empty):
    ranks = byte_pairs.read_ranks()
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode(documents, ranks).cache()
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == {
        i: library.encode_ordinary(t or "") for i, t in texts.items()
    }
    decoded = byte_pairs.decode(encoded, ranks)
    assert {r["doc_id"]: bytes(r["decoded"]).decode() for r in decoded.collect()} == {i: t or "" for i, t in texts.items()}
    assert byte_pairs.decode(byte_pairs.encode(empty, ranks), ranks).count() == 0


def test_merge_order_with_an_unusual_vocabulary():
    rnd = random.Random(2)
    ranks = {bytes([i]): i for i in range(256)}
    while len(ranks) < 700:
        known = list(ranks)[97:101] + list(ranks)[256:]
        ranks.setdefault(rnd.choice(known) + rnd.choice(known), len(ranks))
    library = tiktoken.Encoding("odd", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = ["".join(rnd.choice("abcd") for _ in range(rnd.randrange(1, 90))) for _ in range(2000)]
    merged = byte_pairs.merge_pieces([p.encode() for p in pieces], ranks)
    assert [list(m) for m in merged] == [library.encode_ordinary(p) for p in pieces]


def test_rule_counts_match_a_loop(documents, texts, empty):
    def loop(text):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = collections.Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if x.strip()]
        symbols = sum(c in "#*$%&|<>" for c in text or "")
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)

    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = rule_votes.judge(documents).collect()
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in judged} == {i: loop(t) for i, t in texts.items()}
    assert not any(r["kept"] for r in judged if r["n_words"] < 50)
    assert rule_votes.judge(empty).count() == 0


def test_votes_outweigh_one_noisy_rule():
    patterns = {(1, 1, 1): 800, (1, 1, -1): 60, (-1, -1, 1): 40, (-1, -1, -1): 60, (0, 1, 1): 40}
    odds, added = rule_votes.learn_votes(patterns)
    good = {p: odds + sum(a[v] for a, v in zip(added, p, strict=True)) > 0 for p in patterns}
    assert good == {(1, 1, 1): True, (1, 1, -1): True, (-1, -1, 1): False, (-1, -1, -1): False, (0, 1, 1): True}


def test_context_tree_matches_a_direct_mixture(spark, empty):
    texts = {1: "abab abba", 2: "ab ab", 3: None, 4: "", 5: "Abab zz"}
    held_out = {5}
    docs = spark.createDataFrame([(i, t) for i, t in texts.items()], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in context_tree.score_texts(docs, F.col("doc_id") != 5).collect()}

    depth, pad = context_tree.DEPTH, b"\n" * context_tree.DEPTH
    coded = {i: pad + b" ".join((t or "").lower().encode().split()) + b"\n" for i, t in texts.items()}
    counts, children = collections.defaultdict(lambda: [0, 0]), collections.defaultdict(set)

    def steps(data):
        for at in range(depth, len(data)):
            for i in range(8):
                place, bit = (1 << i) | (data[at] >> (8 - i)), data[at] >> (7 - i) & 1
                yield [(data[at - d : at], place) for d in range(depth + 1)], bit

    for i, data in coded.items():
        for path, bit in steps(data):
            for d, node in enumerate(path):
                counts[node][bit] += i not in held_out
                if d < depth:
                    children[node].add(path[d + 1])

    def own(node):
        a, b = counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighted(node):
        if len(node[0]) == depth:
            return own(node)
        x, y = own(node), sum(map(weighted, children[node]))
        return math.log(0.5) + max(x, y) + math.log1p(math.exp(-abs(x - y)))

    for i, data in coded.items():
        total = 0.0
        for path, bit in steps(data):
            p, rest = 0.0, 1.0
            for d, node in enumerate(path):
                stop = 1.0 if d == depth else math.exp(own(node) + math.log(0.5) - weighted(node))
                p += rest * stop * (counts[node][bit] + 0.5) / (sum(counts[node]) + 1)
                rest *= 1 - stop
            total += math.log10(p)
        assert rows[i]["score"] == pytest.approx(total, abs=1e-4)
    words = collections.Counter("abab abba ab ab".split()) | {"": 4}
    n, v = sum(words.values()), len(words)
    assert rows[5]["base_score"] == pytest.approx(
        sum(math.log10((words.get(w, 0) + 0.1) / (n + 0.1 * (v + 1))) for w in ("abab", "zz", ""))
    )
    assert (rows[5]["n_tokens"], rows[5]["n_known"], rows[5]["train_tokens"]) == (3, 2, 8)
    assert context_tree.score_texts(empty, F.lit(True)).count() == 0


def test_near_duplicates(documents, empty):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(documents).collect()}
    assert found[60] == found[61] == found[1] == 1 and found[62] == 2
    assert found[50] == found[51] == found[52] == 50
    assert all(found[i] == i for i in [*range(40), 53, 54, 55, 56])
    assert near_duplicates.duplicate_classes(empty).count() == 0


def similarity_by_definition(a, b):
    """Chance that the same five-word run arrives first in both texts."""

    def weights(text):
        words = text.lower().split()
        return collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    x, y = weights(a), weights(b)
    every = x.keys() | y.keys()
    return sum(1 / sum(max(x[k] / x[z], y[k] / y[z]) for k in every) for z in x.keys() & y.keys())


def test_near_duplicates_of_a_family_match_brute_force(spark):
    """Texts with a common core and varying passages: many share bands with a text that is not similar."""
    rnd = random.Random(11)
    passages = [[f"p{p}w{w}" for w in range(6)] for p in range(15)]
    core = [f"core{w}" for w in range(60)]
    texts = [" ".join(core + sum((passages[p] for p in sorted(rnd.sample(range(15), 3))), [])) for _ in range(110)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.duplicate_classes(rows).collect()}
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if similarity_by_definition(texts[a], texts[b]) >= 0.8]
    expected = list(range(len(texts)))
    for _ in texts:
        before = list(expected)
        for a, b in links:
            expected[a] = expected[b] = min(expected[a], expected[b])
        if before == expected:
            break
    assert len(links) > 10 and found == dict(enumerate(expected))


def test_register_agreement_estimates_the_similarity():
    rnd = random.Random(3)
    a = [rnd.choice("abcdefg").encode() for _ in range(400)]
    b = [*a[:330], *(b"z%d" % i for i in range(70))]
    left, right = near_duplicates.signatures([a, b], 4000)
    exact = near_duplicates.probability_jaccard(*(near_duplicates.weighted_shingles([x])[1:] for x in (a, b)))
    assert (left == right).mean() == pytest.approx(exact, abs=0.03)


def test_page_text(spark):
    menu = " ".join(f"menu{i}" for i in range(30))
    article = (
        '<html><head><title>t</title></head><body><nav>go</nav><div class="cookie notice">ok?</div><article><h1>A &amp; B</h1>'
        "<p>one\n two<br>three<p>four</article><div id=comments>me too</div><script>x='</p>'</script></body></html>"
    )
    pages = [
        (1, "http://a/1", article), (2, "http://a/2", article), (3, "http://b/1", f"<div>{menu}</div><p>first own text</p>"),
        (4, "http://b/2", f"<div>{menu}</div><p>second own text</p>"), (5, None, None), (6, "", ""), (7, "http://c", "<p"),
    ]
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, host string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_pages(rows).collect()}
    whole = "A & B\n\none two\n\nthree\n\nfour"
    assert found == {1: whole, 2: whole, 3: "first own text", 4: "second own text", 5: "", 6: "", 7: "<p"}
    assert page_text.extract_pages(rows.limit(0)).count() == 0


def test_wrappers_do_not_hide_the_article():
    def kept(page):
        return page_text.extract_shard([page])[0]

    article = "<article><p>the whole article</p></article>"
    assert kept(f'<div class="content-sidebar-wrap">{article}<div class="sidebar">more</div></div>') == "the whole article"
    assert kept(f"<form id=page><nav>go</nav>{article}</form>") == "the whole article"
    assert kept(f'<main><div class="has-social tags">{article}</div></main>') == "the whole article"
    comments = '<div id="comments"><article class="comment">me too, and at much greater length</article></div>'
    assert kept(article + comments) == "the whole article"
    assert kept(f"{article}<aside><article>a teaser that is longer than that</article></aside>") == "the whole article"


def test_text_beside_an_article_stays_if_unique():
    menu = " ".join(f"menu{i}" for i in range(30))
    pages = [f"<article>teaser {i}</article><div>{menu}</div><div>{i} has its body here</div>" for i in range(2)]
    assert page_text.extract_shard(pages) == [f"teaser {i}\n\n{i} has its body here" for i in range(2)]


def test_shards_of_a_host_drop_the_same_passages(spark):
    pages = []
    for i in range(60):
        passage = " ".join(f"passage{i // 2}w{w}" for w in range(20))
        pages.append((i, f"http://a/{i}", f"<p>own{i}</p><div>{passage}</div><p>end{i}</p>"))
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in page_text.extract_pages(rows, shard_chars=2_000).collect()}
    assert found == {i: f"own{i}\n\nend{i}" for i in range(60)}


def test_classifiers_hold_out(spark, empty):
    """The insult below is made up for the test."""
    rnd = random.Random(9)
    rows, labels = [], []
    for i in range(600):
        text, toxic, good = sentence(rnd, 60), i % 5 == 0, i % 3 != 0
        text = text.replace(" ", " zounderkite ", 2) if toxic else text
        text = text if good else text.replace(" ", "$$$ ")
        rows.append((i, text, "s", "en", None, None))
        labels.append((i, int(toxic), int(good)))
    docs = spark.createDataFrame([*rows, (900, None, None, None, None, None)], DOCS)
    marks = spark.createDataFrame([*labels, (901, None, None)], "doc_id long, toxic int, quality int")
    known = marks.filter("doc_id < 400 or doc_id > 900")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, known)).join(marks, "doc_id").filter("doc_id >= 400")
    assert scored.filter("(score >= 0.5) = (toxic = 1)").count() >= 195
    scored = quality_views.score_quality(docs, quality_views.fit_quality(docs, known)).join(marks, "doc_id").filter("doc_id >= 400")
    assert scored.filter("(score >= 0.5) = (quality = 1)").count() >= 195
    for model in (toxicity.fit_toxicity(empty, marks), toxicity.fit_toxicity(docs, marks.limit(0))):
        assert toxicity.score_toxicity(docs, model).filter("score < 0.5").count() == 601
    assert quality_views.score_quality(docs, quality_views.fit_quality(empty, marks)).filter("score > 0.5").count() == 601


def test_pipeline_keeps_one_of_repeated_rows(spark):
    rnd = random.Random(2)
    a, b, c = (sentence(rnd) for _ in range(3))
    rows = [(1, a), (1, a), (2, b), (None, a), (None, c), (None, c), (None, c + " more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert len(kept) == 3 and {(1, a), (2, b)} < set(kept)
    assert [t in (c, c + " more") for i, t in kept if i is None] == [True]
