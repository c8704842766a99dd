"""Quality filtering by rules that vote, weighed by weak supervision.

Each rule looks at one property of a text and votes good, bad or abstains.
Expectation-maximisation over the counts of vote patterns estimates how
reliable every vote is, without labels, and gives each document a posterior
probability of being good. One noisy rule can then no longer reject a
document that all the others find clean.

Everything per document is built from Spark's own functions. Only the counts
of distinct vote patterns, at most 3 to the power of the number of rules,
reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import stored

_BLANK = r"[\x20\x09-\x0D]"


@dataclass(frozen=True)
class Rule:
    """Votes bad (-1) where ``bad`` holds, else good (1) where ``good`` holds, else abstains (0)."""

    name: str
    bad: str
    good: str

    @property
    def vote(self) -> Column:
        return F.when(F.expr(self.bad), -1).when(F.expr(self.good), 1).otherwise(0)


#: Shares are of word characters, words, lines or letters, as each name says.
RULES = (
    Rule("symbols", "n_symbols > 0.04 * word_chars", "n_symbols < 0.005 * word_chars"),
    Rule("repeated_words", "n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.1 * n_words"),
    Rule("repeated_lines", "n_dup_lines > 0.3 * n_lines", "n_dup_lines = 0 and n_lines >= 3"),
    Rule("capitals", "n_upper > 0.3 * word_chars", "n_upper < 0.1 * word_chars"),
    Rule("exclamations", "n_shouts > 0.05 * n_words", "n_shouts < 0.01 * n_words"),
    Rule("word_length", "word_chars > 12 * n_words or word_chars < 3 * n_words", "word_chars between 4 * n_words and 9 * n_words"),
    Rule("sentences", "n_stops < 0.01 * n_words", "n_stops between 0.03 * n_words and 0.3 * n_words"),
    Rule("vocabulary", "n_distinct < 0.2 * n_words and n_words < 2000", "n_distinct > 0.45 * n_words"),
)


def text_counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that the rules and the basic filter use, for whole texts.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts
    the words inside three-word windows that occur at least twice in the text;
    equal windows are found by sorting their hashes together with their places,
    so the time stays in proportion to the text's length. A null text is empty.
    """
    text = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = text.select(
        "doc_id",
        F.expr(f"filter(split(text, r'{_BLANK}+'), w -> w != '')").alias("words"),
        F.expr(f"filter(split(text, '\\n'), l -> l rlike r'[^\\x20\\x09-\\x0D]')").alias("lines"),
        F.expr("regexp_count(text, r'[#*$%&|<>]')").alias("n_symbols"),
        F.expr(r"regexp_count(text, r'\p{Lu}')").alias("n_upper"),
        F.expr(r"regexp_count(text, r'!')").alias("n_shouts"),
        F.expr(r"regexp_count(text, r'[.?!…。](?=\s|$)')").alias("n_stops"),
    )
    windows = split.select(
        "*",
        F.expr(
            "transform(slice(words, 1, greatest(size(words) - 2, 0)),"
            " (w, i) -> named_struct('h', xxhash64(w, words[i + 1], words[i + 2]), 'i', i))"
        ).alias("windows"),
    ).withColumn(
        "windows",
        F.expr("if(size(array_distinct(windows.h)) < size(windows), sort_array(windows), slice(windows, 1, 0))"),
    )
    found = windows.withColumn(
        "repeated",
        F.expr(
            "sort_array(filter(windows, (w, k) -> (k > 0 and windows[k - 1].h = w.h)"
            " or (k + 1 < size(windows) and windows[k + 1].h = w.h)).i)"
        ),
    )
    covered = (
        "aggregate(repeated, named_struct('n', 0L, 'end', 0),"
        " (a, p) -> named_struct('n', a.n + p + 3 - greatest(a.end, p), 'end', p + 3), a -> a.n)"
    )
    return found.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.col("n_symbols").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr(covered).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        "n_upper",
        "n_shouts",
        "n_stops",
        F.size(F.array_distinct("words")).alias("n_distinct"),
    )


def learn_votes(patterns: dict[tuple[int, ...], int], rounds: int = 200) -> tuple[float, list[dict[int, float]]]:
    """Log odds of a good document before any vote, and what each rule's votes add to them.

    ``patterns`` counts the documents of each combination of votes. A document
    starts out as good if no rule calls it bad, as open if one does and as bad
    if more do; that start also fixes which of the two hidden classes is good.
    """
    total = sum(patterns.values())
    rules = len(next(iter(patterns), ()))
    good = {p: (0.95, 0.5, 0.05)[min(p.count(-1), 2)] for p in patterns}
    odds, added = 0.0, [{-1: 0.0, 0: 0.0, 1: 0.0} for _ in range(rules)]
    for _ in range(rounds if total else 0):
        n_good = sum(n * good[p] for p, n in patterns.items())
        odds = math.log((n_good + 1) / (total - n_good + 1))
        added = []
        for j in range(rules):
            votes = {v: [0.5, 0.5] for v in (-1, 0, 1)}
            for p, n in patterns.items():
                votes[p[j]][0] += n * good[p]
                votes[p[j]][1] += n * (1 - good[p])
            added.append(
                {v: math.log(g / (n_good + 1.5)) - math.log(b / (total - n_good + 1.5)) for v, (g, b) in votes.items()}
            )
        moved = 0.0
        for p in patterns:
            z = odds + sum(a[v] for a, v in zip(added, p, strict=True))
            new = 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))
            moved = max(moved, abs(new - good[p]))
            good[p] = new
        if moved < 1e-6:
            break
    return odds, added


def judge(documents: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50) -> DataFrame:
    """Counts, ``base_failed``, posterior ``quality`` and ``kept`` for every row of ``documents(doc_id, text)``.

    ``base_failed`` marks texts of fewer than ``min_words`` words or with more
    than half their words in repeated windows; they are never kept. The votes
    are weighed on all other documents; where there are none, ``quality`` is 0.
    """
    counts = text_counts(documents).withColumn(
        "base_failed", F.expr(f"n_words < {int(min_words)} or 100 * n_repeat_words > 50 * n_words")
    )
    votes = [f"vote_{r.name}" for r in rules]
    voted = stored(
        counts.select("*", *(r.vote.alias(v) for r, v in zip(rules, votes, strict=True))), "rule-votes"
    )
    patterns = voted.filter(~F.col("base_failed")).groupBy(*votes).count().collect()
    if not patterns:
        return voted.withColumn("quality", F.lit(0.0)).withColumn("kept", F.lit(False))
    odds, added = learn_votes({tuple(r[:-1]): r[-1] for r in patterns})
    logit = F.lit(odds)
    for vote, add in zip(votes, added, strict=True):
        logit = logit + F.when(F.col(vote) == -1, add[-1]).when(F.col(vote) == 1, add[1]).otherwise(add[0])
    return voted.withColumn("quality", 1 / (1 + F.exp(-logit))).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)
    )
