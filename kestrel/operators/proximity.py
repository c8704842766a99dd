"""How closely shared use links cards and terminals to cards with confirmed fraud.

A walk starts at a random card with confirmed fraud and goes on, from card to
terminal to card, over links of shared use; before each step it returns to a
random such card with a fixed chance. A node's score is the share of time spent there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.velocity import latest_verdicts
from kestrel.session import shared_root

GO_ON = 0.85
TOLERANCE = 0.005


def _spread(links: DataFrame, of: str, to: str, amounts: DataFrame) -> DataFrame:
    """What each ``to`` node receives if every ``of`` node deals its ``amount`` equally to its links."""
    return links.join(amounts, of).groupBy(to).agg((F.sum(F.col("amount") / F.col(f"n_{of}")) * GO_ON).alias("amount"))


def fraud_proximity(facts: DataFrame, cases: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Score of each card and terminal: ``kind, id, n_links, is_seed, score, lift``.

    A lift above 1 means closer to confirmed fraud than chance. Scores are summed by
    length of walk until what is missing is below ``tolerance`` of every score, and then
    scaled to a sum of 1. Only one row of figures per round reaches the driver. Without
    confirmed fraud all scores are 0.
    """
    spark = facts.sparkSession
    shared_root(spark)
    uses = facts.filter(F.col("card_num").isNotNull() & F.col("terminal").isNotNull())
    links = uses.select(F.col("card_num").alias("card"), "terminal").distinct().checkpoint()
    degree = {kind: links.groupBy(kind).agg(F.count(F.lit(1)).alias(f"n_{kind}")) for kind in ("card", "terminal")}
    links = links.join(degree["card"], "card").join(degree["terminal"], "terminal").checkpoint()
    confirmed = latest_verdicts(cases).filter("is_fraud").select("trans_id")
    seeds = uses.join(confirmed, "trans_id", "left_semi").select(F.col("card_num").alias("card")).distinct()
    seeds = seeds.withColumn("is_seed", F.lit(True))
    cards = degree["card"].join(seeds, "card", "left").na.fill(False, ["is_seed"]).checkpoint()
    n_seeds = cards.filter("is_seed").count()
    start = F.when(F.col("is_seed"), F.lit((1 - GO_ON) / max(n_seeds, 1))).otherwise(F.lit(0.0))
    cards = cards.withColumns({"score": start, "amount": start})

    reached, left, scale = 0, GO_ON**2, 1.0
    while n_seeds:
        # A longer walk adds at most this much per link: dealing out evens amounts per link, it never raises them.
        figures = cards.agg(
            F.count_if(F.col("score") > 0).alias("reached"),
            F.sum("score").alias("total"),
            F.max(F.col("amount") / F.col("n_card")).alias("most"),
            F.min(F.when(F.col("score") > 0, F.col("score") / F.col("n_card"))).alias("least"),
        ).first()
        if figures["reached"] == reached and figures["most"] * left / (1 - left) <= tolerance * figures["least"]:
            # each visit to a card is followed by one to a terminal, unless the walk returns first
            scale = 1 / (figures["total"] * (1 + GO_ON))
            break
        reached = figures["reached"]
        sent = cards.filter("amount > 0").select("card", "amount")
        came = _spread(links, "terminal", "card", _spread(links, "card", "terminal", sent))
        added = F.coalesce("came", F.lit(0.0))
        cards = (
            cards.drop("amount")
            .join(came.withColumnRenamed("amount", "came"), "card", "left")
            .select("card", "n_card", "is_seed", (F.col("score") + added).alias("score"), added.alias("amount"))
            .checkpoint()
        )

    cards = cards.withColumn("score", F.col("score") * scale)
    at_terminals = _spread(links, "card", "terminal", cards.select("card", F.col("score").alias("amount")))
    terminals = degree["terminal"].join(at_terminals, "terminal")
    nodes = cards.select(F.lit("card").alias("kind"), F.col("card").alias("id"), F.col("n_card").alias("n_links"), "is_seed", "score")
    nodes = nodes.unionByName(
        terminals.select(
            F.lit("terminal").alias("kind"), F.col("terminal").alias("id"), F.col("n_terminal").alias("n_links"),
            F.lit(False).alias("is_seed"), F.col("amount").alias("score"),
        )
    )
    ends = 2 * links.count()
    return nodes.withColumn("lift", F.col("score") * F.lit(float(ends)) / F.col("n_links"))
