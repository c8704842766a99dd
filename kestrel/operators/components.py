"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import new_work_dir


def _stored(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "components")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every end of ``edges(src, dst)``; the component is its least node.

    Each round turns every node's neighbourhood into a star around its least
    member, first with the larger neighbours and then with the smaller ones.
    Stars merge pairwise, so even a long chain takes a number of rounds that
    grows with the logarithm of its length. Every round is written to the
    shared checkpoint folder; it ends when a round changes nothing. Null ends
    and loops are ignored, except that a node with only a loop is its own
    component.
    """
    edges = edges.select("src", "dst").filter("src is not null and dst is not null")
    alone = edges.filter("src = dst").select(F.col("src").alias("node")).distinct()
    links = _stored(
        edges.filter("src != dst").select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).distinct()
    )

    def state(df: DataFrame):
        return df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()

    before = state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (
            large.join(least, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b")
            .filter("a != b")
            .distinct()
        )
        links = _stored(small)
        now = state(links)
        if now == before:
            break
        before = now
    joined = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = joined.select(F.col("component").alias("node")).distinct().select("node", F.col("node").alias("component"))
    found = joined.unionByName(roots)
    return found.unionByName(alone.join(found, "node", "left_anti").select("node", F.col("node").alias("component")))
