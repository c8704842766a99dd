"""Identity rings: clients linked by a shared phone or passport number.

Hub values (one phone shared by many clients) are turned into a star around
their least client, so the edge count stays linear in the number of clients.
The rings are the connected components of these edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators import components


def identity_edges(clients: DataFrame, link_columns: tuple[str, ...] = ("phone", "passport_num")) -> DataFrame:
    """Undirected edges ``(src, dst)`` between clients sharing a non-NULL link value."""
    edges = None
    for c in link_columns:
        holders = clients.filter(F.col(c).isNotNull()).select(F.col(c).alias("_v"), "client_id")
        hub = holders.groupBy("_v").agg(F.min("client_id").alias("_hub"))
        star = holders.join(hub, "_v").filter(F.col("client_id") != F.col("_hub"))
        part = star.select(F.col("_hub").alias("src"), F.col("client_id").alias("dst"))
        edges = part if edges is None else edges.unionByName(part)
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.distinct()


def connected_components(clients: DataFrame) -> DataFrame:
    """``client_id, component, size``: component is the least client id in the ring."""
    nodes = clients.select("client_id").filter(F.col("client_id").isNotNull()).distinct()
    rings = components.connected_components(identity_edges(clients))
    labels = nodes.join(rings, F.col("client_id") == F.col("node"), "left").select(
        "client_id", F.coalesce("component", "client_id").alias("component")
    )
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select("client_id", "component", "size")
