"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored


def _to_lowest(edges: DataFrame, only_lower: bool) -> DataFrame:
    """Links the neighbours of each node to its lowest neighbour, or to itself where it is lower.

    With ``only_lower``, lower neighbours move; otherwise higher ones. The
    minimum comes from a partial aggregate, so a node with very many links is
    never gathered in one place.
    """
    both = edges if only_lower else edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
    moved = both.join(lowest, "a")
    if only_lower:
        moved = moved.select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e")).select("e.*")
    else:
        moved = moved.where("b > a").select(F.col("b").alias("a"), "low")
    return moved.where("a > low").select("a", F.col("low").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node with a link that isn't the root of its component.

    edges has two columns of one ordered type. The root is the lowest node. Each
    step pulls links towards lower nodes until nothing moves any more, which
    takes a number of steps that grows with the logarithm of the size.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    before = None
    while True:
        links = stored(_to_lowest(_to_lowest(links, only_lower=False), only_lower=True), "components")
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
