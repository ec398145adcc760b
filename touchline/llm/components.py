"""Connected components of a graph given as pairs of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.storage import stored


def _pairs(node: str, target: str):
    return F.col(node).cast("bigint").alias("node"), F.col(target).cast("bigint").alias("root")


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def components(edges: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """Smallest id reachable from every id that has an edge: ``node``, ``root``.

    Alternates two steps until nothing changes: each node points its larger
    neighbours, then its smaller ones, to the smallest id among them. Trees
    flatten into stars after a number of rounds that grows with the logarithm
    of the graph's size. Minima are combined before each shuffle, a node with
    very many edges is split by the adaptive join, and no edge list is ever
    gathered. Self-loops and repeated edges are allowed; ids must not be null.
    """
    links = edges.where(F.col(first) != F.col(second)).select(
        F.greatest(first, second).cast("bigint").alias("node"), F.least(first, second).cast("bigint").alias("root")
    )
    links = stored(links.distinct(), "components")
    seen = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(*_pairs("root", "node")))
        least = both.groupBy(F.col("node").alias("hub")).agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = (
            both.where(F.col("root") > F.col("node"))
            .join(least, F.col("node") == F.col("hub"))
            .select(*_pairs("root", "least"))
            .distinct()
        )
        least = larger.groupBy(F.col("node").alias("hub")).agg(F.min("root").alias("least"))
        smaller = larger.join(least, F.col("node") == F.col("hub"))
        links = stored(
            smaller.select(*_pairs("root", "least"))
            .where(F.col("node") != F.col("root"))
            .unionByName(least.select(*_pairs("hub", "least")))
            .distinct(),
            "components",
        )
        now = _fingerprint(links)
        if now == seen:
            return links
        seen = now
