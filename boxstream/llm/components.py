"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstream.llm.common import NARROW_ROWS, cut_lineage


def _to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link the neighbours of every node to the least node among them and the node.

    With both_ways, larger neighbours are linked; else the node and its smaller ones.
    """
    if both_ways:
        links = links.union(links.select("b", "a"))
    else:
        links = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    joined = links.join(least, "a")
    if both_ways:
        moved = joined.where("b > a").select(F.col("least").alias("a"), "b")
    else:
        moved = joined.select(F.col("least").alias("a"), "b").union(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: columns node and component.

    `links` has two columns of ids. A component is named by its smallest id.
    Links are moved, in alternation, to the least node next to each node,
    until every node hangs on the least one of its component; the number of
    passes grows with the logarithm of the component's size.
    """
    a, b = links.columns
    links = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a != b").distinct()
    links = cut_lineage(links, NARROW_ROWS)
    before = None
    while True:
        for both_ways in (True, False):
            links = cut_lineage(_to_least(links, both_ways), NARROW_ROWS)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = links.select(F.col("b").alias("node"), F.col("a").alias("component"))
    return members.union(links.select("a", "a").distinct())
