"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opencatalog.session import cut_lineage


def _star(pairs: DataFrame, large: bool) -> DataFrame:
    """Link the neighbours of each node, larger or smaller ones, to the smallest of them."""
    both = pairs.select("a", "b").unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if not large:
        both = both.filter("b < a")
    least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    out = both.join(least, "a")
    if large:
        out = out.filter("b > a").select(F.col("m").alias("a"), "b")
    else:
        out = (out.select(F.col("m").alias("a"), "b")
               .unionByName(least.select(F.col("m").alias("a"), F.col("a").alias("b"))))
    return out.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """From links (a, b), each node ``b`` that isn't the smallest of its component, with that one as ``a``.

    Every step is a grouped minimum and a join, so a node with very many
    links is never gathered in one place. The number of steps grows with the
    logarithm of the number of nodes.
    """
    links = cut_lineage(links.select("a", "b").filter("a <> b").distinct())
    state = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return links
        state = now
        links = cut_lineage(_star(_star(links, large=True), large=False))


