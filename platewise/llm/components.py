"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from platewise.llm.scratch import stored


def components(links: DataFrame) -> DataFrame:
    """The component (its smallest node) of every node in ``links`` (columns a, b).

    Links are moved until each leads from a node to the smallest of its component. Every
    round reduces the neighbours of a node to their smallest before it joins them, so a node
    with very many links makes no large group.
    """
    ordered = F.struct(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.where("a != b").select(ordered.alias("l")).select("l.*").distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("top"))
        # Larger neighbours are linked to the smallest one, then smaller neighbours.
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("top").alias("b")).distinct()
        least = links.groupBy("a").agg(F.min("b").alias("top"))
        moved = links.join(least, "a")
        top = F.col("top").alias("b")
        smaller = moved.where("b != top").select(F.col("b").alias("a"), top)
        links = stored(moved.select("a", top).unionByName(smaller).distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("top")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("top")).distinct()
            )
        state = now
