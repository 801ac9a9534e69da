"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailbank.llm.stored import stored


def _settled(links: DataFrame) -> bool:
    """Whether every node is tied to one smaller node only, and that one to none."""
    ties = links.unionByName(links.select(F.col("dst").alias("src"), "dst"))
    return ties.groupBy("src").agg(F.min("dst").alias("low"), F.max("dst").alias("high")).where("low <> high").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (src, dst); a component is named after its smallest node.

    Alternates two steps until every node is tied to the smallest one it can reach: every node ties its larger
    neighbours, then its smaller ones, to the smallest neighbour.  The table
    never grows, nodes with very many links are only ever reduced to a
    minimum, and no component is gathered in one place.  Links with a null
    end and links of a node with itself are ignored.
    """
    links = links.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where("src is not null and dst is not null and src <> dst").distinct()
    links = stored(links, "links")
    while not _settled(links):
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        nearest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("low"))
        larger = both.where("dst > src").join(nearest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
        nearest = larger.groupBy("src").agg(F.min("dst").alias("low"))
        smaller = larger.join(nearest, "src").where("dst <> low").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        links = stored(smaller.unionByName(nearest.select("src", F.col("low").alias("dst"))).distinct(), "links")
    tops = links.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return links.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(tops)
