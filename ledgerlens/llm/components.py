"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import join_groups, stored


def _with_smallest(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each edge (a, b) with the smallest b of its a, as column `least`; and each a with its `least`."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("group_size"))
    least = stored(least, "least")
    return join_groups(edges, least, ["a"], edges.count()).drop("group_size"), least.select("a", "least")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every a has one edge only, to a b that is no a itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("out")),
                                          F.struct(F.col("b").alias("id"), F.lit(0).alias("out")))).alias("end"))
    ids = ends.groupBy("end.id").agg(F.sum("end.out").alias("out"), F.min("end.out").alias("centre"))
    return ids.filter("out > 1 or (out = 1 and centre = 0)").isEmpty()


def components(links: DataFrame) -> DataFrame:
    """(a, b) for every linked id a that isn't the smallest of its component, with that smallest id b.

    `links` has the columns a and b.  In each turn every id tells its
    neighbours the smallest id it knows (first the larger neighbours, then the
    smaller ones), until all edges point at the smallest id of their component.
    """
    ordered = links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(ordered.distinct(), "links")
    while not _all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large, _ = _with_smallest(both)
        large = large.filter("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small, least = _with_smallest(stored(large.distinct(), "larger"))
        others = small.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(others.unionByName(least.toDF("a", "b")).distinct(), "links")
    return edges
