"""Connected components of links between keys, as a few joins per round."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.llm.tables import saved


def connected(links: DataFrame, save: Callable[[DataFrame, str], DataFrame] = saved) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node of ``links`` (``a``, ``b``).

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones; the number of rounds grows with the
    logarithm of the longest path.  ``save`` writes each round to the shared folder.
    """
    edges = save(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "components",
    )
    before = None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("root"))
        larger = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), "root")
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(
            F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        edges = save(smaller.where("node <> root").distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.union(edges.select(F.col("root").alias("node"), "root").distinct())
        before = now
