"""Connected components of links between keys, as a few joins per step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.sources.sinks import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (columns ``a`` and ``b``).

    Every node points to a smaller one.  A step first points the larger
    neighbours of each node to its smallest neighbour, then does the same with
    the smaller ones, until nothing changes; the number of steps grows with the
    logarithm of the longest chain of links.  Each step is written to the shared
    work folder, so plans stay short and a lost executor repeats one step at most.
    Links to null or to oneself do not count.
    """
    pointers = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct(), "components")
    state = None
    while True:
        neighbours = pointers.unionByName(pointers.select(F.col("to").alias("node"), F.col("node").alias("to")))
        smallest = neighbours.groupBy("node").agg(F.min("to").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = neighbours.join(smallest, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("low").alias("to"))
        pointers = materialize(smaller.where("node <> to").distinct(), "components")
        before, state = state, pointers.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            roots = pointers.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            return pointers.withColumnRenamed("to", "component").unionByName(roots)
