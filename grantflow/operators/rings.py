"""Strongly connected components: nodes of a directed graph that all reach each other."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.sources.sinks import materialize


def strong_components(links: DataFrame) -> DataFrame:
    """``node`` and ``ring`` (its smallest node) for every node of ``links`` (``a`` to ``b``) that lies on a cycle.

    Every node learns the smallest node that reaches it and the smallest that it
    reaches.  Where both are the same, the node is in that one's component.  All
    nodes of a component agree on the two, so links between nodes that do not
    are dropped, and what is left goes round again.
    """
    links = materialize(_without_ends(links.where("a <> b").select("a", "b").distinct()), "ring-links")
    found = []
    while not links.isEmpty():
        before = _smallest_source(links)
        after = _smallest_source(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).withColumnRenamed("low", "end")
        ends = materialize(before.join(after, "node"), "ring-ends")
        found.append(ends.where("low = end").select("node", F.col("low").alias("ring")))
        start, stop = (ends.select(F.col("node").alias(c), F.col("low").alias(f"low_{c}"), F.col("end").alias(f"end_{c}")) for c in "ab")
        agreed = links.join(start, "a").join(stop, "b").where("low_a = low_b AND end_a = end_b AND low_a <> end_a")
        links = materialize(_without_ends(agreed.select("a", "b")), "ring-links")
    if not found:
        return links.select(F.col("a").alias("node"), F.col("b").alias("ring"))
    rings = reduce(DataFrame.unionByName, found)
    return rings.join(rings.groupBy("ring").count().where("count > 1").select("ring"), "ring").select("node", "ring")


def _without_ends(links: DataFrame) -> DataFrame:
    """``links`` without those from nodes that nothing leads to and to nodes that lead nowhere: most of a sparse graph."""
    sources, targets = links.select(F.col("a").alias("b")).distinct(), links.select(F.col("b").alias("a")).distinct()
    return links.join(targets, "a", "left_semi").join(sources, "b", "left_semi").select("a", "b")


def _smallest_source(links: DataFrame) -> DataFrame:
    """For every node the smallest node that reaches it, itself included (``low``).

    A step passes what nodes have found along their links, and also lets a node
    take over what its find has found itself, so long chains take few steps.
    """
    labels = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("low", F.col("node"))
    state = None
    while True:
        found = labels.withColumnsRenamed({"node": "a", "low": "lower"})
        passed = links.join(found, "a").select(F.col("b").alias("node"), F.col("lower").alias("low"))
        taken = labels.withColumnRenamed("low", "a").join(found, "a").select("node", F.col("lower").alias("low"))
        labels = materialize(labels.unionByName(passed).unionByName(taken).groupBy("node").agg(F.min("low").alias("low")), "ring-labels")
        before, state = state, labels.agg(F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return labels
