"""Groups whose members overlap most, such as projects with common donors.

One member of many groups puts all of them in pairs, so the pairs outgrow any
input.  They are counted where they arise instead: groups are numbered and cut
into blocks, a task holds the counts between two blocks in one table, and only
the best of each group leave it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.operators.dedupe import top_per_key
from grantflow.sources.sinks import materialize

#: Groups in a block at most: two blocks make a table of 64 MB.
BLOCK = 4096


def most_alike(given: DataFrame, group: str, member: str, k: int, block: int | None = None) -> DataFrame:
    """For every group the ``k`` others with the highest Jaccard similarity, numbered 1 to k in ``rank``.

    ``given`` holds each pair of ``group`` (never null) and ``member`` once and
    is read twice.  Ties go to more ``shared`` members, then to the smaller
    ``other`` group.  Groups without a shared member never meet.
    """
    sizes = given.groupBy(group).agg(F.count("*").alias("members")).orderBy(group)
    numbered = materialize(sizes.rdd.zipWithIndex().map(lambda row: (*row[0], row[1])).toDF(
        f"`group` {sizes.schema[group].dataType.simpleString()}, members long, number long"), "numbered-groups")
    block = block or min(BLOCK, max(256, -(-numbered.count() // 16)))
    placed = numbered.select("group", "members", F.expr(f"int(number div {block})").alias("block"),
                             (F.col("number") % block).cast("int").alias("place"))

    parts = given.select(F.col(group).alias("group"), F.col(member).alias("member")).join(placed, "group").groupBy(
        "member", "block").agg(F.collect_list("place").alias("places"))
    parts = parts.groupBy("member").agg(F.collect_list(F.struct("block", "places")).alias("parts"))
    met = parts.select(F.explode("parts").alias("a"), "parts").select("a", F.explode("parts").alias("b")).where(
        "a.block < b.block OR a.block = b.block AND size(a.places) > 1")
    totals = placed.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", F.col("members").cast("int").alias("members")))).alias("all"))
    totals = totals.select(F.struct("block", F.col("all.members").alias("places")).alias("a"))
    heads = totals.crossJoin(totals.select(F.col("a").alias("b"))).where("a.block <= b.block")
    tables = heads.withColumn("head", F.lit(True)).unionByName(met.withColumn("head", F.lit(False))).select(
        F.col("a.block").alias("one"), F.col("b.block").alias("two"), "head",
        F.col("a.places").alias("ones"), F.col("b.places").alias("twos"))

    blocks = -(-numbered.count() // block)
    found = tables.repartition(max(1, blocks * (blocks + 1) // 2), "one", "two").sortWithinPartitions(
        "one", "two", F.desc("head")).mapInPandas(_counted(block, k), "number long, other long, shared long, similarity double")
    order = [F.desc("similarity"), F.desc("shared"), F.asc("other")]
    names = [numbered.select(F.col("number").alias(n), F.col("group").alias(name)) for n, name in (("number", group), ("other", "_other"))]
    return top_per_key(found, ["number"], order, k).join(names[0], "number").join(names[1], "other").select(
        group, "rank", F.col("_other").alias("other"), "shared", "similarity")


def _counted(block: int, k: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Best pairs of each two blocks; their rows follow a head row with the sizes of all their groups."""

    def best(one: int, two: int, ones: np.ndarray, twos: np.ndarray, table: np.ndarray) -> Iterator[pd.DataFrame]:
        if one == two:
            np.fill_diagonal(table, 0)
        yield from nearest(one * block, two * block, ones, twos, table, k)
        if one != two:
            yield from nearest(two * block, one * block, twos, ones, table.T, k)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        for batch in batches:
            for one, two, head, ones, twos in batch.itertuples(index=False):
                if head:
                    if current:
                        yield from best(*current)
                    current = one, two, ones, twos, np.zeros((len(ones), len(twos)), np.int32)
                else:
                    current[-1][ones[:, None], twos] += 1
        if current:
            yield from best(*current)

    return count


def nearest(first: int, first_other: int, sizes: np.ndarray, other_sizes: np.ndarray, table: np.ndarray,
            k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` most similar columns of each row of ``table``, which counts shared members; numbers start at the given ones."""
    rows, width = np.flatnonzero(table.any(axis=1)), len(other_sizes)
    for start in range(0, len(rows), 256):
        some = rows[start:start + 256]
        shared = table[some].astype(np.float64)
        similarity = shared / (sizes[some, None] + other_sizes - shared)
        column = np.argpartition(similarity, max(0, width - k), axis=1)[:, max(0, width - k):]
        last = similarity[np.arange(len(some)), column[:, 0], None]  # the k-th similarity, if there are more than k columns
        tied = np.flatnonzero((similarity >= last).sum(axis=1) > k)
        if len(tied):  # above it all are kept, at it those with more shared members and smaller numbers
            at, worth = similarity[tied] == last[tied], shared[tied] * width + np.arange(width)[::-1]
            worth = np.where(at, worth, np.where(similarity[tied] > last[tied], np.inf, -1))
            column[tied] = np.argpartition(worth, width - k, axis=1)[:, width - k:]
        row = np.repeat(np.arange(len(some)), column.shape[1])
        column = column.ravel()
        met = shared[row, column] > 0
        row, column = row[met], column[met]
        yield pd.DataFrame({"number": first + some[row], "other": first_other + column,
                            "shared": shared[row, column].astype(np.int64), "similarity": similarity[row, column]})
