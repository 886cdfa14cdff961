"""Nearest neighbours through low-dimensional stable projections.

Vectors are projected to a few dimensions by normal random directions.  The
squared projected distance of two vectors, divided by their squared distance,
then follows a chi-square distribution.  A kd-tree over the projections yields
candidates nearest first; each is verified by its true distance, until the
chi-square test says that a closer vector would already have come up.

The top of the tree cuts the projected space into regions, which Spark searches
side by side.  A query first visits its own region.  The distances found there
let the same test rule out most other regions when the vectors form clusters;
vectors without any structure leave little to rule out.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantflow.llm.tables import saved

DIMENSIONS = 8  # even, so the chi-square distribution has a closed form
LEAF_VECTORS = 64
# Vectors of one block, which has a tree of its own, and queries that visit it together.
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 4_096
# Regions are cut at medians of up to this many vectors, at least 16 for each region; every vector is indexed.
SAMPLE_VECTORS = 200_000


def chi_square_cdf(x: float) -> float:
    """Probability that a chi-square variable with ``DIMENSIONS`` degrees of freedom is at most ``x``."""
    if x > 700:
        return 1.0
    terms = (math.pow(x / 2, k) / math.factorial(k) for k in range(DIMENSIONS // 2))
    return 1 - math.exp(-x / 2) * sum(terms)


def chi_square_quantile(probability: float) -> float:
    """The value that a chi-square variable stays below with ``probability``."""
    low, high = 0.0, 700.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_cdf(middle) < probability else (low, middle)
    return high


@lru_cache
def directions(size: int) -> np.ndarray:
    """Random directions for vectors of ``size`` components, the same in every task."""
    return np.random.default_rng(7).standard_normal((size, DIMENSIONS))


def squared_gaps(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of a projected point from boxes; 0 inside, and where only rounding tells it from 0."""
    gap = np.maximum(0, np.maximum(low - point, point - high))
    near = (gap**2).sum(axis=1)
    near[near < 1e-12 * (point @ point)] = 0
    return near


@dataclass
class Regions:
    """Regions of the projected space: the leaves of a small kd-tree, as numbers from 0."""

    axis: np.ndarray
    value: np.ndarray
    children: np.ndarray  # per cut, what lies up to its value and beyond; ~n stands for region n

    @classmethod
    def fit(cls, points: np.ndarray, wanted: int) -> Regions:
        """Cut at medians of the widest dimension until there are ``wanted`` regions or no different points."""
        axes, values, children, n_regions = [], [], [], 0
        pending = [(points, wanted, None, 0)]
        while pending:
            part, wanted, parent, side = pending.pop()
            spread = np.ptp(part, axis=0) if len(part) else np.zeros(1)
            if wanted == 1 or not spread.any():
                child, n_regions = ~n_regions, n_regions + 1
            else:
                child, axis = len(axes), int(np.argmax(spread))
                along = part[:, axis]
                value = np.median(along)
                if value == along.max():
                    value = along[along < value].max()
                axes.append(axis)
                values.append(value)
                children.append([0, 0])
                pending += [(part[along <= value], wanted - wanted // 2, child, 0), (part[along > value], wanted // 2, child, 1)]
            if parent is not None:
                children[parent][side] = child
        return cls(np.array(axes, int), np.array(values), np.array(children, int).reshape(-1, 2))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Region of each point."""
        at = np.full(len(points), 0 if len(self.axis) else ~0)
        while (inner := np.flatnonzero(at >= 0)).size:
            cut = at[inner]
            at[inner] = self.children[cut, (points[inner, self.axis[cut]] > self.value[cut]).astype(int)]
        return ~at


@dataclass
class ProjectionTree:
    """A kd-tree over the projections of distinct vectors; its leaves are runs of ``order`` with bounding boxes."""

    vectors: np.ndarray
    ids: list[np.ndarray]
    order: np.ndarray
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> ProjectionTree:
        """Split at medians of the widest dimension down to leaves.  Equal vectors are one entry with many ids."""
        distinct, entry = np.unique(vectors, axis=0, return_inverse=True)
        by_entry = np.lexsort((ids, entry.ravel()))
        cuts = np.searchsorted(entry.ravel()[by_entry], np.arange(1, len(distinct)))
        points = distinct @ directions(vectors.shape[1])
        order, starts, pending = np.arange(len(distinct)), [], [(0, len(distinct))]
        while pending:
            start, end = pending.pop()
            if end - start <= LEAF_VECTORS:
                starts.append(start)
                continue
            part = order[start:end]
            widest = np.argmax(np.ptp(points[part], axis=0))
            middle = (end - start) // 2
            order[start:end] = part[np.argpartition(points[part, widest], middle)]
            pending += [(start + middle, end), (start, start + middle)]
        low = np.minimum.reduceat(points[order], starts)
        high = np.maximum.reduceat(points[order], starts)
        return cls(distinct, np.split(ids[by_entry], cuts), order, np.append(starts, len(order)), low, high)

    def nearest(self, query_id: int, query: np.ndarray, k: int, certainty: float, limit: float) -> list[tuple[float, int]]:
        """Up to ``k`` pairs of distance (at most ``limit``) and id, nearest first, ties by id; never the query's own id."""
        point = query @ directions(len(query))
        near = squared_gaps(point, self.low, self.high)
        leaves = np.argsort(near, kind="stable")
        best: list[tuple[float, int]] = []
        at, width = 0, 1
        while at < len(leaves):
            if len(best) == k:
                limit = best[-1][0]
            if near[leaves[at]] > 0 and (limit == 0 or chi_square_cdf(near[leaves[at]] / limit**2) >= certainty):
                break
            batch = leaves[at : at + width]
            entries = np.concatenate([self.order[self.starts[b] : self.starts[b + 1]] for b in batch])
            distance = np.sqrt(((self.vectors[entries] - query) ** 2).sum(axis=1))
            close = np.lexsort((entries, distance))
            if limit < math.inf:
                close = close[distance[close] <= limit]
            elif len(close) > k:
                close = close[distance[close] <= distance[close[k]]]
            found = [(float(distance[c]), int(i)) for c in close for i in self.ids[entries[c]][: k + 1] if i != query_id]
            best = sorted(best + found)[:k]
            at, width = at + width, min(32, width * 2)
        return best


def usable(vector: Column) -> Column:
    """True for a vector with a component other than zero and none that is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    certainty: float = 0.99,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest vectors found for every row that ``is_query`` (a condition on ``id``) picks.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``distance``.  Rows with a
    null id or an unusable vector take no part; of rows with one id, the
    smallest vector counts; vectors are compared with those of their own length.
    The index is a set of blocks, each small enough for one task: the regions of
    the projected space, large ones in several parts.  ``certainty`` is the
    chance, per query and block, that no nearer vector is left behind.
    """

    @F.pandas_udf("array<double>")
    def project(found: pd.Series) -> pd.Series:
        return pd.Series([vector @ directions(len(vector)) for vector in found], dtype=object)

    rows = saved(
        vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        .where(F.col("id").isNotNull() & usable(F.col("vector")))
        .groupBy("id").agg(F.min("vector").alias("vector"))
        .withColumn("size", F.size("vector")).withColumn("point", project("vector")),
        "projected-vectors",
    )
    sample = rows.select("point", "id").orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).toPandas()["point"]
    n_regions = max(1, min(math.ceil(rows.count() / BLOCK_VECTORS), len(sample) // 16))
    regions = Regions.fit(np.array(sample.tolist()).reshape(-1, DIMENSIONS), n_regions)

    @F.pandas_udf("int")
    def locate(points: pd.Series) -> pd.Series:
        return pd.Series(regions.locate(np.array(points.tolist()).reshape(-1, DIMENSIONS)))

    place = ["size", "region"]
    index = rows.withColumn("region", locate("point"))
    edges = [F.array(*(edge(F.col("point")[i]) for i in range(DIMENSIONS))).alias(name)
             for name, edge in (("low", F.min), ("high", F.max))]
    # At most one row per region and length of vectors.
    boxes = saved(index.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_VECTORS).cast("int").alias("parts"), *edges), "regions")
    known = {size: (group["region"].to_numpy(), np.stack(group["low"]), np.stack(group["high"]))
             for size, group in boxes.toPandas().groupby("size")}
    reach = chi_square_quantile(certainty)

    @F.pandas_udf("array<int>")
    def other_regions(sizes: pd.Series, homes: pd.Series, points: pd.Series, limits: pd.Series) -> pd.Series:
        found = []
        for size, home, point, limit in zip(sizes, homes, points, limits):
            numbers, low, high = known[size]
            near = squared_gaps(point, low, high)
            found.append(numbers[((near == 0) | (near <= reach * limit**2)) & (numbers != home)])
        return pd.Series(found, dtype=object)

    def search(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(block) and len(asked):
            tree = ProjectionTree.build(block["id"].to_numpy(), np.stack(block["vector"].to_numpy()))
            for query_id, query, limit in zip(asked["id"], asked["vector"], asked["limit"]):
                found += [(query_id, i, d) for d, i in tree.nearest(query_id, query, k, certainty, limit)]
        return pd.DataFrame(found, columns=["query_id", "id", "distance"]).astype({"query_id": "int64", "id": "int64",
                                                                                   "distance": "float64"})

    def visit(visits: DataFrame) -> DataFrame:
        """Neighbours found for queries (``id``, ``vector``, ``limit``) in the regions they are sent to."""
        visited = F.broadcast(visits.groupBy(*place).agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("chunks"))
                              .join(boxes.select(*place, "parts"), place))
        key = [*place, "part", "chunk"]
        blocks = index.join(visited, place).withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int")).withColumn(
            "chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
        asked = visits.join(visited, place).withColumn("chunk", F.pmod(F.xxhash64("id"), "chunks").cast("int")).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        return blocks.select(*key, "id", "vector").groupBy(*key).cogroup(
            asked.select(*key, "id", "vector", "limit").groupBy(*key)
        ).applyInPandas(search, "query_id long, id long, distance double")

    def nearest(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy("distance", "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    queries = saved(index.where(is_query), "queries")
    at_home = saved(nearest(visit(queries.withColumn("limit", F.lit(math.inf)))), "home-neighbours")
    limits = at_home.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("distance").alias("limit"))
    bounded = queries.join(limits, "id", "left").withColumn("limit", F.coalesce("limit", F.lit(math.inf)))
    elsewhere = saved(bounded.withColumn("region", F.explode(other_regions("size", "region", "point", "limit"))).select(
        *place, "id", "vector", "limit"), "visits")
    return nearest(at_home.drop("rank").union(visit(elsewhere))).select("query_id", "rank", "id", "distance")
