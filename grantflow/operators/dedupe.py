"""Pick one row per key by an explicit order.

Landed feeds repeat records (re-pulls, replays, copies).  Which copy wins is
always an explicit ordering, never arrival order, so results do not depend on
partitioning.  ``row_number() == 1`` over a key window lets Catalyst insert a
partial ``WindowGroupLimit`` before the shuffle, so repeats are dropped
map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def first_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order`` (earliest wins with ascending order)."""
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(window)).filter(F.col(_RANK) == 1).drop(_RANK)


def top_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the first ``k`` rows of each key under ``order``, numbered 1..k in ``rank_col``."""
    window = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window).cast("bigint"))
    return ranked.filter(F.col(rank_col) <= k)
