"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null key parts match each other; keys appear once."""
    lhs, rhs = left.alias("__l"), right.alias("__r")
    condition = reduce(
        lambda acc, cond: acc & cond,
        [F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}")) for k in keys],
    )
    joined = lhs.join(rhs, condition, how)
    key_cols = []
    for k in keys:
        if how in ("right", "right_outer"):
            key_cols.append(F.col(f"__r.{k}").alias(k))
        elif how in ("full", "full_outer", "outer"):
            key_cols.append(F.coalesce(F.col(f"__l.{k}"), F.col(f"__r.{k}")).alias(k))
        else:
            key_cols.append(F.col(f"__l.{k}").alias(k))
    others_left = [F.col(f"__l.{c}") for c in left.columns if c not in keys]
    others_right = [] if how in ("left_semi", "left_anti", "semi", "anti") else [
        F.col(f"__r.{c}") for c in right.columns if c not in keys
    ]
    return joined.select(*key_cols, *others_left, *others_right)
