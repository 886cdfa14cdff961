"""Range join of probes to the first event inside a short block window.

Each probe asks for the first event (by block, then log index) with equal
keys in blocks ``[start, start + span]``.  For a short span the range is
enumerated: every probe becomes ``span + 1`` rows, one per block, and joins
events on plain equality.  Events are first reduced to the earliest one per
key and block, so every probe row meets at most one event: no pairs are
generated beyond real candidates, a hot key cannot multiply rows, and the join
stays a hash or sort-merge equi-join that Catalyst plans and AQE can split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_event_in_block_range(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_id: Sequence[str],
    start_col: str,
    span: int,
    block_col: str = "block_number",
    order_col: str = "log_index",
    payload: Sequence[str] = ("tx_hash",),
) -> DataFrame:
    """One row per matched probe: ``probe_id`` columns, the event's block, order and payload."""
    keys = list(keys)
    first_per_block = events.groupBy(*keys, block_col).agg(
        F.min(F.struct(F.col(order_col), *[F.col(p) for p in payload])).alias("__event")
    )
    id_only = [c for c in probe_id if c not in keys]
    expanded = probes.where(F.col(start_col).isNotNull()).select(
        *keys,
        *id_only,
        F.explode(F.sequence(F.col(start_col), F.col(start_col) + F.lit(span))).alias(block_col),
    )
    matched = expanded.join(first_per_block, keys + [block_col], "inner")
    best = matched.groupBy(*probe_id).agg(
        F.min(F.struct(F.col(block_col), F.col("__event"))).alias("__best")
    )
    return best.select(
        *probe_id,
        F.col(f"__best.{block_col}").alias(block_col),
        F.col(f"__best.__event.{order_col}").alias(order_col),
        *[F.col(f"__best.__event.{p}").alias(p) for p in payload],
    )
