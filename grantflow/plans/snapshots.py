"""Identity-score snapshots frozen per round."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.operators.merge import merge_keep_first, merge_overwrite, only_new
from grantflow.plans.wallets import CURRENT_SCORES_SQL
from grantflow.schemas import ROUND_FLAGS, ROUND_KEY
from grantflow.sources.store import Store

SNAPSHOT_KEY = ["address", "chain_id", "round_address"]
SNAPSHOT_COLUMNS = ["address", "chain_id", "round_address", "score", "threshold", "score_time"]


def _listed(rounds: Sequence[tuple[int, str]]) -> Column:
    """The listed rounds as an array of keys, each once."""
    keys = [F.struct(F.lit(int(c)).cast("bigint").alias("chain_id"), F.lit(str(a).lower()).alias("round_address")) for c, a in rounds]
    return F.array_distinct(F.array(*keys).cast("array<struct<chain_id:bigint,round_address:string>>"))


def listed_rounds(rounds: Sequence[tuple[int, str]], round_keys: DataFrame) -> DataFrame:
    """The listed rounds that the warehouse stores."""
    return round_keys.where(F.array_contains(_listed(rounds), F.struct(*ROUND_KEY))).distinct()


def score_snapshots(
    scores: DataFrame,
    rounds: Sequence[tuple[int, str]],
    round_keys: DataFrame,
    stored: DataFrame | None = None,
) -> DataFrame:
    """Every current score paired with every listed round the warehouse stores.

    The list is an argument of bounded size, so it is attached to each score
    row as a literal array and exploded (no join of two tables); unknown rounds
    are then dropped by a semi-join with the stored rounds.  Snapshots already
    stored keep their values; only missing keys are added.
    """
    listed = _listed(rounds)
    paired = scores.select("address", "score", "threshold", "score_time", F.explode(listed).alias("__round"))
    fresh = paired.select(
        "address",
        F.col("__round.chain_id").alias("chain_id"),
        F.col("__round.round_address").alias("round_address"),
        "score",
        "threshold",
        "score_time",
    ).join(round_keys, ROUND_KEY, "left_semi")
    if stored is None:
        return fresh.select(*SNAPSHOT_COLUMNS)
    return merge_keep_first(stored.select(*SNAPSHOT_COLUMNS), fresh, SNAPSHOT_KEY, [F.col("score_time").asc()])


def last_closed_round(rounds: DataFrame, as_of: Column) -> list[tuple[int, str]]:
    """The stored round whose donation period ended last by ``as_of`` (one tiny action)."""
    closed = rounds.filter(F.col("round_end").isNotNull() & (F.col("round_end") <= as_of))
    row = closed.orderBy(F.col("round_end").desc(), *[F.col(k).asc() for k in ROUND_KEY]).select(*ROUND_KEY).first()
    return [] if row is None else [(row["chain_id"], row["round_address"])]


def store_snapshots(store: Store, fresh: DataFrame, listed: DataFrame) -> DataFrame:
    """Add the snapshots that are not stored yet, close the ``listed`` rounds for scores, and return what is stored.

    Both take effect together.  Flags lie in one part per chain; a round without
    stored flags gets a row in which only ``scores_closed`` is set.
    """
    run = store.run()
    run.append("snapshots", only_new(store.read("snapshots", fresh.schema), fresh, SNAPSHOT_KEY))
    closed = listed.select(*ROUND_KEY).distinct().select(
        *ROUND_KEY, *[F.lit(True if flag == "scores_closed" else None).cast("boolean").alias(flag) for flag in ROUND_FLAGS])
    chains = [str(row[0]) for row in closed.select("chain_id").distinct().collect()]
    flags = merge_overwrite(store.read("round_flags", closed.schema, chains), closed, ROUND_KEY, [F.lit(1)], ROUND_FLAGS)
    run.replace_parts("round_flags", flags.na.fill(False, ROUND_FLAGS), F.col("chain_id"))
    run.commit()
    return store.read("snapshots", fresh.schema)


# Snapshots with the defaults: as of midnight UTC of the latest dump date, for
# the stored round whose donation period ended last by then.
SCORE_SNAPSHOTS_SQL = "WITH " + CURRENT_SCORES_SQL + """,
as_of AS (SELECT CAST(max(dump_date) AS TIMESTAMP) AS t FROM score_dump),
last_round AS (
    SELECT chain_id, round_address FROM stored_rounds, as_of
    WHERE round_end IS NOT NULL AND round_end <= as_of.t
    ORDER BY round_end DESC, chain_id, round_address LIMIT 1
)
SELECT s.address, r.chain_id, r.round_address, s.score, s.threshold, s.score_time
FROM current_scores s CROSS JOIN last_round r
"""
