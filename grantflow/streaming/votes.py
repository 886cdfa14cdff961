"""Incremental, replay-safe donation load with Structured Streaming.

Donation lines land as files; ``readStream`` picks up new files and each
micro-batch (``foreachBatch``) does the same work as the batch load:

1. keep lines of stored rounds (semi-join with the round keys),
2. add back the donations rejected earlier for an unknown project,
3. split into known and unknown projects,
4. keep the first arrival per vote key as the batch's rows of the vote state,
5. replace the outstanding rejects with those still unknown, one per vote key.

There is no watermark: donations are accepted at any age, as the daily
re-pull does.  The first arrival wins (earliest pull, then smallest id), so
batches may arrive in any order and replays change nothing.  After each run the
batches are folded into one row per vote (:mod:`grantflow.streaming.state`), so
re-pulls of known votes add nothing to the state, and the stream's own checkpoint
makes a restart resume after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.operators.dedupe import first_per_key
from grantflow.plans import votes as vote_plans
from grantflow.schemas import DONATION_FEED, VOTE_KEY
from grantflow.session import join_path
from grantflow.streaming.state import batch_folder, batch_ids, compact, current_rows, stream_source_path, write_batch

STATE_COLUMNS = [*vote_plans.VOTE_COLUMNS, "pulled_at"]
#: Each chain's votes are stored in so many parts by round, so a run rewrites only parts with active rounds.
PARTS_PER_CHAIN = 8


def state_part() -> Column:
    """The part of the vote state that a round's votes belong to."""
    return F.concat_ws("-", "chain_id", F.pmod(F.xxhash64("round_address"), F.lit(PARTS_PER_CHAIN)))


def _state_schema(spark: SparkSession):
    empty = vote_plans.keyed_donations(spark.createDataFrame([], DONATION_FEED))
    return empty.select(*STATE_COLUMNS).schema


def outstanding_rejects(spark: SparkSession, root: str, before_batch: int) -> DataFrame | None:
    """Rejects still waiting for their project: those of the last batch before ``before_batch``, which may be none."""
    batches = [b for b in batch_ids(spark, root, "rejects") if b < before_batch]
    if not batches:
        return None
    return spark.read.schema(_state_schema(spark)).parquet(batch_folder(root, "rejects", max(batches)))


def process_vote_batch(
    batch: DataFrame,
    batch_id: int,
    root: str,
    round_keys: DataFrame,
    projects: Callable[[], DataFrame],
) -> None:
    """One micro-batch of the vote load; safe to re-run with the same ``batch_id``."""
    spark = batch.sparkSession
    lines = vote_plans.donations_of_rounds(batch, round_keys).select(*STATE_COLUMNS)
    waiting = outstanding_rejects(spark, root, batch_id)
    candidates = lines if waiting is None else lines.unionByName(waiting)
    known_projects = projects()
    known = candidates.join(known_projects, "project_key", "left_semi")
    unknown = candidates.join(known_projects, "project_key", "left_anti")
    write_batch(first_per_key(known, VOTE_KEY, vote_plans.first_arrival()), root, "votes", batch_id)
    write_batch(first_per_key(unknown, VOTE_KEY, vote_plans.first_arrival()), root, "rejects", batch_id)


def current_votes(spark: SparkSession, root: str) -> DataFrame:
    """The vote table as of the last committed batch: the first arrival per key."""
    return current_rows(spark, root, "votes", _state_schema(spark), VOTE_KEY, vote_plans.first_arrival())


def current_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Donations still rejected for an unknown project."""
    rejects = outstanding_rejects(spark, root, 1 << 62)
    return spark.createDataFrame([], _state_schema(spark)) if rejects is None else rejects


def run_vote_stream(
    spark: SparkSession,
    landing: str,
    root: str,
    round_keys: DataFrame,
    projects: Callable[[], DataFrame],
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file that has landed so far (``availableNow``), fold the batches into the stored votes and stop."""
    done: list[int] = []

    def process(batch: DataFrame, batch_id: int) -> None:
        process_vote_batch(batch, batch_id, root, round_keys, projects)
        done.append(batch_id)

    reader = spark.readStream.schema(DONATION_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(stream_source_path(spark, landing))
    query = (
        source.writeStream.foreachBatch(process)
        .option("checkpointLocation", join_path(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    compact(spark, root, "votes", _state_schema(spark), VOTE_KEY, vote_plans.first_arrival(), state_part(), done)
