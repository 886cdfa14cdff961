"""Streaming jobs over a landing folder: incremental vote and score loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from grantflow.session import work_folder
from grantflow.sources.feeds import feed_path
from grantflow.streaming import scores as score_stream
from grantflow.streaming import votes as vote_stream
from grantflow.warehouse import Warehouse

STREAM_VOTE_COLUMNS = [
    "chain_id", "round_address", "tx_hash", "project_key", "vote_id", "block_number", "voter",
    "grant_address", "amount_usd",
]


def stream_votes(
    spark: SparkSession, folder: str, state_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Load the landed donation files incrementally and return the resulting vote table.

    ``state_root`` holds the stream checkpoint and the vote state; re-running
    with the same folder resumes where the last run stopped.
    """
    wh = Warehouse(spark, folder)
    root = state_root or work_folder(spark, "stream-votes")
    vote_stream.run_vote_stream(
        spark,
        feed_path(folder, "donation_feed"),
        root,
        wh.round_keys,
        lambda: wh.projects,
        max_files_per_trigger=max_files_per_trigger,
    )
    return vote_stream.current_votes(spark, root).select(*STREAM_VOTE_COLUMNS)


def stream_scores(
    spark: SparkSession, folder: str, state_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the current score per wallet from the landed score dumps, read as a stream."""
    root = state_root or work_folder(spark, "stream-scores")
    score_stream.run_score_stream(
        spark, feed_path(folder, "score_dump"), root, max_files_per_trigger=max_files_per_trigger
    )
    return score_stream.current_scores(spark, root).select("address", "score", "threshold", "score_time")
