"""Refreshes merge each run into the stored tables and change nothing else."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from grantflow import jobs

VOTE_TX = ["chain_id", "round_address", "tx_hash", "project_key", "tx_gas_price", "tx_gas", "tx_time"]


def _counts(result) -> dict[str, int]:
    return {r["table"]: r["rows"] for r in result.collect()}


def _land(spark, source: str, target: str, **changed) -> str:
    """A copy of the landed feeds, some of them changed by a function."""
    for feed in os.listdir(source):
        name = feed.removesuffix(".parquet")
        if name in changed:
            changed[name](spark.read.parquet(os.path.join(source, feed))).write.parquet(os.path.join(target, feed))
        else:
            os.makedirs(target, exist_ok=True)
            os.symlink(os.path.join(source, feed), os.path.join(target, feed))
    return target


def test_refresh_keeps_votes_whose_projects_came_a_day_earlier(spark, small_folder, tmp_path):
    def nothing(feed):
        return feed.where("false")

    first = _land(spark, small_folder, str(tmp_path / "day1"), donation_feed=nothing)
    second = _land(spark, small_folder, str(tmp_path / "day2"), application_feed=nothing)
    root, chain = str(tmp_path / "stored"), 10
    jobs.refresh_chain(spark, first, chain, root=root)
    counts = _counts(jobs.refresh_chain(spark, second, chain, root=root))
    assert counts["votes"] == jobs.load_votes(spark, small_folder).where(F.col("chain_id") == chain).count() > 0
