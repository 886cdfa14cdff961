"""Streaming loads equal the batch loads, across restarts, replays and late arrivals."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grantflow.plans import votes as vote_plans
from grantflow.streaming import scores as score_stream
from grantflow.streaming import votes as vote_stream
from grantflow.warehouse import Warehouse

VOTE_COLUMNS = ["chain_id", "round_address", "tx_hash", "project_key", "vote_id", "amount_usd", "voter"]


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _land_in_parts(source: str, landing: str, column: str, parts: int) -> list[str]:
    """Split a landed table into files ordered by ``column`` (earliest first)."""
    table = pq.read_table(source)
    table = table.sort_by([(column, "ascending")])
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:02d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _rows(df, columns):
    return sorted((tuple(r[c] for c in columns) for r in df.select(*columns).collect()), key=repr)


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_vote_stream_equals_batch_with_restart_replay_and_reverse_order(spark, request, which):
    small_folder = request.getfixturevalue(which)
    wh = Warehouse(spark, small_folder)
    expected = _rows(wh.votes, VOTE_COLUMNS)
    staging, landing, root = _scratch(), _scratch(), _scratch()
    parts = _land_in_parts(os.path.join(small_folder, "donation_feed.parquet"), staging, "pulled_at", 4)
    # Newest files land first, so earlier pulls of a vote arrive in later batches.
    for path in reversed(parts[2:]):
        shutil.copy(path, landing)
    vote_stream.run_vote_stream(spark, landing, root, wh.round_keys, lambda: wh.projects, max_files_per_trigger=1)
    first_run = _rows(vote_stream.current_votes(spark, root), VOTE_COLUMNS)
    assert len(first_run) < len(expected)
    # Restart on the same state after more files land, one of them a replay under a new name.
    for path in reversed(parts[:2]):
        shutil.copy(path, landing)
    shutil.copy(parts[3], os.path.join(landing, "replayed-part.parquet"))
    vote_stream.run_vote_stream(spark, landing, root, wh.round_keys, lambda: wh.projects, max_files_per_trigger=1)
    assert _rows(vote_stream.current_votes(spark, root), VOTE_COLUMNS) == expected
    # A run with nothing new changes nothing.
    vote_stream.run_vote_stream(spark, landing, root, wh.round_keys, lambda: wh.projects)
    assert _rows(vote_stream.current_votes(spark, root), VOTE_COLUMNS) == expected


def test_vote_stream_loads_donations_once_their_project_is_known(spark, small_folder):
    wh = Warehouse(spark, small_folder)
    late_project = wh.votes.groupBy("project_key").count().orderBy(F.desc("count"), "project_key").first()[0]
    known = {"projects": wh.projects.filter(F.col("project_key") != late_project)}
    staging, landing, root = _scratch(), _scratch(), _scratch()
    parts = _land_in_parts(os.path.join(small_folder, "donation_feed.parquet"), staging, "pulled_at", 2)
    shutil.copy(parts[0], landing)
    vote_stream.run_vote_stream(spark, landing, root, wh.round_keys, lambda: known["projects"])
    loaded = vote_stream.current_votes(spark, root)
    assert loaded.filter(F.col("project_key") == late_project).count() == 0
    assert vote_stream.current_rejects(spark, root).filter(F.col("project_key") == late_project).count() > 0
    # The project becomes known; the next batch retries the rejected donations.
    known["projects"] = wh.projects
    shutil.copy(parts[1], landing)
    vote_stream.run_vote_stream(spark, landing, root, wh.round_keys, lambda: known["projects"])
    assert _rows(vote_stream.current_votes(spark, root), VOTE_COLUMNS) == _rows(wh.votes, VOTE_COLUMNS)
    rejects = vote_stream.current_rejects(spark, root)
    assert _rows(rejects.select(*vote_plans.VOTE_KEY).distinct(), vote_plans.VOTE_KEY) == _rows(
        wh.vote_rejects, vote_plans.VOTE_KEY
    )


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_score_stream_equals_batch_out_of_order(spark, request, which):
    small_folder = request.getfixturevalue(which)
    wh = Warehouse(spark, small_folder)
    columns = ["address", "score", "threshold", "score_time"]
    expected = _rows(wh.scores(), columns)
    staging, landing, root = _scratch(), _scratch(), _scratch()
    source = os.path.join(small_folder, "score_dump.parquet")
    table = pq.read_table(source)
    dates = sorted(set(table.column("dump_date").to_pylist()))
    for i, day in enumerate(reversed(dates)):
        pq.write_table(table.filter(pc.equal(table.column("dump_date"), day)), os.path.join(staging, f"d{i}.parquet"))
    for name in sorted(os.listdir(staging)):
        shutil.copy(os.path.join(staging, name), landing)
    score_stream.run_score_stream(spark, landing, root, max_files_per_trigger=1)
    assert _rows(score_stream.current_scores(spark, root), columns) == expected
    # A replayed dump changes nothing.
    shutil.copy(os.path.join(staging, "d0.parquet"), os.path.join(landing, "again.parquet"))
    score_stream.run_score_stream(spark, landing, root)
    assert _rows(score_stream.current_scores(spark, root), columns) == expected
