"""Refreshes of scores, badges and labels, snapshots that stay, and the repair of mixed-case addresses."""

from __future__ import annotations

import datetime as dt

import pytest

from grantflow import jobs
from grantflow.schemas import FEEDS

A, B, C = ("0x" + digit * 40 for digit in "aBc")


def _rows(df, *columns) -> list[tuple]:
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=repr)


def _line(day: int, no: int, address: str | None, score: str | None, stamp: str = "s") -> tuple:
    """A made-up dump line."""
    passport = None if address is None else (address, "335.0")
    return (dt.date(2024, 1, day), no, passport, "9", f"2024-01-0{day}T01:02:03.4+00:00", (score, "20"), [(stamp, "1")])


@pytest.fixture(scope="module")
def dump(spark):
    lines = [_line(1, 1, A, "1"), _line(1, 2, A.upper().replace("0X", "0x"), "2"), _line(1, 3, B, "5"), _line(1, 4, None, "1"),
             _line(2, 5, B, "unreadable"), _line(2, 6, C, None), _line(3, 7, A, "0.5", "new"), _line(3, 8, B, "7")]
    return spark.createDataFrame(lines, FEEDS["score_dump"])


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_refreshed_scores_equal_one_load_and_are_exported(spark, request, which, tmp_path):
    folder, export = request.getfixturevalue(which), str(tmp_path / "export")
    scores = jobs.refresh_scores(spark, folder, str(tmp_path / "stored"), export)
    columns = ["address", "score", "threshold", "score_time"]
    assert _rows(scores, *columns) == _rows(jobs.load_scores(spark, folder), *columns)
    files = list((tmp_path / "export").glob("*.csv"))
    assert len(files) == 1 and files[0].read_text().startswith("address,is_voter,is_holder,score,score_time\n")


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_badges_and_labels_added_day_by_day_equal_one_load(spark, request, which, tmp_path):
    folder = request.getfixturevalue(which)
    for refresh, load in ((jobs.refresh_badges, jobs.load_badges), (jobs.refresh_entity_labels, jobs.load_entity_labels)):
        loaded = load(spark, folder)
        once = refresh(spark, folder, str(tmp_path / load.__name__))
        assert _rows(once, *loaded.columns) == _rows(loaded)
        again = refresh(spark, folder, str(tmp_path / load.__name__))
        assert _rows(again) == _rows(once)
