"""Report edge cases on rows the test builds (made-up rounds, votes and payouts)."""

from __future__ import annotations

import datetime as dt

from grantflow.plans.analytics import donor_retention, matching_efficiency

ZERO = "0x" + "0" * 40


def test_donor_retention_edges(spark):
    rounds = spark.createDataFrame(
        [
            (1, "0xr1", "0xp", dt.datetime(2024, 1, 1)),
            (1, "0xr2", "0xp", dt.datetime(2024, 6, 1)),
            (1, "0xr3", "0xp", None),                    # no start: counted, not compared
            (1, "0xr4", ZERO, dt.datetime(2024, 3, 1)),  # no program: left out
            (10, "0xr5", "0xq", dt.datetime(2024, 2, 1)),
        ],
        "chain_id bigint, round_address string, program_address string, round_start timestamp",
    )
    votes = spark.createDataFrame(
        [
            ("0xa", 1, "0xr1"), ("0xa", 1, "0xr1"), ("0xa", 1, "0xr2"),  # returned; two votes in one round
            ("0xb", 1, "0xr2"), ("0xb", 1, "0xr3"), ("0xb", 1, "0xr4"),  # one dated round: not returned
            ("0xc", 10, "0xr5"),
        ],
        "voter string, chain_id bigint, round_address string",
    )
    got = {(r["voter"], r["program_address"]): (r["rounds"], r["returned"]) for r in donor_retention(votes, rounds).collect()}
    assert got == {("0xa", "0xp"): (2, True), ("0xb", "0xp"): (2, False), ("0xc", "0xq"): (1, False)}


def test_matching_efficiency_edges(spark):
    rounds = spark.createDataFrame([(1, "0xr1"), (1, "0xr2"), (1, "0xr3")], "chain_id bigint, round_address string")
    votes = spark.createDataFrame(
        [(1, "0xr1", "0xa", 10.0), (1, "0xr1", "0xb", 30.0), (1, "0xr1", "0xa", None), (1, "0xr2", "0xa", None)],
        "chain_id bigint, round_address string, voter string, amount_usd double",
    )
    payouts = spark.createDataFrame(
        [(1, "0xr1", 20.0), (1, "0xr1", None), (1, "0xr2", 5.0)],
        "chain_id bigint, round_address string, match_usd double",
    )
    got = {r["round_address"]: tuple(r)[2:] for r in matching_efficiency(rounds, votes, payouts).collect()}
    assert got == {
        "0xr1": (3, 2, 40.0, 20.0, 0.5, 10.0),
        "0xr2": (1, 1, 0.0, 5.0, None, 5.0),       # nothing crowdfunded in USD: no ratio to it
        "0xr3": (0, 0, 0.0, None, None, None),     # no votes and no payouts
    }
