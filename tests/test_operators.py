"""Custom operators against brute-force versions and hand-written edge cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from grantflow.operators.asof import asof_backward
from grantflow.operators.dedupe import first_per_key, top_per_key
from grantflow.operators.rangejoin import first_event_in_block_range


def brute_asof(probes, series):
    out = {}
    for pid, key, at in probes:
        best = None
        if at is not None:
            for skey, sat, value in series:
                if skey == key and sat <= at and (best is None or sat > best[0]):
                    best = (sat, value)
        out[pid] = best
    return out


@pytest.mark.parametrize("bucket_width", [1, 7, 1_000_000])
def test_asof_matches_brute_force(spark, bucket_width):
    rng = random.Random(bucket_width)
    series, seen = [], set()
    for _ in range(300):
        key, at = rng.choice(["a", "b", "c"]), rng.randrange(0, 200)
        if (key, at) in seen:
            continue
        seen.add((key, at))
        series.append((key, at, None if rng.random() < 0.15 else round(rng.random() * 100, 3)))
    probes = [(i, rng.choice(["a", "b", "c", "d"]), None if rng.random() < 0.05 else rng.randrange(-5, 210))
              for i in range(200)]
    # Equal positions, a probe before every price and a probe on a null price.
    probes += [(1000, "a", min(s[1] for s in series if s[0] == "a")), (1001, "a", -1)]
    series_df = spark.createDataFrame(series, "key string, at bigint, value double")
    probes_df = spark.createDataFrame(probes, "pid int, key string, probe_at bigint")
    result = asof_backward(probes_df, series_df, ["key"], "probe_at", "at", ["value"], bucket_width=bucket_width)
    got = {r.pid: (None if r.matched_at is None else (r.matched_at, r.value)) for r in result.collect()}
    assert len(got) == len(probes)
    assert got == brute_asof(probes, series)


def test_asof_hand_cases(spark):
    prices = spark.createDataFrame([("t", 10, 1.0), ("t", 20, 2.0), ("t", 30, None)], "key string, at bigint, value double")
    probes = spark.createDataFrame([(9,), (10,), (19,), (20,), (35,)], "probe_at bigint").withColumn("key", F.lit("t"))
    got = {r.probe_at: r.value for r in asof_backward(probes, prices, ["key"], "probe_at", "at", ["value"]).collect()}
    # 35 meets the null price at 30 and must not fall back to the older 2.0.
    assert got == {9: None, 10: 1.0, 19: 1.0, 20: 2.0, 35: None}


def test_range_join_first_event(spark):
    probes = spark.createDataFrame(
        [("r", "p", 1, 100), ("r", "p", 2, 100), ("r", "q", 3, 100), ("r", "p", 4, None)],
        "round string, project string, app int, created bigint",
    )
    events = spark.createDataFrame(
        [("r", "p", 99, 0, "0x99"), ("r", "p", 101, 5, "0x101b"), ("r", "p", 101, 2, "0x101a"),
         ("r", "p", 102, 0, "0x102"), ("r", "q", 103, 0, "0x103")],
        "round string, project string, block_number bigint, log_index bigint, tx_hash string",
    )
    found = first_event_in_block_range(probes, events, ["round", "project"], ["round", "project", "app"], "created", 1)
    got = {r.app: r.tx_hash for r in found.collect()}
    assert got == {1: "0x101a", 2: "0x101a"}


def test_range_join_matches_brute_force(spark):
    rng = random.Random(5)
    probes = [(rng.choice("xy"), i, rng.randrange(0, 50)) for i in range(80)]
    events = [(rng.choice("xy"), rng.randrange(0, 52), i, f"h{i}") for i in range(150)]
    probes_df = spark.createDataFrame(probes, "k string, pid int, start bigint")
    events_df = spark.createDataFrame(events, "k string, block_number bigint, log_index bigint, tx_hash string")
    found = first_event_in_block_range(probes_df, events_df, ["k"], ["k", "pid"], "start", 2)
    got = {r.pid: r.tx_hash for r in found.collect()}
    want = {}
    for k, pid, start in probes:
        cands = sorted((b, li, h) for ek, b, li, h in events if ek == k and start <= b <= start + 2)
        if cands:
            want[pid] = cands[0][2]
    assert got == want


def test_first_and_top_per_key(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), ("a", 2)], "k string, v int")
    assert {(r.k, r.v) for r in first_per_key(df, ["k"], [F.col("v").asc()]).collect()} == {("a", 1), ("b", 2)}
    top = top_per_key(df, ["k"], [F.col("v").desc()], 2).collect()
    assert {(r.k, r.v, r.rank) for r in top} == {("a", 3, 1), ("a", 2, 2), ("b", 2, 1)}


def test_fill_vote_gas_updates_only_votes_without_a_time(spark):
    import datetime as dt

    from grantflow.plans.votes import fill_vote_gas

    # Made-up votes, transactions and blocks.
    votes = spark.createDataFrame(
        [
            (1, "0xr", "0xt1", "0xp", 10, 5, 21000, dt.datetime(2024, 1, 1)),  # filled: stays as stored
            (1, "0xr", "0xt2", "0xp", 11, None, None, None),                     # pending: filled from the lookups
            (1, "0xr", "0xt3", "0xp", 99, 7, 30000, None),                       # pending, block unknown: keeps gas
            (1, "0xr", "0xt4", "0xp", 12, None, None, None),                     # pending, transaction unknown
        ],
        "chain_id bigint, round_address string, tx_hash string, project_key string, block_number bigint, "
        "tx_gas_price bigint, tx_gas bigint, tx_time timestamp",
    )
    txs = spark.createDataFrame(
        [(1, "0xT1", 6, 22000), (1, "0xt2", 8, 40000), (1, "0xt3", 9, 50000)],
        "chain_id bigint, tx_hash string, gas_price bigint, gas bigint",
    )
    blocks = spark.createDataFrame([(1, 10, 1_700_000_000), (1, 11, 1_700_000_600), (1, 12, 1_700_001_200)],
                                   "chain_id bigint, block_number bigint, block_time bigint")
    out = fill_vote_gas(votes, txs, blocks)
    assert out.columns == votes.columns
    got = {r["tx_hash"]: (r["tx_gas_price"], r["tx_gas"], r["tx_time"]) for r in out.collect()}
    assert got == {
        "0xt1": (5, 21000, dt.datetime(2024, 1, 1)),
        "0xt2": (8, 40000, dt.datetime(2023, 11, 14, 22, 23, 20)),
        "0xt3": (9, 50000, None),
        "0xt4": (None, None, dt.datetime(2023, 11, 14, 22, 33, 20)),
    }
