"""Jobs without reference SQL: paging, scoping, snapshots, checksums and analyst SQL.

Each is checked against jobs that do have reference SQL (load_wallets,
load_rounds, load_scores, load_votes, ...) or against plain Python.
"""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from grantflow import jobs
from grantflow.functions.checksum import to_checksum_address
from grantflow.plans.snapshots import score_snapshots as snapshot_plan
from grantflow.schemas import ROUND_KEY


def _col(df, name):
    return [r[0] for r in df.select(name).collect()]


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_wallet_pages_cover_every_wallet_once(spark, request, which):
    small_folder = request.getfixturevalue(which)
    wallets = sorted(_col(jobs.load_wallets(spark, small_folder), "address"))
    n = max(1, len(wallets) // 7)
    seen, after = [], ""
    while True:
        page = _col(jobs.wallet_page(spark, small_folder, after, n), "address")
        assert page == sorted(page) and len(page) <= n
        if not page:
            break
        seen.extend(page)
        after = page[-1]
    assert seen == wallets
    # A cursor that is not a stored address starts at the next one in binary order.
    middle = wallets[len(wallets) // 2]
    cursor = middle[:-1] + chr(ord(middle[-1]) - 1) + "~" if middle[-1] > "0" else middle
    expected = [w for w in wallets if w > cursor][:5]
    assert _col(jobs.wallet_page(spark, small_folder, cursor, 5), "address") == expected


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_wallet_page_default_size(spark, request, which):
    small_folder = request.getfixturevalue(which)
    wallets = sorted(_col(jobs.load_wallets(spark, small_folder), "address"))
    assert _col(jobs.wallet_page(spark, small_folder), "address") == wallets[:100]


def test_scope_rounds(spark, odd_folder):
    stored = {(r[0], r[1]) for r in jobs.load_rounds(spark, odd_folder).select(*ROUND_KEY).collect()}
    chain, address = sorted(stored)[0]
    got = {tuple(r) for r in jobs.scope_rounds(spark, odd_folder, chain).collect()}
    assert got == {k for k in stored if k[0] == chain}
    one = jobs.scope_rounds(spark, odd_folder, chain, "0x" + address[2:].upper()).collect()
    assert [tuple(r) for r in one] == [(chain, address)]
    with pytest.raises(ValueError):
        jobs.scope_rounds(spark, odd_folder, chain, "not-an-address")
    with pytest.raises(ValueError):
        jobs.scope_rounds(spark, odd_folder, chain, address + "\n")
    unknown = "0x" + "9" * 40
    assert (chain, unknown) not in stored
    with pytest.raises(ValueError):
        jobs.scope_rounds(spark, odd_folder, chain, unknown)
    assert jobs.scope_rounds(spark, odd_folder, 999999).count() == 0


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_score_snapshots_cross_scores_with_listed_known_rounds(spark, request, which):
    small_folder = request.getfixturevalue(which)
    rounds = jobs.load_rounds(spark, small_folder).select(*ROUND_KEY, "round_end").collect()
    listed = [(r[0], r[1].upper().replace("0X", "0x")) for r in rounds[:2]] + [(1, "0x" + "9" * 40)]
    scores = jobs.load_scores(spark, small_folder).select("address", "score", "threshold", "score_time").collect()
    got = sorted(tuple(r) for r in jobs.score_snapshots(spark, small_folder, listed).collect())
    known = [(r[0], r[1]) for r in rounds[:2]]
    want = sorted((s[0], c, a, s[1], s[2], s[3]) for s in scores for c, a in known)
    assert got == want


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_score_snapshots_default_round_is_the_last_closed_one(spark, request, which):
    small_folder = request.getfixturevalue(which)
    dumps = pq.read_table(f"{small_folder}/score_dump.parquet", columns=["dump_date"]).column(0).to_pylist()
    as_of = dt.datetime.combine(max(dumps), dt.time())
    rounds = jobs.load_rounds(spark, small_folder).select(*ROUND_KEY, "round_end").collect()
    closed = [r for r in rounds if r[2] is not None and r[2] <= as_of]
    last = max(closed, key=lambda r: (r[2], -r[0], tuple(-ord(c) for c in r[1])))
    got = {(r[1], r[2]) for r in jobs.score_snapshots(spark, small_folder).select(*["address", *ROUND_KEY]).collect()}
    assert got == {(last[0], last[1])}


def test_score_snapshot_merge_keeps_stored_rows(spark):
    # Made-up scores and rounds for the merge rule.
    scores = spark.createDataFrame(
        [("0xa", 5.0, 20.0, dt.datetime(2024, 5, 1)), ("0xb", 30.0, 20.0, dt.datetime(2024, 5, 2))],
        "address string, score double, threshold double, score_time timestamp",
    )
    round_keys = spark.createDataFrame([(10, "0xr1"), (10, "0xr2")], "chain_id bigint, round_address string")
    stored = spark.createDataFrame(
        [("0xa", 10, "0xr1", 1.0, 20.0, dt.datetime(2024, 1, 1))],
        "address string, chain_id bigint, round_address string, score double, threshold double, "
        "score_time timestamp",
    )
    got = {(r[0], r[2]): r[3] for r in snapshot_plan(scores, [(10, "0xR1"), (10, "0xr2")], round_keys, stored).collect()}
    assert got == {("0xa", "0xr1"): 1.0, ("0xb", "0xr1"): 30.0, ("0xa", "0xr2"): 5.0, ("0xb", "0xr2"): 30.0}


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_checksum_addresses(spark, request, which):
    small_folder = request.getfixturevalue(which)
    programs = set(_col(jobs.load_programs(spark, small_folder), "program_address"))
    badges = pq.read_table(f"{small_folder}/badge_payloads.parquet", columns=["response"]).column(0).to_pylist()
    owners = {item["owner"].lower() for response in badges for item in response or [] if item and item["owner"]}
    got = {r[0]: r[1] for r in jobs.checksum_addresses(spark, small_folder).collect()}
    assert set(got) == {a for a in programs | owners if a is not None}
    assert got["0x" + "0" * 40] == "0x" + "0" * 40
    for address, checksummed in got.items():
        assert checksummed == to_checksum_address(address)
        assert checksummed is None or checksummed.lower() == address


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_adhoc_sql_runs_over_curated_tables(spark, request, which):
    small_folder = request.getfixturevalue(which)
    votes = jobs.load_votes(spark, small_folder)
    per_chain = {r[0]: (r[1], r[2]) for r in votes.groupBy("chain_id").agg(
        F.count(F.lit(1)), F.count_distinct("voter")).collect()}
    default = {r["chain_id"]: (r["votes"], r["donors"]) for r in jobs.adhoc_sql(spark, small_folder).collect()}
    assert default == per_chain
    text = "SELECT COUNT(*) AS n FROM rounds r LEFT SEMI JOIN programs p ON r.program_address = p.program_address"
    spark.range(3).createOrReplaceTempView("rounds")
    assert jobs.adhoc_sql(spark, small_folder, text).first()["n"] == jobs.load_rounds(spark, small_folder).count()
    assert spark.table("rounds").count() == 3 and not spark.catalog.tableExists("programs")
    spark.catalog.dropTempView("rounds")
