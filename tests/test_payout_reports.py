"""Reports over matching payouts, checked against plain-Python computations.

The payouts themselves come from the Python computation of
``test_distributions``; the curated rounds, applications and votes they are
combined with are jobs whose results are checked against reference SQL.
"""

from __future__ import annotations

import math
import re

import pytest

from grantflow import jobs

from .test_distributions import _table, expected_distributions

HEX = re.compile(r"0[xX][0-9a-fA-F]+")
WIDE = 10**38


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _same_rows(got, want):
    got = sorted(got, key=repr)
    want = sorted(want, key=repr)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(x, y) for x, y in zip(g, w)), (g, w)


def _nullable_sum(values):
    present = [v for v in values if v is not None]
    return sum(present) if present else None


def _by_round(rows):
    groups = {}
    for row in rows:
        groups.setdefault((row[0], row[1]), []).append(row)
    return groups


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_round_match_totals_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    pools = {(r["chain_id"], r["round_address"]): (r["match_amount"], r["match_amount_usd"])
             for r in jobs.load_rounds(spark, folder).collect()}
    want = []
    for key, rows in _by_round(expected_distributions(folder)).items():
        amounts = [int(r[10]) for r in rows if r[10] is not None]
        pool_amount, pool_usd = pools.get(key, (None, None))
        want.append((*key, len(rows), str(sum(amounts)) if amounts else None,
                     _nullable_sum([r[11] for r in rows]), pool_amount, pool_usd))
    got = [tuple(r) for r in jobs.round_match_totals(spark, folder).select(
        "chain_id", "round_address", "payouts", "match_amount", "match_usd", "pool_amount", "pool_usd").collect()]
    _same_rows(got, want)


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_match_share_check_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    status = {(r["chain_id"], r["round_address"], r["project_key"], r["application_id"]): r["status"]
              for r in jobs.load_applications(spark, folder).collect()}
    want = []
    for key, rows in _by_round(expected_distributions(folder)).items():
        app_keys = [(r[0], r[1], r[2], r[3]) for r in rows]
        want.append((
            *key,
            len(rows),
            _nullable_sum([r[8] for r in rows]),
            sum(1 for k in app_keys if k not in status),
            # An item without an application has no status; it is counted as unknown only.
            sum(1 for k in app_keys if k in status and status[k] is not None and status[k] != "APPROVED"),
            sum(1 for r in rows if r[10] is not None and len(r[10]) > 38),
        ))
    got = [tuple(r) for r in jobs.match_share_check(spark, folder).select(
        "chain_id", "round_address", "items", "share_sum", "unknown_items", "not_approved", "wide_amounts").collect()]
    _same_rows(got, want)


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_project_funding_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    votes = {}
    for v in jobs.load_votes(spark, folder).select("chain_id", "round_address", "project_key", "voter",
                                                   "amount_usd").collect():
        votes.setdefault((v[0], v[1], v[2]), []).append(v)
    matched = {}
    for d in expected_distributions(folder):
        matched.setdefault((d[0], d[1], d[2], d[3]), []).append(d[11])
    want = []
    for a in jobs.load_applications(spark, folder).select(
            "chain_id", "round_address", "project_key", "application_id").collect():
        rows = votes.get((a[0], a[1], a[2]), [])
        crowd = sum(r[4] for r in rows if r[4] is not None)
        match = _nullable_sum(matched.get(tuple(a), []))
        want.append((*a, len(rows), len({r[3] for r in rows}), float(crowd), match,
                     float(crowd) + (match or 0.0)))
    got = [tuple(r) for r in jobs.project_funding(spark, folder).select(
        "chain_id", "round_address", "project_key", "application_id", "contributions", "contributors",
        "crowdfund_usd", "match_usd", "total_usd").collect()]
    _same_rows(got, want)


def _exact(hex_text):
    return str(int(hex_text, 16)) if isinstance(hex_text, str) and HEX.fullmatch(hex_text) else None


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_wide_amounts_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    stored = {(r["chain_id"], r["round_address"]) for r in jobs.load_rounds(spark, folder).collect()}
    pointers = {}
    for p in _table(folder, "payout_state"):
        key = (p["chain_id"], p["round_address"].lower())
        if key in stored and p["pointer"]:
            pointers[key] = p["pointer"]
    docs = {d["pointer"]: d["matchingDistribution"] for d in _table(folder, "distribution_docs")}
    want = []
    for key, pointer in pointers.items():
        for item in docs.get(pointer) or []:
            if item is None:
                continue
            match_hex = (item["matchAmountInToken"] or {}).get("hex")
            original_hex = (item["originalMatchAmountInToken"] or {}).get("hex")
            match, original = _exact(match_hex), _exact(original_hex)
            if any(v is not None and int(v) >= WIDE for v in (match, original)):
                want.append((*key, item["index"], match_hex, match, original_hex, original))
    got = [tuple(r) for r in jobs.wide_amounts(spark, folder).select(
        "chain_id", "round_address", "payout_index", "match_hex", "match_amount", "original_match_hex",
        "original_match_amount").collect()]
    _same_rows(got, want)
    assert all(len(r[4] or "") <= 78 and not (r[4] or "1").startswith("0") for r in got)


def test_wide_amounts_on_built_items(spark):
    from grantflow.plans.distributions import wide_amounts
    from grantflow.schemas import DISTRIBUTION_DOCS

    def item(index, match_hex, original_hex):
        return ("1", "0x" + "a" * 40, str(index), "0x" + "b" * 64, 0.1, "p", ("BigNumber", match_hex),
                ("BigNumber", original_hex), index)

    edge = format(10**38, "x")
    items = [
        item(0, "0x" + format(10**38 - 1, "x"), "0x01"),   # one below the limit on both sides: not listed
        item(1, "0x" + edge, "0x01"),                      # exactly 10^38
        item(2, "0x01", "0X" + "F" * 64),                  # original only, upper-case prefix and digits
        item(3, "0x" + "0" * 10 + edge, None),             # leading zeros
        item(4, "0xzz", "0x" + "f" * 40),                  # invalid match hex gives null text
    ]
    docs = spark.createDataFrame([("ptr-1", items), ("ptr-2", None)], DISTRIBUTION_DOCS)
    config = spark.createDataFrame([(10, "0x" + "c" * 40, "ptr-1"), (10, "0x" + "d" * 40, "ptr-2")],
                                   "chain_id bigint, round_address string, pointer string")
    got = {r["payout_index"]: (r["match_amount"], r["original_match_amount"])
           for r in wide_amounts(config, docs).collect()}
    assert got == {
        1: (str(10**38), "1"),
        2: ("1", str(16**64 - 1)),
        3: (str(10**38), None),
        4: (None, str(16**40 - 1)),
    }


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_matching_efficiency_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    votes = {}
    for v in jobs.load_votes(spark, folder).select("chain_id", "round_address", "voter", "amount_usd").collect():
        votes.setdefault((v[0], v[1]), []).append(v)
    matched = _by_round(expected_distributions(folder))
    want = []
    for r in jobs.load_rounds(spark, folder).select("chain_id", "round_address").collect():
        key = (r[0], r[1])
        rows = votes.get(key, [])
        crowd = float(sum(v[3] for v in rows if v[3] is not None))
        donors = len({v[2] for v in rows})
        match = _nullable_sum([d[11] for d in matched.get(key, [])])
        want.append((*key, len(rows), donors, crowd, match,
                     match / crowd if match is not None and crowd != 0 else None,
                     match / donors if match is not None and donors else None))
    got = [tuple(r) for r in jobs.matching_efficiency(spark, folder).select(
        "chain_id", "round_address", "votes", "donors", "crowdfund_usd", "match_usd", "match_per_crowd_usd",
        "match_per_donor_usd").collect()]
    _same_rows(got, want)
    assert any(r[5] is not None for r in got)
