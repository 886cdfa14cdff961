"""Matching payouts against a plain-Python computation over the same landed rows."""

from __future__ import annotations

import math
import os
import re

import pyarrow.parquet as pq
import pytest

from grantflow import jobs

ZERO = "0x0000000000000000000000000000000000000000"
PUBLISHED = "0xdc7180ca4affc84269428ed20ef950e745126f11691b010c4a7d49458421008f"
ADDRESS = re.compile(r"0x[0-9a-fA-F]{40}")


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _hex_text(value):
    if not isinstance(value, str) or not re.fullmatch(r"0[xX][0-9a-fA-F]+", value):
        return None
    return str(int(value, 16))


def _number(text, empty_is_zero):
    if text is None or text.strip() == "":
        return 0 if empty_is_zero else None
    try:
        return int(text)
    except ValueError:
        try:
            return int(float(text))
        except ValueError:
            return None


def expected_distributions(folder):
    rounds = {(r["chainId"], r["id"].lower()) for r in _table(folder, "round_feed")
              if r["id"] and ADDRESS.fullmatch(r["id"])}
    payouts = {}
    for p in _table(folder, "payout_state"):
        key = (p["chain_id"], p["round_address"].lower())
        if key in rounds and p["pointer"]:
            payouts[key] = p
    docs = {d["pointer"]: d["matchingDistribution"] for d in _table(folder, "distribution_docs")}
    latest = {}
    for log in _table(folder, "chain_logs"):
        if log["topics"] and log["topics"][0] == PUBLISHED:
            key = (log["chain_id"], log["address"].lower())
            latest[key] = max(latest.get(key, (-1, -1)), (log["block_number"], log["log_index"]))
    prices = {}
    for p in _table(folder, "price_feed"):
        key = (p["chainId"], p["tokenAddress"].lower(), int(p["blockNumber"]))
        if key not in prices or p["id"] > prices[key][0]:
            prices[key] = (p["id"], p["priceInUsd"])
    rows = {}
    for (chain, round_address), p in payouts.items():
        items = docs.get(p["pointer"])
        if items is None:
            continue
        token = p["token"].lower()
        decimals = 18 if token == ZERO else p["token_decimals"]
        block = latest.get((chain, p["payout_contract"].lower()), (None,))[0]
        price = None
        if block is not None:
            older = [b for (c, t, b) in prices if c == chain and t == token and b <= block]
            if older:
                price = prices[(chain, token, max(older))][1]
        for item in items:
            if item is None:
                continue
            amount = _hex_text((item["matchAmountInToken"] or {}).get("hex"))
            original = _hex_text((item["originalMatchAmountInToken"] or {}).get("hex"))

            def usd(text):
                if text is None or price is None or not price > 0 or decimals is None:
                    return None
                return float(text) / 10.0 ** decimals * price

            row = (chain, round_address, (item["projectId"] or "").lower() if item["projectId"] else None,
                   _number(item["applicationId"], False), item["projectName"],
                   item["projectPayoutAddress"].lower() if item["projectPayoutAddress"] else None, item["index"],
                   _number(item["contributionsCount"], True), item["matchPoolPercentage"],
                   (item["matchAmountInToken"] or {}).get("hex"), amount, usd(amount),
                   (item["originalMatchAmountInToken"] or {}).get("hex"), original, usd(original))
            key = (chain, round_address, row[4], row[2], row[3], row[8], row[7])
            if key not in rows or (row[6] or -1) > (rows[key][6] or -1):
                rows[key] = row
    return sorted(rows.values(), key=repr)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


@pytest.mark.parametrize("which", ["small_folder", "odd_folder"])
def test_load_distributions_matches_python(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sorted((tuple(r) for r in jobs.load_distributions(spark, folder).collect()), key=repr)
    want = expected_distributions(folder)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(x, y) for x, y in zip(g, w)), (g, w)
