"""JSON payload readers: feed rows written as payload documents read back unchanged."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq

from grantflow.sources import payloads


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _plain(value):
    if isinstance(value, dt.datetime):
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return {k: _plain(v) for k, v in value.items()}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    return value


def _feed(folder, name, drop=()):
    rows = pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()
    return [{k: _plain(v) for k, v in r.items() if k not in drop} for r in rows]


def test_round_and_donation_payloads_round_trip(spark, small_folder):
    out = _scratch()
    rounds = _feed(small_folder, "round_feed", drop=("pulled_at",))
    with open(os.path.join(out, "rounds.json"), "w") as fh:
        json.dump({"rounds": rounds}, fh)
    got = payloads.scan_round_payloads(spark, os.path.join(out, "rounds.json"))
    assert got.count() == len(rounds)
    assert sorted(r.id for r in got.collect()) == sorted(r["id"] for r in rounds)
    assert sorted(r.position for r in got.collect()) == list(range(len(rounds)))

    donations = _feed(small_folder, "donation_feed", drop=("pulled_at",))[:500]
    folder = os.path.join(out, "donations")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.json"), "w") as fh:
        json.dump({"round": {"donations": donations}}, fh)
    with open(os.path.join(folder, "b.json"), "w") as fh:
        json.dump({"round": None}, fh)
    got = payloads.scan_donation_payloads(spark, folder)
    assert sorted((r.id, r.amount, r.amountInUsd) for r in got.collect()) == sorted(
        (d["id"], d["amount"], d["amountInUsd"]) for d in donations
    )


def test_score_lines_quarantine_bad_lines(spark, small_folder):
    out = _scratch()
    lines = _feed(small_folder, "score_dump")[:50]
    path = os.path.join(out, "dump.jsonl")
    with open(path, "w") as fh:
        for line in lines:
            line = dict(line)
            line["stamp_scores"] = {s["stamp"]: s["score"] for s in line["stamp_scores"]}
            line.pop("dump_date")
            fh.write(json.dumps(line) + "\n")
        fh.write("{not json\n")  # a corrupted line, made up for the test
    good, bad = payloads.scan_score_lines(spark, path)
    assert good.count() == len(lines) and bad.count() == 1
    first = {r.line_no: r for r in good.collect()}[lines[0]["line_no"]]
    assert {s.stamp: s.score for s in first.stamp_scores} == {
        s["stamp"]: s["score"] for s in lines[0]["stamp_scores"]
    }


def test_distribution_documents_take_pointer_from_file_name(spark, small_folder):
    out = _scratch()
    docs = [d for d in _feed(small_folder, "distribution_docs") if d["matchingDistribution"]][:3]
    for doc in docs:
        with open(os.path.join(out, f"{doc['pointer']}.json"), "w") as fh:
            json.dump({"matchingDistribution": doc["matchingDistribution"]}, fh, indent=2)
    got = {r.pointer: len(r.matchingDistribution) for r in payloads.scan_distribution_documents(spark, out).collect()}
    assert got == {d["pointer"]: len(d["matchingDistribution"]) for d in docs}


def test_label_payload_map_becomes_items(spark, small_folder):
    out = _scratch()
    rows = [r for r in _feed(small_folder, "label_payloads") if r["response"]][:10]
    with open(os.path.join(out, "labels.jsonl"), "w") as fh:
        for r in rows:
            response = {item["chain_key"]: {k: v for k, v in item.items() if k != "chain_key"} for item in r["response"]}
            fh.write(json.dumps({"address": r["address"], "response": response, "fetched_at": r["fetched_at"]}) + "\n")
    got = {r.address: sorted(i.chain_key for i in r.response) for r in payloads.scan_label_payloads(spark, out).collect()}
    assert got == {r["address"]: sorted({i["chain_key"] for i in r["response"]}) for r in rows}
