"""Components, ballots, matching, status history and grantees on rows made up for the tests, against plain Python."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from grantflow.operators.components import connected_components
from grantflow.operators.overlap import most_alike
from grantflow.operators.rings import strong_components
from grantflow.plans.applications import status_history
from grantflow.plans.archives import grantee_funding
from grantflow.plans.valuation import fill_vote_usd
from grantflow.plans.voting import donor_clusters, project_affinity, quadratic_matching

VOTES = "chain_id bigint, round_address string, project_key string, voter string, amount_usd double"


def _components(links) -> dict:
    """Every node's smallest reachable node, by following links."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


def test_components_of_chains_hubs_and_repeated_links(spark):
    rng = random.Random(1)
    chain = list(range(1000, 1200))
    rng.shuffle(chain)
    links = [*zip(chain, chain[1:]), *((5000, i) for i in range(5001, 5400)), (7, 8), (8, 7), (7, 8),
             *((rng.randrange(300), rng.randrange(300)) for _ in range(150))]
    links = [(a, b) for a, b in links if a != b]
    frame = spark.createDataFrame([*links, (9000, 9000), (None, 1)], "a bigint, b bigint")
    found = {r["node"]: r["component"] for r in connected_components(frame).collect()}
    assert found == _components(links)
    assert connected_components(frame.where("false")).count() == 0


def test_rings_of_cycles_chains_and_nested_components(spark):
    """A long cycle, a long chain into it, two cycles that share a node, and cycles joined one way only."""
    rng = random.Random(2)
    cycle, chain = rng.sample(range(1000, 2000), 30), rng.sample(range(3000, 4000), 30)
    links = [*zip(cycle, cycle[1:] + cycle[:1]), *zip(chain, chain[1:]), (chain[-1], cycle[0]), (1, 2), (2, 1), (2, 3), (3, 2), (3, 9), (9, 8),
             (8, 9), (8, 20), (7, 7), *((rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(70))]
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
    reached = {}
    for start in {node for link in links for node in link}:
        todo, seen = [start], set()
        while todo:
            for node in near[todo.pop()] - seen:
                seen.add(node)
                todo.append(node)
        reached[start] = seen
    want = {}
    for node, others in reached.items():
        mates = {other for other in others if node in reached[other]} | {node}
        if len(mates) > 1:
            want[node] = min(mates)
    frame = spark.createDataFrame(links, "a bigint, b bigint")
    assert {r["node"]: r["ring"] for r in strong_components(frame).collect()} == want
    assert strong_components(frame.where("false")).count() == 0


def test_wallets_are_clustered_over_a_long_chain_of_ballots(spark):
    """Voter i shares its ballot with voter i + 1 in round i; one more ballot is too small and one is nobody else's."""
    votes = [(1, f"r{i}", f"p{p}", f"v{voter:02}", 1.0) for i in range(40) for voter in (i, i + 1) for p in (i, i + 1, i + 2)]
    votes += [(1, "r0", "p0", "v00", 9.0), (1, "small", "p1", "x", 1.0), (1, "small", "p1", "y", 1.0)]
    votes += [(1, "alone", f"p{p}", "z", 1.0) for p in range(5)]
    got = sorted(map(tuple, donor_clusters(spark.createDataFrame(votes, VOTES)).collect()))
    assert got == [(f"v{i:02}", "v00", 41, 1 if i in (0, 40) else 2) for i in range(41)]
    small = donor_clusters(spark.createDataFrame(votes, VOTES), 1).where("cluster = 'x'")
    assert sorted(r["voter"] for r in small.collect()) == ["x", "y"]


def test_quadratic_matching_splits_the_pool(spark):
    votes = [(1, "r", "a", "v1", 4.0), (1, "r", "a", "v1", 5.0), (1, "r", "a", "v2", 16.0), (1, "r", "b", "v1", 1.0), (1, "r", "b", "v2", 1.0),
             (1, "r", "c", "v3", 100.0), (1, "r", "c", "v4", None), (1, "r", "d", "v4", 0.0), (1, "lonely", "a", "v1", 7.0), (2, "r", "a", "v1", None)]
    rounds = spark.createDataFrame([(1, "r", 1000.0), (1, "lonely", 50.0), (2, "r", None)], "chain_id bigint, round_address string, match_amount_usd double")
    got = {(r["round_address"], r["project_key"]): tuple(r)[3:] for r in quadratic_matching(spark.createDataFrame(votes, VOTES), rounds).collect()}
    assert got.keys() == {("r", "a"), ("r", "b"), ("r", "c"), ("lonely", "a")}
    assert got["r", "a"][:2] == (2, 25.0) and math.isclose(got["r", "a"][2], (3 + 4) ** 2 - 25)
    assert math.isclose(got["r", "a"][3], 24 / 26) and math.isclose(got["r", "b"][4], 1000 * 2 / 26)
    assert got["r", "c"] == (1, 100.0, 0.0, 0.0, 0.0)
    assert got["lonely", "a"] == (1, 7.0, 0.0, None, None)


def test_status_history_starts_a_row_when_a_status_returns(spark):
    days = [dt.datetime(2024, 1, day) for day in range(1, 8)]
    pulls = [(days[0], None, "PENDING"), (days[1], "5", "PENDING"), (days[1], "5", "PENDING"), (days[2], "7", "APPROVED"),
             (days[3], "x", "PENDING"), (days[4], "9", "PENDING"), (days[4], "8", "REJECTED")]
    rows = spark.createDataFrame([(1, "r", "p", 3, *pull) for pull in pulls],
                                 "chain_id bigint, round_address string, project_key string, application_id bigint, "
                                 "pulled_at timestamp, statusUpdatedAtBlock string, status string")
    got = [tuple(r)[4:] for r in status_history(rows).orderBy("step").collect()]
    assert got == [(1, "PENDING", None, days[0], days[2]), (2, "APPROVED", 7, days[2], days[3]), (3, "PENDING", None, days[3], days[4]),
                   (4, "REJECTED", 8, days[4], days[4]), (5, "PENDING", 9, days[4], None)]


def test_votes_without_value_take_the_latest_price(spark):
    zero, token = "0x" + "0" * 40, "0x" + "7" * 40
    votes = [(token, 100, "2500", None), (token, 100, "2500", 0.0), (token, 5, "1", None), (token, 300, "1", None), (token, 100, "1.5", None),
             (zero, 100, "1" + "0" * 18, None), ("0xother", 100, "1", None), (token, None, "1", None)]
    made = spark.createDataFrame([(1, "r", f"t{i}", "p", *vote) for i, vote in enumerate(votes)],
                                 "chain_id bigint, round_address string, tx_hash string, project_key string, token string, "
                                 "block_number bigint, amount string, amount_usd double")
    prices = spark.createDataFrame([(1, token, 10, 2.0), (1, token, 100, 4.0), (1, token, 200, None), (1, zero, 1, 3.0), (1, "0xother", 1, 1.0)],
                                   "chain_id bigint, token string, block_number bigint, price_usd double")
    payouts = spark.createDataFrame([(1, token.upper().lower(), 3), (1, token, None)], "chain_id bigint, token string, token_decimals bigint")
    got = {r["tx_hash"]: (r["amount_usd"], r["filled"]) for r in fill_vote_usd(made, prices, payouts).collect()}
    nothing = (None, False)
    assert got == {"t0": (10.0, True), "t1": (0.0, False), "t2": nothing, "t3": nothing, "t4": nothing, "t5": (3.0, True), "t6": nothing, "t7": nothing}


@pytest.mark.parametrize("link", ["https://github.com/Team/repo", "HTTPS://GITHUB.COM/team"])
def test_grantees_share_an_address_or_an_account(spark, link):
    address, other, zero = "0x" + "Aa" * 20, "0x" + "b" * 40, "0x" + "0" * 40
    grants = spark.createDataFrame([(1, address, None), (1, other, None), (2, zero, link), (3, "junk", "https://github.com/operator-org")],
                                   "grantid bigint, payoutaddress string, github string")
    gifts = spark.createDataFrame([(1, 5.0), (1, None), (2, 2.0), (3, None)], "grant_id bigint, amountUSD double")
    apps = spark.createDataFrame([("p", address.lower(), "https://github.com/team"), ("q", zero, None), ("r", other, "https://github.com/")],
                                 "project_key string, payout_address string, project_github string")
    votes = spark.createDataFrame([("p", 1.0), ("p", 2.0), ("q", 4.0)], "project_key string, amount_usd double")
    got = {r["member"]: tuple(r)[1:] for r in grantee_funding(grants, gifts, apps, votes).collect()}
    shared = ("grant:1", 4, 7.0, 3.0)
    assert got == {"grant:1": shared, "grant:2": shared, "project:p": shared, "project:r": shared,
                   "grant:3": ("grant:3", 1, 0.0, 0.0), "project:q": ("project:q", 1, 0.0, 4.0)}


def _most_rows(df) -> int:
    """The most rows that one step of a collected DataFrame's plan has made."""
    todo, most = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        made = node.metrics().get("numOutputRows")
        most = max(most, made.get().value() if made.isDefined() else 0)
        inner = [node.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [node.plan()] if kind.endswith("QueryStageExec") else []
        todo += inner + [node.children().apply(i) for i in range(node.children().size())]
    return most


@pytest.mark.parametrize("block", [1, 7, None])
def test_most_alike_projects_match_plain_sets(spark, block):
    rng = random.Random(3)
    given = {(f"p{int(rng.paretovariate(0.6)) % 40}", rng.choice([None, *"abcdefghijklmn"])) for _ in range(150)}
    given |= {(f"p{i}", "everywhere") for i in range(0, 40, 2)} | {("alone", "nobody else")}
    donors = defaultdict(set)
    for project, voter in given:
        donors[project].add(voter)
    want = []
    for one in donors:
        ranked = sorted((-len(donors[one] & donors[two]) / len(donors[one] | donors[two]), -len(donors[one] & donors[two]), two)
                        for two in donors if two != one and donors[one] & donors[two])
        want += [(one, i + 1, two, -shared, -similarity) for i, (similarity, shared, two) in enumerate(ranked[:4])]
    table = spark.createDataFrame(sorted(given, key=str), "project string, voter string")
    assert sorted(map(tuple, most_alike(table, "project", "voter", 4, block).collect())) == sorted(want)


def test_affinity_never_lists_all_pairs_of_a_busy_voter(spark):
    """1,500 projects of one voter make over a million pairs, of which ten a project are asked for."""
    votes = spark.range(1500).selectExpr("concat('p', lpad(id, 4, '0')) AS project_key", "explode(array('busy', concat('v', id div 2))) AS voter")
    found = project_affinity(votes)
    rows = {(r["project_key"], r["rank"]): tuple(r)[2:] for r in found.collect()}
    assert len(rows) == 15_000 and rows["p0007", 1] == ("p0006", 2, 1.0) and rows["p0007", 2] == ("p0000", 1, 1 / 3)
    assert 15_000 <= _most_rows(found) < 200_000
