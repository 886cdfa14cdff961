"""What the votes show beyond their sums: quadratic matching, wallets that vote alike and related projects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.operators.components import connected_components
from grantflow.operators.overlap import most_alike
from grantflow.plans.votes import LOADED_VOTES_SQL
from grantflow.schemas import ROUND_KEY
from grantflow.sources.sinks import materialize

#: Smaller equal ballots are common by chance and link nobody.
MIN_PROJECTS = 3


def quadratic_matching(votes: DataFrame, rounds: DataFrame) -> DataFrame:
    """How quadratic funding splits each round's matching pool among its projects.

    A contribution is all that one voter gave to one project in a round, so
    splitting a gift over several votes changes nothing.  The weight of a project
    is the square of the sum of its contributions' square roots, less their sum.
    Both levels are plain sums, so a busy round is combined before each shuffle.
    """
    gifts = votes.groupBy(*ROUND_KEY, "project_key", "voter").agg(F.sum("amount_usd").alias("gift")).where("gift > 0")
    projects = gifts.groupBy(*ROUND_KEY, "project_key").agg(
        F.count("*").alias("donors"), F.sum("gift").alias("raised_usd"), F.sum(F.sqrt("gift")).alias("roots"))
    weight = F.when(F.col("donors") == 1, 0.0).otherwise(F.col("roots") * F.col("roots") - F.col("raised_usd"))
    projects = projects.withColumn("weight", weight)
    totals = projects.groupBy(*ROUND_KEY).agg(F.sum("weight").alias("total"))
    share = F.when(F.col("total") > 0, F.col("weight") / F.col("total"))
    pools = rounds.select(*ROUND_KEY, "match_amount_usd")
    return projects.join(totals, ROUND_KEY).join(pools, ROUND_KEY, "left").select(
        *ROUND_KEY, "project_key", "donors", "raised_usd", "weight", share.alias("match_share"),
        (share * F.col("match_amount_usd")).alias("match_usd"))


def donor_clusters(votes: DataFrame, min_projects: int = MIN_PROJECTS) -> DataFrame:
    """Wallets that are linked by equal ballots, directly or through others.

    A ballot is the set of projects that a voter gave to in a round, and counts
    from ``min_projects`` projects on.  Ballots are compared by their SHA-256, and
    every voter is linked to the smallest voter with the same ballot only, so a
    ballot shared by many wallets makes one link for each of them.
    """
    ballots = votes.groupBy(*ROUND_KEY, "voter").agg(F.collect_set("project_key").alias("projects")).where(
        F.size("projects") >= min_projects
    ).select(*ROUND_KEY, "voter", F.sha2(F.array_join(F.array_sort("projects"), " "), 256).alias("ballot"))
    ballots = materialize(ballots, "ballots")
    shared = ballots.groupBy(*ROUND_KEY, "ballot").agg(F.min("voter").alias("first"), F.count("*").alias("voters")).where("voters > 1")
    linked = materialize(ballots.join(shared, [*ROUND_KEY, "ballot"]).select("voter", "first"), "linked-voters")
    clusters = materialize(
        connected_components(linked.select(F.col("voter").alias("a"), F.col("first").alias("b"))).withColumnsRenamed(
            {"node": "voter", "component": "cluster"}), "clusters")
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("cluster_size"))
    rounds = linked.groupBy("voter").agg(F.count("*").alias("linked_rounds"))
    return clusters.join(sizes, "cluster").join(rounds, "voter").select("voter", "cluster", "cluster_size", "linked_rounds")


def project_affinity(votes: DataFrame, k: int = 10) -> DataFrame:
    """For every project the ``k`` others whose donors overlap most with its own.

    No voter and no project is left out, however many projects a voter gave to;
    projects without a shared donor never meet.
    """
    given = materialize(votes.select("project_key", "voter").distinct(), "projects-given")
    return most_alike(given, "project_key", "voter", k).withColumnsRenamed({"other": "other_project", "shared": "shared_donors"})


# Reference SQL (DuckDB) on top of the curated votes' CTEs.
PROJECT_AFFINITY_SQL = "WITH " + LOADED_VOTES_SQL + """,
gifts AS (SELECT DISTINCT project_key, voter FROM loaded_votes),
donors AS (SELECT project_key, count(*) AS n FROM gifts GROUP BY project_key),
pairs AS (
    SELECT a.project_key, b.project_key AS other_project, count(*) AS shared_donors
    FROM gifts a JOIN gifts b ON a.voter = b.voter AND a.project_key <> b.project_key GROUP BY ALL
),
compared AS (
    SELECT p.*, p.shared_donors / (a.n + b.n - p.shared_donors) AS similarity
    FROM pairs p JOIN donors a ON a.project_key = p.project_key JOIN donors b ON b.project_key = p.other_project
)
SELECT project_key, row_number() OVER (PARTITION BY project_key ORDER BY similarity DESC, shared_donors DESC, other_project) AS rank,
       other_project, shared_donors, similarity
FROM compared QUALIFY rank <= 10
"""

QUADRATIC_MATCHING_SQL = "WITH " + LOADED_VOTES_SQL + """,
gifts AS (
    SELECT chain_id, round_address, project_key, voter, sum(amount_usd) AS gift
    FROM loaded_votes GROUP BY ALL HAVING sum(amount_usd) > 0
),
weights AS (
    SELECT chain_id, round_address, project_key, count(*) AS donors, sum(gift) AS raised_usd,
           CASE WHEN count(*) = 1 THEN 0 ELSE pow(sum(sqrt(gift)), 2) - sum(gift) END AS weight
    FROM gifts GROUP BY ALL
)
SELECT w.*, w.weight / NULLIF(sum(w.weight) OVER (PARTITION BY w.chain_id, w.round_address), 0) AS match_share,
       match_share * r.match_amount_usd AS match_usd
FROM weights w JOIN stored_rounds r ON r.chain_id = w.chain_id AND r.round_address = w.round_address
"""

DONOR_CLUSTERS_SQL = "WITH RECURSIVE " + LOADED_VOTES_SQL + """,
ballots AS (
    SELECT chain_id, round_address, voter, list_sort(list(DISTINCT project_key)) AS ballot
    FROM loaded_votes GROUP BY ALL HAVING count(DISTINCT project_key) >= 3
),
links AS (
    SELECT a.voter, b.voter AS other, a.chain_id, a.round_address
    FROM ballots a JOIN ballots b ON a.chain_id = b.chain_id AND a.round_address = b.round_address
                                 AND a.ballot = b.ballot AND a.voter <> b.voter
),
reached AS (
    SELECT DISTINCT voter, voter AS other FROM links
    UNION SELECT r.voter, l.other FROM reached r JOIN links l ON l.voter = r.other
)
SELECT r.voter, min(r.other) AS cluster, count(*) AS cluster_size,
       (SELECT count(DISTINCT (chain_id, round_address)) FROM links l WHERE l.voter = r.voter) AS linked_rounds
FROM reached r GROUP BY r.voter
"""
