"""The archives of the earlier grant programs, and what grantees raised over all programs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.functions.addresses import ZERO_ADDRESS, canonical_address
from grantflow.operators.components import connected_components
from grantflow.operators.rings import strong_components
from grantflow.plans.applications import LOADED_APPLICATIONS_SQL
from grantflow.sources.sinks import materialize

#: The operator's own code-host organisation does not tell grantees apart.
OPERATOR_ACCOUNT = "operator-org"


def archive_counts(archives: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct ids and filled values of each archived table, by which a delivered archive is accepted."""
    counts = [
        rows.agg(F.count("*").alias("rows"), F.count_distinct("id").alias("distinct_ids"),
                 reduce(Column.__add__, [F.count(c) for c in rows.columns]).alias("filled_values"))
        .select(F.lit(name).alias("table"), "*") for name, rows in archives.items()]
    return reduce(DataFrame.unionByName, counts)


def contributions_by_round(contributions: DataFrame, timings: DataFrame) -> DataFrame:
    """Contributions with the ``round_num`` of every round whose period holds them.

    There is one period per round, so all of them travel to the contributions as
    one array and no two tables are joined on ranges.
    """
    periods = timings.groupBy("round_num").agg(F.min("start_date").alias("start"), F.max("end_date").alias("end"))
    periods = periods.agg(F.collect_list(F.struct("round_num", "start", "end"))).scalar()
    return contributions.select(
        "grant_id", "amountUSD", F.lower("voter_address").alias("voter"), "created_on", F.explode(periods).alias("period")
    ).where("created_on >= period.start AND created_on < period.end").select("period.round_num", "grant_id", "voter", "amountUSD")


def archive_funding(contributions: DataFrame, grants: DataFrame, matches: DataFrame, timings: DataFrame) -> DataFrame:
    """Crowdfunding and matching per grant and round of the earlier programs."""
    counted = contributions_by_round(contributions, timings)
    gifts = counted.groupBy("round_num", "grant_id").agg(
        F.count("*").alias("contributions"), F.count_distinct("voter").alias("contributors"), F.sum("amountUSD").alias("crowdfund_usd"))
    matched = matches.groupBy("round_num", "grant_id").agg(F.sum("match_amount").alias("match_usd"))
    titles = grants.groupBy(F.col("grantid").alias("grant_id")).agg(F.max_by("name", "id").alias("title"))
    joined = gifts.join(matched, ["round_num", "grant_id"], "full_outer").na.fill(0)
    return joined.join(titles, "grant_id", "left").select(
        "round_num", "grant_id", "title", "contributions", "contributors", "crowdfund_usd", "match_usd",
        (F.col("crowdfund_usd") + F.col("match_usd")).alias("total_usd"))


def _account(link: Column) -> Column:
    """The account of a code-host link, in lower case; null without one or for the operator's."""
    account = F.nullif(F.regexp_extract(F.lower(link), r"^https://github\.com/([^/]*)", 1), F.lit(""))
    return F.nullif(account, F.lit(OPERATOR_ACCOUNT))


def grantee_funding(grants: DataFrame, contributions: DataFrame, applications: DataFrame, votes: DataFrame) -> DataFrame:
    """Archived grants and current projects that belong to one grantee, with what it raised over all programs.

    Members that share a payout address or a code-host account are linked, each to
    the smallest member with that trait, so a trait of many members makes one link each.
    """
    grant = F.concat(F.lit("grant:"), "grantid")
    project = F.concat(F.lit("project:"), "project_key")
    traits = materialize(
        grants.select(grant.alias("member"), F.col("payoutaddress").alias("address"), F.col("github").alias("link")).unionByName(
            applications.select(project.alias("member"), F.col("payout_address").alias("address"), F.col("project_github").alias("link"))
        ).select("member", F.explode(F.array(F.nullif(canonical_address(F.col("address")), F.lit(ZERO_ADDRESS)),
                                             _account(F.col("link")))).alias("trait")).distinct(), "grantee-traits")
    first = traits.where("trait IS NOT NULL").groupBy("trait").agg(F.min("member").alias("first"))
    links = traits.join(first, "trait").select(F.col("member").alias("a"), F.col("first").alias("b"))
    grantees = connected_components(links).withColumnsRenamed({"node": "member", "component": "grantee"})
    members = materialize(
        traits.select("member").distinct().join(grantees, "member", "left").withColumn("grantee", F.coalesce("grantee", "member")),
        "grantees")
    archived = contributions.groupBy(F.concat(F.lit("grant:"), "grant_id").alias("member")).agg(F.sum("amountUSD").alias("archived_usd"))
    voted = votes.groupBy(project.alias("member")).agg(F.sum("amount_usd").alias("voted_usd"))
    totals = members.join(archived, "member", "left").join(voted, "member", "left").groupBy("grantee").agg(
        F.count("*").alias("members"), F.sum("archived_usd").alias("archived_usd"), F.sum("voted_usd").alias("voted_usd"))
    return members.join(totals.na.fill(0.0), "grantee").select("member", "grantee", "members", "archived_usd", "voted_usd")


def donation_rings(votes: DataFrame, contributions: DataFrame, grants: DataFrame, timings: DataFrame) -> DataFrame:
    """Wallets whose gifts come back to them through other wallets within one round, of the current or earlier programs.

    A ring is a group of wallets that all reach each other by gifts of the round.
    ``given_usd`` is what a wallet gave to its own ring.
    """
    addresses = grants.groupBy(F.col("grantid").alias("grant_id")).agg(F.max_by("payoutaddress", "id").alias("to"))
    archived = contributions_by_round(contributions, timings).join(addresses, "grant_id").select(
        F.col("round_num").cast("string").alias("round"), F.col("voter").alias("from"), "to", F.col("amountUSD").alias("usd"))
    current = votes.select(
        F.concat_ws(":", "chain_id", "round_address").alias("round"), F.col("voter").alias("from"),
        F.col("grant_address").alias("to"), F.col("amount_usd").alias("usd"))
    gifts = archived.unionByName(current).withColumns({c: canonical_address(F.col(c)) for c in ("from", "to")})
    # A wallet is a node of its own in every round, so all rounds are searched at once.
    gifts = materialize(
        gifts.where("from <> to").groupBy("round", "from", "to").agg(F.sum("usd").alias("usd"))
        .withColumns({"a": F.concat_ws(" ", "round", "from"), "b": F.concat_ws(" ", "round", "to")}), "gifts")
    rings = materialize(strong_components(gifts), "rings")
    members = gifts.join(rings.select(F.col("node").alias("a"), "ring"), "a").join(
        rings.select(F.col("node").alias("b"), F.col("ring").alias("ring_of_b")), "b").where("ring = ring_of_b")
    given = members.groupBy("round", F.col("from").alias("wallet"), "ring").agg(F.coalesce(F.sum("usd"), F.lit(0.0)).alias("given_usd"))
    sizes = rings.groupBy("ring").agg(F.count("*").alias("ring_size"))
    return given.join(sizes, "ring").select(
        "round", "wallet", F.substring_index("ring", " ", -1).alias("ring"), "ring_size", "given_usd")


# Reference SQL (DuckDB) over the landed archives and feeds.
DONATION_RINGS_SQL = "WITH RECURSIVE " + LOADED_APPLICATIONS_SQL + """,
periods AS (
    SELECT round_num, min(start_date) AS start_date, max(end_date) AS end_date FROM archive_round_timings GROUP BY round_num
),
addresses AS (SELECT grantid, arg_max(COALESCE(payoutaddress, ''), id) AS address FROM archive_grants GROUP BY grantid),
gifts AS (
    SELECT chain_id || ':' || round_address AS round, voter AS a, grant_address AS b, amount_usd AS usd FROM loaded_votes
    UNION ALL
    SELECT CAST(p.round_num AS VARCHAR), lower(c.voter_address), lower(g.address), c.amountUSD
    FROM archive_contributions c JOIN periods p ON c.created_on >= p.start_date AND c.created_on < p.end_date
    JOIN addresses g ON g.grantid = c.grant_id
),
links AS (
    SELECT round, a, b, sum(usd) AS usd FROM gifts
    WHERE a <> b AND regexp_full_match(a, '0x[0-9a-f]{40}') AND regexp_full_match(b, '0x[0-9a-f]{40}') GROUP BY round, a, b
),
-- Wallets that only give or only receive are in no ring.
inner_links AS (
    SELECT * FROM links WHERE (round, a) IN (SELECT (round, b) FROM links) AND (round, b) IN (SELECT (round, a) FROM links)
),
reached AS (
    SELECT round, a, b FROM inner_links
    UNION SELECT r.round, r.a, l.b FROM reached r JOIN inner_links l ON l.round = r.round AND l.a = r.b
),
mates AS (SELECT x.round, x.a, x.b FROM reached x JOIN reached y ON y.round = x.round AND y.a = x.b AND y.b = x.a)
SELECT m.round, m.a AS wallet, min(m.b) AS ring, count(*) AS ring_size, COALESCE(sum(l.usd), 0) AS given_usd
FROM mates m LEFT JOIN links l ON l.round = m.round AND l.a = m.a AND l.b = m.b
GROUP BY m.round, m.a HAVING count(*) > 1
"""

ARCHIVE_FUNDING_SQL = """
WITH periods AS (
    SELECT round_num, min(start_date) AS start_date, max(end_date) AS end_date FROM archive_round_timings GROUP BY round_num
),
gifts AS (
    SELECT p.round_num, c.grant_id, count(*) AS contributions, count(DISTINCT lower(c.voter_address)) AS contributors,
           sum(c.amountUSD) AS usd
    FROM archive_contributions c JOIN periods p ON c.created_on >= p.start_date AND c.created_on < p.end_date
    GROUP BY ALL
),
matched AS (SELECT round_num, grant_id, sum(match_amount) AS usd FROM archive_matches GROUP BY ALL),
titles AS (SELECT grantid, last(name ORDER BY id) AS title FROM archive_grants GROUP BY grantid)
SELECT round_num, grant_id, title, COALESCE(contributions, 0) AS contributions, COALESCE(contributors, 0) AS contributors,
       COALESCE(g.usd, 0) AS crowdfund_usd, COALESCE(m.usd, 0) AS match_usd, COALESCE(g.usd, 0) + COALESCE(m.usd, 0) AS total_usd
FROM gifts g FULL JOIN matched m USING (round_num, grant_id) LEFT JOIN titles t ON t.grantid = grant_id
"""

GRANTEE_FUNDING_SQL = "WITH RECURSIVE " + LOADED_APPLICATIONS_SQL + """,
member_rows AS (
    SELECT 'grant:' || grantid AS member, lower(payoutaddress) AS address, lower(github) AS link FROM archive_grants
    UNION SELECT 'project:' || project_key, lower(payout_address), lower(project_github) FROM loaded_applications
),
traits AS (
    SELECT member, address AS trait FROM member_rows
    WHERE regexp_full_match(address, '0x[0-9a-f]{40}') AND address <> '0x0000000000000000000000000000000000000000'
    UNION SELECT member, regexp_extract(link, '^https://github\\.com/([^/]*)', 1) FROM member_rows
    WHERE regexp_extract(link, '^https://github\\.com/([^/]*)', 1) NOT IN ('', 'operator-org')
),
reached AS (
    SELECT DISTINCT member, member AS other FROM member_rows
    UNION SELECT r.member, b.member FROM reached r JOIN traits a ON a.member = r.other JOIN traits b ON b.trait = a.trait
),
archived AS (SELECT 'grant:' || grant_id AS member, sum(amountUSD) AS usd FROM archive_contributions GROUP BY ALL),
voted AS (SELECT 'project:' || project_key AS member, sum(amount_usd) AS usd FROM loaded_votes GROUP BY ALL)
SELECT r.member, min(r.other) AS grantee, count(*) AS members, COALESCE(sum(a.usd), 0) AS archived_usd,
       COALESCE(sum(v.usd), 0) AS voted_usd
FROM reached r LEFT JOIN archived a ON a.member = r.other LEFT JOIN voted v ON v.member = r.other GROUP BY r.member
"""
