"""Wallets and wallet enrichment: identity scores, badges and entity labels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.functions.addresses import is_address
from grantflow.functions.times import day_month_year_text, iso_instant_seconds, utc_datetime_text
from grantflow.operators.dedupe import first_per_key
from grantflow.plans.votes import LOADED_VOTES_SQL
from grantflow.schemas import BADGE_KEY, ENTITY_LABEL_KEY

# The scoring community whose scores the warehouse keeps.
DEFAULT_COMMUNITY = 335


def in_community(community: Column, expected: int) -> Column:
    """Community text equal to ``expected`` as a number ('335.0' counts, '334' does not)."""
    return F.coalesce(community.try_cast("double") == F.lit(float(expected)), F.lit(False))


def reject_reason() -> Column:
    """Why a dump line is quarantined: no passport, or fields that do not parse; null for a good line."""
    return (
        F.when(F.col("passport").isNull(), F.lit("no passport"))
        .when(
            F.col("evidence.rawScore").isNotNull() & F.col("evidence.rawScore").try_cast("double").isNull(),
            F.lit("unparsable score"),
        )
        .when(
            F.col("evidence.threshold").isNotNull() & F.col("evidence.threshold").try_cast("double").isNull(),
            F.lit("unparsable threshold"),
        )
        .when(iso_instant_seconds(F.col("last_score_timestamp")).isNull(), F.lit("unparsable score time"))
    )


def score_rejects(score_dump: DataFrame) -> DataFrame:
    """Quarantined dump lines with their ``reason``."""
    return score_dump.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())


def valid_scores(score_dump: DataFrame, community: int = DEFAULT_COMMUNITY) -> DataFrame:
    """Dump lines of the community with a valid address, address lower-cased."""
    return score_dump.filter(
        F.col("passport").isNotNull()
        & is_address(F.col("passport.address"))
        & in_community(F.col("passport.community"), community)
    ).withColumn("address", F.lower("passport.address"))


def stamp_map(stamps: Column) -> Column:
    """Stamp name to score text; a name repeated in one line keeps its last value."""
    named = F.filter(stamps, lambda s: s["stamp"].isNotNull())
    names = F.transform(named, lambda s: s["stamp"])
    # array_position on the reversed names finds the last occurrence of a name.
    last_only = F.filter(named, lambda s, i: i == F.size(named) - F.array_position(F.reverse(names), s["stamp"]))
    return F.map_from_entries(F.transform(last_only, lambda s: F.struct(s["stamp"], s["score"])))


def load_scores(score_dump: DataFrame, as_of: Column, community: int = DEFAULT_COMMUNITY) -> DataFrame:
    """Current score per wallet: the line of the latest dump wins, ties by larger line number
    and, in dumps without line numbers, by later score time.

    The score is ``evidence.rawScore`` (0 without evidence), never the
    top-level ``score`` field.  Wallets absent from later dumps keep their last
    line, because the latest line per wallet is taken over all dumps.
    """
    good = valid_scores(score_dump, community).where(reject_reason().isNull())
    score_time = iso_instant_seconds(F.col("last_score_timestamp"))
    latest = first_per_key(good, ["address"], [F.col("dump_date").desc(), F.col("line_no").desc(), score_time.desc()])
    return latest.select(
        "address",
        F.coalesce(F.col("evidence.rawScore").try_cast("double"), F.lit(0.0)).alias("score"),
        F.coalesce(F.col("evidence.threshold").try_cast("double"), F.lit(0.0)).alias("threshold"),
        iso_instant_seconds(F.col("last_score_timestamp")).alias("score_time"),
        as_of.cast("timestamp").alias("updated_at"),
        stamp_map(F.col("stamp_scores")).alias("stamps"),
        "dump_date",
        "line_no",
    )


def wallet_universe(donations: DataFrame, score_dump: DataFrame, community: int = DEFAULT_COMMUNITY) -> DataFrame:
    """Wallet dimension: donors of stored rounds (also rejected ones) and valid score holders."""
    donors = donations.select(F.col("voter").alias("address"))
    holders = valid_scores(score_dump, community).select("address")
    return donors.unionByName(holders).where(F.col("address").isNotNull()).distinct()


def distinct_voters(votes: DataFrame) -> DataFrame:
    return votes.select(F.col("voter").alias("address")).distinct()


# Of several payload items with one key, the first fetched counts, then the earlier one in its list.
FIRST_FETCHED = ["fetched_at", "place"]


def badge_items(badge_payloads: DataFrame, voters: DataFrame) -> DataFrame:
    """Every badge that the payloads of voters list, event flattened and dates parsed, with where it was listed."""
    payloads = badge_payloads.withColumn("address", F.lower("address")).join(voters, "address", "left_semi")
    items = payloads.select("fetched_at", F.posexplode("response").alias("place", "item")).filter(F.col("item").isNotNull())
    event = F.col("item.event")
    return items.select(
        event["fancy_id"].alias("fancy_id"),
        F.lower("item.owner").alias("owner"),
        F.col("item.tokenId").alias("token_id"),
        event["id"].alias("event_id"),
        event["name"].alias("name"),
        event["event_url"].alias("event_url"),
        event["image_url"].alias("image_url"),
        event["country"].alias("country"),
        event["city"].alias("city"),
        event["description"].alias("description"),
        event["year"].alias("year"),
        day_month_year_text(event["start_date"]).alias("start_date"),
        day_month_year_text(event["end_date"]).alias("end_date"),
        day_month_year_text(event["expiry_date"]).alias("expiry_date"),
        event["supply"].alias("supply"),
        F.col("item.chain").alias("chain"),
        utc_datetime_text(F.col("item.created")).alias("created"),
        *FIRST_FETCHED,
    )


def load_badges(badge_payloads: DataFrame, voters: DataFrame) -> DataFrame:
    """Badges of voters: one row per badge; the first fetched wins."""
    return first_per_key(badge_items(badge_payloads, voters), BADGE_KEY, [F.col(c) for c in FIRST_FETCHED]).drop(*FIRST_FETCHED)


def label_items(label_payloads: DataFrame, wallets: DataFrame) -> DataFrame:
    """Every entity label that the payloads of stored wallets list, with where it was listed.

    The address is the wallet that was requested, not the one inside the item.
    """
    payloads = label_payloads.withColumn("address", F.lower("address")).join(wallets, "address", "left_semi")
    items = payloads.select("address", "fetched_at", F.posexplode("response").alias("place", "item")).filter(
        F.col("item").isNotNull()
    )
    entity, label = F.col("item.entity"), F.col("item.label")
    return items.select(
        "address",
        F.col("item.chain").alias("chain"),
        *[entity[f].alias(f"entity_{f}") for f in
          ["name", "note", "id", "type", "service", "addresses", "website", "twitter", "crunchbase", "linkedin"]],
        label["name"].alias("label_name"),
        label["address"].alias("label_address"),
        label["chainType"].alias("label_chain_type"),
        F.col("item.contract").alias("is_contract"),
        F.col("item.isUserAddress").alias("is_user_address"),
        *FIRST_FETCHED,
    )


def load_entity_labels(label_payloads: DataFrame, wallets: DataFrame) -> DataFrame:
    """Entity labels of stored wallets: one row per wallet and chain; the first fetched wins."""
    rows = label_items(label_payloads, wallets)
    return first_per_key(rows, ENTITY_LABEL_KEY, [F.col(c) for c in FIRST_FETCHED]).drop(*FIRST_FETCHED)


# Reference SQL (DuckDB) for wallets and scores, on top of the curated votes' CTEs.
CURRENT_SCORES_SQL = LOADED_VOTES_SQL + """,
valid_lines AS (
    SELECT *, lower(passport.address) AS address FROM score_dump
    WHERE passport IS NOT NULL AND regexp_full_match(passport.address, '0x[0-9a-fA-F]{40}')
      AND TRY_CAST(passport.community AS DOUBLE) = 335
),
good_lines AS (
    SELECT * FROM valid_lines
    WHERE (evidence.rawScore IS NULL OR TRY_CAST(evidence.rawScore AS DOUBLE) IS NOT NULL)
      AND (evidence.threshold IS NULL OR TRY_CAST(evidence.threshold AS DOUBLE) IS NOT NULL)
      AND TRY_CAST(last_score_timestamp AS TIMESTAMPTZ) IS NOT NULL
),
current_scores AS (
    SELECT address, COALESCE(TRY_CAST(evidence.rawScore AS DOUBLE), 0) AS score,
           COALESCE(TRY_CAST(evidence.threshold AS DOUBLE), 0) AS threshold,
           date_trunc('second', TRY_CAST(last_score_timestamp AS TIMESTAMPTZ)) AS score_time
    FROM (SELECT *, row_number() OVER (PARTITION BY address ORDER BY dump_date DESC, line_no DESC) AS rn
          FROM good_lines) WHERE rn = 1
)"""

LOAD_SCORES_SQL = "WITH " + CURRENT_SCORES_SQL + """
SELECT address, score, threshold, score_time FROM current_scores
"""

VALID_SCORES_SQL = "WITH " + CURRENT_SCORES_SQL + """
SELECT line_no, dump_date, address FROM valid_lines
"""

LOAD_WALLETS_SQL = "WITH " + CURRENT_SCORES_SQL + """
SELECT voter AS address FROM round_donations UNION SELECT address FROM valid_lines
"""

VOTER_SCORES_SQL = "WITH " + CURRENT_SCORES_SQL + """
SELECT v.voter, count(*) AS votes, sum(v.amount_usd) AS usd, any_value(s.score) AS score,
       any_value(s.threshold) AS threshold,
       CASE WHEN any_value(s.score) IS NOT NULL THEN any_value(s.score) >= any_value(s.threshold) END AS passes
FROM loaded_votes v LEFT JOIN current_scores s ON s.address = v.voter GROUP BY v.voter
"""

EXPORT_TRACKED_ADDRESSES_SQL = "WITH " + CURRENT_SCORES_SQL + """,
voters AS (SELECT DISTINCT voter AS address FROM loaded_votes)
SELECT COALESCE(v.address, s.address) AS address, v.address IS NOT NULL AS is_voter,
       s.address IS NOT NULL AS is_holder, s.score, s.score_time
FROM voters v FULL OUTER JOIN current_scores s ON s.address = v.address
WHERE v.address IS NOT NULL OR s.score > 0
"""

BADGES_SQL = CURRENT_SCORES_SQL + """,
badge_items AS (
    SELECT b.fetched_at, unnest(b.response) AS item
    FROM badge_payloads b WHERE lower(b.address) IN (SELECT voter FROM loaded_votes)
),
loaded_badges AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT item.event.fancy_id AS fancy_id, lower(item.owner) AS owner, item.tokenId AS token_id,
               item.event.id AS event_id, item.event.name AS name, item.event.event_url AS event_url,
               item.event.image_url AS image_url, item.event.country AS country, item.event.city AS city,
               item.event.description AS description, item.event.year AS year,
               CAST(TRY_STRPTIME(item.event.start_date, '%d-%b-%Y') AS DATE) AS start_date,
               CAST(TRY_STRPTIME(item.event.end_date, '%d-%b-%Y') AS DATE) AS end_date,
               CAST(TRY_STRPTIME(item.event.expiry_date, '%d-%b-%Y') AS DATE) AS expiry_date,
               item.event.supply AS supply, item.chain AS chain,
               TRY_STRPTIME(item.created, '%Y-%m-%d %H:%M:%S') AS created,
               row_number() OVER (PARTITION BY item.event.fancy_id, lower(item.owner), item.tokenId
                                  ORDER BY fetched_at) AS rn
        FROM badge_items WHERE item IS NOT NULL
    ) WHERE rn = 1
)"""

LOAD_BADGES_SQL = "WITH " + BADGES_SQL + """
SELECT * FROM loaded_badges
"""

DONOR_BADGES_SQL = "WITH " + BADGES_SQL + """
SELECT v.voter, count(b.owner) AS badges, count(DISTINCT b.event_id) AS events, min(b.created) AS first_badge
FROM (SELECT DISTINCT voter FROM loaded_votes) v LEFT JOIN loaded_badges b ON b.owner = v.voter
GROUP BY v.voter
"""

BADGE_EVENT_COUNTS_SQL = "WITH " + BADGES_SQL + """,
holders AS (SELECT DISTINCT event_id, owner AS voter FROM loaded_badges),
per_voter AS (SELECT voter, sum(amount_usd) AS usd FROM loaded_votes GROUP BY voter),
names AS (SELECT event_id, arg_min(name, (owner, token_id)) AS name FROM loaded_badges GROUP BY event_id)
SELECT h.event_id, any_value(n.name) AS name, count(*) AS holders, sum(p.usd) AS usd
FROM holders h JOIN per_voter p USING (voter) LEFT JOIN names n USING (event_id)
GROUP BY h.event_id
"""

LABELS_SQL = CURRENT_SCORES_SQL + """,
wallet_set AS (SELECT voter AS address FROM round_donations UNION SELECT address FROM valid_lines),
label_items AS (
    SELECT lower(l.address) AS address, l.fetched_at, unnest(l.response) AS item
    FROM label_payloads l WHERE lower(l.address) IN (SELECT address FROM wallet_set)
),
loaded_labels AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT address, item.chain AS chain, item.entity.name AS entity_name, item.entity.note AS entity_note,
               item.entity.id AS entity_id, item.entity.type AS entity_type, item.entity.service AS entity_service,
               item.entity.addresses AS entity_addresses, item.entity.website AS entity_website,
               item.entity.twitter AS entity_twitter, item.entity.crunchbase AS entity_crunchbase,
               item.entity.linkedin AS entity_linkedin, item.label.name AS label_name,
               item.label.address AS label_address, item.label.chainType AS label_chain_type,
               item.contract AS is_contract, item.isUserAddress AS is_user_address,
               row_number() OVER (PARTITION BY address, item.chain ORDER BY fetched_at) AS rn
        FROM label_items WHERE item IS NOT NULL
    ) WHERE rn = 1
)"""

LOAD_ENTITY_LABELS_SQL = "WITH " + LABELS_SQL + """
SELECT * FROM loaded_labels
"""

LABELED_DONORS_SQL = "WITH " + LABELS_SQL + """,
per_voter AS (SELECT voter, count(*) AS votes, sum(amount_usd) AS usd FROM loaded_votes GROUP BY voter)
SELECT l.chain, l.entity_type, count(DISTINCT l.address) AS voters, CAST(sum(p.votes) AS BIGINT) AS votes,
       sum(p.usd) AS usd
FROM loaded_labels l JOIN per_voter p ON p.voter = l.address
GROUP BY l.chain, l.entity_type
"""

STAMP_BREAKDOWN_SQL = "WITH " + CURRENT_SCORES_SQL + """,
current_lines AS (
    SELECT address, stamp_scores FROM (
        SELECT *, row_number() OVER (PARTITION BY address ORDER BY dump_date DESC, line_no DESC) AS rn FROM good_lines
    ) WHERE rn = 1
),
stamps AS (
    SELECT address, s.stamp, s.score, pos FROM (
        SELECT address, unnest(stamp_scores) AS s, generate_subscripts(stamp_scores, 1) AS pos FROM current_lines
    ) WHERE s.stamp IS NOT NULL
),
last_value AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY address, stamp ORDER BY pos DESC) AS rn FROM stamps)
    WHERE rn = 1
)
SELECT stamp, count(DISTINCT address) AS holders, avg(TRY_CAST(score AS DOUBLE)) AS mean_score
FROM last_value GROUP BY stamp
"""
