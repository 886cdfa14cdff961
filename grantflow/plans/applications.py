"""Applications: a project's filing to a round, and the transaction that filed it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantflow.functions.text import empty_if_null, github_url, json_fields
from grantflow.operators.joins import join_null_safe
from grantflow.operators.rangejoin import first_event_in_block_range
from grantflow.plans.votes import LOADED_VOTES_SQL
from grantflow.schemas import APPLICATION_KEY, ROUND_KEY

# topics[0] of the event a round contract emits when a project applies.
NEW_APPLICATION_TOPIC = "0xca792622046325e9cd4e24b490cb000ef72acea3a15284efc14ee709307a5e00"

APPLICATION_METADATA = (
    "application STRUCT<recipient: STRING, project: STRUCT<title: STRING, description: STRING, "
    "website: STRING, userGithub: STRING, projectGithub: STRING>>"
)

# Columns refreshed from the latest pull; all others keep the first pull's value.
REFRESHED_COLUMNS = ["status", "amount_usd", "vote_count", "metadata"]

APPLICATION_COLUMNS = [
    "chain_id", "round_address", "project_key", "application_id", "status", "amount_usd",
    "vote_count", "unique_contributors", "payout_address", "project_name", "project_desc",
    "project_website", "project_github", "user_github", "tx_hash", "tx_gas_price", "tx_gas",
]


def keyed_application_rows(application_feed: DataFrame, round_keys: DataFrame) -> DataFrame:
    """Pulled applications of stored rounds, with their natural key."""
    rows = application_feed.withColumns(
        {
            "chain_id": F.col("chainId"),
            "round_address": F.lower("roundId"),
            "project_key": F.lower("projectId"),
            "application_id": F.col("id").try_cast("bigint"),
        }
    )
    return rows.join(round_keys, ROUND_KEY, "left_semi")


def normalize_applications(rows: DataFrame) -> DataFrame:
    """One row per application: refreshed columns from the latest pull, the rest from the first.

    Both pulls are picked in one grouped aggregate (a partial aggregate before
    the shuffle, no join): the first pull is the smallest struct led by
    ``pulled_at``, the latest the largest struct led by ``pulled_at`` and the
    status block (a null block sorts lowest, so it loses ties).
    """
    picked = rows.groupBy(*APPLICATION_KEY).agg(
        F.min(F.struct("pulled_at", "uniqueDonorsCount", "createdAtBlock", "metadata")).alias("first"),
        F.max(F.struct(
            "pulled_at",
            F.col("statusUpdatedAtBlock").try_cast("bigint").alias("status_block"),
            "status",
            "totalAmountDonatedInUsd",
            "totalDonationsCount",
            "metadata",
        )).alias("last"),
    )
    meta = json_fields(F.col("first.metadata"), APPLICATION_METADATA)["application"]
    project = meta["project"]
    return picked.select(
        *APPLICATION_KEY,
        F.coalesce(F.col("first.uniqueDonorsCount"), F.lit(0)).cast("bigint").alias("unique_contributors"),
        empty_if_null(meta["recipient"]).alias("payout_address"),
        empty_if_null(project["title"]).alias("project_name"),
        empty_if_null(project["description"]).alias("project_desc"),
        empty_if_null(project["website"]).alias("project_website"),
        github_url(project["projectGithub"]).alias("project_github"),
        github_url(project["userGithub"]).alias("user_github"),
        F.col("first.createdAtBlock").try_cast("bigint").alias("created_block"),
        F.col("last.status").alias("status"),
        F.col("last.totalAmountDonatedInUsd").alias("amount_usd"),
        F.col("last.totalDonationsCount").alias("vote_count"),
        F.col("last.metadata").alias("metadata"),
    )


def filing_transactions(applications: DataFrame, chain_logs: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """The filing transaction and its gas for every application that has one.

    A range join: the first application event (by block, then log index) of
    that round contract and project in blocks ``[created, created + 1]``.  The
    match is on project only, as the event carries no application index.
    """
    events = chain_logs.filter(F.col("topics")[0] == NEW_APPLICATION_TOPIC).select(
        "chain_id",
        F.lower("address").alias("round_address"),
        F.lower(F.col("topics")[1]).alias("project_key"),
        "block_number",
        "log_index",
        F.lower("tx_hash").alias("tx_hash"),
    )
    probes = applications.select(*APPLICATION_KEY, "created_block")
    found = first_event_in_block_range(
        probes,
        events,
        keys=["chain_id", "round_address", "project_key"],
        probe_id=APPLICATION_KEY,
        start_col="created_block",
        span=1,
    )
    txs = chain_txs.select("chain_id", F.lower("tx_hash").alias("tx_hash"), "gas_price", "gas").dropDuplicates(
        ["chain_id", "tx_hash"]
    )
    return found.join(txs, ["chain_id", "tx_hash"], "left").select(
        *APPLICATION_KEY, "tx_hash", F.col("gas_price").alias("tx_gas_price"), F.col("gas").alias("tx_gas")
    )


def _with_filing(applications: DataFrame, filings: DataFrame) -> DataFrame:
    """Applications with their filing columns; ``''`` when no event matched."""
    joined = join_null_safe(applications, filings, APPLICATION_KEY, "left")
    return joined.withColumn("tx_hash", F.coalesce(F.col("tx_hash"), F.lit("")))


def application_tx(applications: DataFrame, chain_logs: DataFrame, chain_txs: DataFrame) -> DataFrame:
    """The transaction that filed each application (``''`` and null gas when none matched)."""
    probes = applications.select(*APPLICATION_KEY, "created_block")
    filings = filing_transactions(probes, chain_logs, chain_txs)
    return _with_filing(probes, filings).select(*APPLICATION_KEY, "tx_hash", "tx_gas_price", "tx_gas")


def load_applications(
    application_feed: DataFrame, round_keys: DataFrame, chain_logs: DataFrame, chain_txs: DataFrame
) -> DataFrame:
    """The curated applications table (metadata text included)."""
    apps = normalize_applications(keyed_application_rows(application_feed, round_keys))
    filings = filing_transactions(apps, chain_logs, chain_txs)
    return _with_filing(apps, filings).select(*APPLICATION_COLUMNS, "metadata", "created_block")


def status_history(rows: DataFrame) -> DataFrame:
    """One row per application and unbroken run of pulls with the same status, in the order of the pulls.

    ``rows`` are pulled applications with their key.  Each window covers the
    pulls of one application only.
    """
    block = F.col("statusUpdatedAtBlock").try_cast("bigint")
    pulls = rows.select(*APPLICATION_KEY, "pulled_at", block.alias("status_block"), "status")
    in_order = Window.partitionBy(*APPLICATION_KEY).orderBy(
        F.col("pulled_at").asc(), F.col("status_block").asc_nulls_first(), F.col("status").asc())
    before = F.lag(F.struct("status")).over(in_order)
    starts = pulls.withColumn("before", before).where("before IS NULL OR NOT before.status <=> status")
    return starts.select(
        *APPLICATION_KEY, F.row_number().over(in_order).cast("bigint").alias("step"), "status", "status_block",
        F.col("pulled_at").alias("first_seen"), F.lead("pulled_at").over(in_order).alias("replaced_at"))


def distinct_projects(application_feed: DataFrame, round_keys: DataFrame) -> DataFrame:
    """Project dimension: every project that filed to a stored round, whatever its status."""
    return keyed_application_rows(application_feed, round_keys).select("project_key").distinct()


# Reference SQL (DuckDB) for the curated applications, on top of the curated votes' CTEs.
LOADED_APPLICATIONS_SQL = LOADED_VOTES_SQL + """,
app_rows AS (
    SELECT a.*, a.chainId AS chain_id, lower(a.roundId) AS round_address, lower(a.projectId) AS project_key,
           TRY_CAST(a.id AS BIGINT) AS application_id
    FROM application_feed a JOIN round_keys r ON r.chain_id = a.chainId AND r.round_address = lower(a.roundId)
),
app_first AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chain_id, round_address, project_key, application_id
                                                ORDER BY pulled_at) AS rn FROM app_rows) WHERE rn = 1
),
app_last AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY chain_id, round_address, project_key, application_id
                                                ORDER BY pulled_at DESC,
                                                         TRY_CAST(statusUpdatedAtBlock AS BIGINT) DESC NULLS LAST) AS rn
                   FROM app_rows) WHERE rn = 1
),
app_events AS (
    SELECT chain_id, lower(address) AS round_address, lower(topics[2]) AS project_key, block_number, log_index,
           lower(tx_hash) AS tx_hash
    FROM chain_logs WHERE topics[1] = '0xca792622046325e9cd4e24b490cb000ef72acea3a15284efc14ee709307a5e00'
),
app_event_match AS (
    SELECT * FROM (
        SELECT f.chain_id, f.round_address, f.project_key, f.application_id, e.tx_hash,
               row_number() OVER (PARTITION BY f.chain_id, f.round_address, f.project_key, f.application_id
                                  ORDER BY e.block_number, e.log_index) AS rn
        FROM app_first f JOIN app_events e
          ON e.chain_id = f.chain_id AND e.round_address = f.round_address AND e.project_key = f.project_key
         AND e.block_number BETWEEN TRY_CAST(f.createdAtBlock AS BIGINT) AND TRY_CAST(f.createdAtBlock AS BIGINT) + 1
    ) WHERE rn = 1
),
loaded_applications AS (
    SELECT f.chain_id, f.round_address, f.project_key, f.application_id, l.status,
           l.totalAmountDonatedInUsd AS amount_usd, l.totalDonationsCount AS vote_count,
           COALESCE(f.uniqueDonorsCount, 0) AS unique_contributors,
           COALESCE(CASE WHEN json_valid(f.metadata) THEN json_extract_string(f.metadata, '$.application.recipient') END, '') AS payout_address,
           COALESCE(CASE WHEN json_valid(f.metadata) THEN json_extract_string(f.metadata, '$.application.project.title') END, '') AS project_name,
           COALESCE(CASE WHEN json_valid(f.metadata) THEN json_extract_string(f.metadata, '$.application.project.description') END, '') AS project_desc,
           COALESCE(CASE WHEN json_valid(f.metadata) THEN json_extract_string(f.metadata, '$.application.project.website') END, '') AS project_website,
           'https://github.com/' || NULLIF(CASE WHEN json_valid(f.metadata) THEN json_extract_string(f.metadata, '$.application.project.projectGithub') END, '') AS project_github,
           'https://github.com/' || NULLIF(CASE WHEN json_valid(f.metadata) THEN json_extract_string(f.metadata, '$.application.project.userGithub') END, '') AS user_github,
           COALESCE(m.tx_hash, '') AS tx_hash, t.gas_price AS tx_gas_price, t.gas AS tx_gas
    FROM app_first f
    JOIN app_last l ON l.chain_id = f.chain_id AND l.round_address = f.round_address
                   AND l.project_key = f.project_key AND l.application_id IS NOT DISTINCT FROM f.application_id
    LEFT JOIN app_event_match m ON m.chain_id = f.chain_id AND m.round_address = f.round_address
                   AND m.project_key = f.project_key AND m.application_id IS NOT DISTINCT FROM f.application_id
    LEFT JOIN chain_txs t ON t.chain_id = f.chain_id AND lower(t.tx_hash) = m.tx_hash
)"""

LOAD_APPLICATIONS_SQL = "WITH " + LOADED_APPLICATIONS_SQL + """
SELECT * FROM loaded_applications
"""

APPLICATION_TX_SQL = "WITH " + LOADED_APPLICATIONS_SQL + """
SELECT chain_id, round_address, project_key, application_id, tx_hash, tx_gas_price, tx_gas FROM loaded_applications
"""

GITHUB_REGISTRY_SQL = "WITH " + LOADED_APPLICATIONS_SQL + """
SELECT chain_id, round_address, project_key, application_id, project_name, project_github, payout_address,
       amount_usd, unique_contributors, project_desc
FROM loaded_applications
WHERE status = 'APPROVED' AND unique_contributors > 0 AND project_github IS NOT NULL AND project_github <> ''
  AND project_github NOT IN ('https://github.com/operator-org')
"""

APPLICATION_STATUS_HISTORY_SQL = "WITH " + LOADED_APPLICATIONS_SQL + """,
pulls AS (
    SELECT DISTINCT chain_id, round_address, project_key, application_id, pulled_at, status,
           TRY_CAST(statusUpdatedAtBlock AS BIGINT) AS status_block
    FROM app_rows
),
placed AS (
    SELECT *, lag(status) OVER (PARTITION BY chain_id, round_address, project_key, application_id
                                ORDER BY pulled_at, status_block NULLS FIRST, status) AS earlier
    FROM pulls
)
SELECT chain_id, round_address, project_key, application_id, row_number() OVER steps AS step, status, status_block,
       pulled_at AS first_seen, lead(pulled_at) OVER steps AS replaced_at
FROM placed WHERE earlier IS DISTINCT FROM status
WINDOW steps AS (PARTITION BY chain_id, round_address, project_key, application_id
                 ORDER BY pulled_at, status_block NULLS FIRST, status)
"""
