"""Votes (donations): curated votes, their rejects and their transaction metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.times import epoch_seconds
from grantflow.operators.dedupe import first_per_key
from grantflow.plans.rounds import STORED_ROUNDS_SQL
from grantflow.schemas import ROUND_KEY, VOTE_KEY

VOTE_COLUMNS = [
    "chain_id", "round_address", "tx_hash", "project_key", "vote_id", "block_number",
    "application_id", "voter", "grant_address", "token", "amount", "amount_usd",
    "amount_round_token",
]

# Tie-breaks after (pulled_at, id): among copies of one pull, the most complete row wins.
TIE_BREAK_COLUMNS = ["amount_usd", "amount_round_token", "amount", "block_number", "application_id",
                     "voter", "grant_address", "token"]


def first_arrival(columns: list[str] | None = None) -> list:
    """The first arrival of a vote wins: earliest pull, then smallest id, then the most complete copy.

    ``columns`` limits the completeness tie-break to the columns a report
    reads, so that the scan can skip the others.
    """
    ties = [c for c in TIE_BREAK_COLUMNS if columns is None or c in columns]
    return [F.col("pulled_at").asc(), F.col("vote_id").asc(), *[F.col(c).asc_nulls_last() for c in ties]]


def keyed_donations(donation_feed: DataFrame) -> DataFrame:
    """Donation lines in curated vote form, addresses and hashes lower-cased."""
    return donation_feed.select(
        F.col("chainId").alias("chain_id"),
        F.lower("roundId").alias("round_address"),
        F.lower("transactionHash").alias("tx_hash"),
        F.lower("projectId").alias("project_key"),
        F.col("id").alias("vote_id"),
        F.col("blockNumber").try_cast("bigint").alias("block_number"),
        F.col("applicationId").alias("application_id"),
        F.lower("donorAddress").alias("voter"),
        F.lower("recipientAddress").alias("grant_address"),
        F.lower("tokenAddress").alias("token"),
        "amount",
        F.col("amountInUsd").alias("amount_usd"),
        F.col("amountInRoundMatchToken").alias("amount_round_token"),
        "pulled_at",
    )


def donations_of_rounds(donation_feed: DataFrame, round_keys: DataFrame) -> DataFrame:
    """Donation lines of stored rounds (the round join of the load)."""
    return keyed_donations(donation_feed).join(round_keys, ROUND_KEY, "left_semi")


def load_votes(donations: DataFrame, projects: DataFrame) -> DataFrame:
    """One vote per (chain, round, transaction, project) to a known project; first arrival wins.

    Two lines of one transaction to one project collapse to the first; they
    are not summed.  ``pulled_at`` is kept for incremental loads.
    """
    known = donations.join(projects, "project_key", "left_semi")
    return first_per_key(known, VOTE_KEY, first_arrival(donations.columns))


def unknown_project_votes(donations: DataFrame, projects: DataFrame) -> DataFrame:
    """Donations of stored rounds whose project no application names, kept for a later retry."""
    unknown = donations.join(projects, "project_key", "left_anti")
    return first_per_key(unknown, VOTE_KEY, first_arrival())


TX_COLUMNS = ["tx_gas_price", "tx_gas", "tx_time"]


def vote_tx_metadata(votes: DataFrame, chain_txs: DataFrame, block_times: DataFrame) -> DataFrame:
    """Votes (every column they carry) with gas price, gas limit and time looked up.

    Gas comes from the vote's transaction and time from the vote's own block,
    so a transaction spanning several rounds fills all its votes in one pass.
    Both are left joins on their keys against lookups reduced to one row per
    key, so every vote stays one row and its columns ride along: no second
    pass over the votes and no join back to them.
    """
    txs = chain_txs.select(
        "chain_id", F.lower("tx_hash").alias("tx_hash"), "gas_price", "gas"
    ).dropDuplicates(["chain_id", "tx_hash"])
    blocks = block_times.select(
        "chain_id", "block_number", epoch_seconds(F.col("block_time")).alias("tx_time")
    ).dropDuplicates(["chain_id", "block_number"])
    base = votes.drop(*TX_COLUMNS)
    return (
        base.join(txs, ["chain_id", "tx_hash"], "left")
        .join(blocks, ["chain_id", "block_number"], "left")
        .select(*base.columns, F.col("gas_price").alias("tx_gas_price"), F.col("gas").alias("tx_gas"), "tx_time")
    )


def fill_vote_gas(stored_votes: DataFrame, chain_txs: DataFrame, block_times: DataFrame) -> DataFrame:
    """Fill gas and time on stored votes that still lack a time; never adds or removes a vote.

    Votes that already have a time keep their values; for the others a
    looked-up value replaces the stored one unless the lookup finds nothing.
    """
    old = {c: f"__old_{c}" for c in TX_COLUMNS}
    looked_up = vote_tx_metadata(stored_votes.withColumnsRenamed(old), chain_txs, block_times)
    pending = F.col(old["tx_time"]).isNull()
    return looked_up.select(*[
        F.when(pending, F.coalesce(F.col(c), F.col(old[c]))).otherwise(F.col(old[c])).alias(c) if c in old else F.col(c)
        for c in stored_votes.columns
    ])


def pending_votes(enriched: DataFrame, chain_id: int | None = None) -> DataFrame:
    """Votes still without a transaction time (their block is unknown)."""
    pending = enriched.filter(F.col("tx_time").isNull())
    if chain_id is not None:
        pending = pending.filter(F.col("chain_id") == F.lit(chain_id).cast("bigint"))
    return pending


def pending_transactions(pending: DataFrame) -> DataFrame:
    """Distinct transactions still to be looked up, smallest block, number of pending votes."""
    return pending.groupBy("chain_id", "tx_hash").agg(
        F.min("block_number").alias("block_number"), F.count(F.lit(1)).alias("votes")
    )


def votes_on_chain(votes: DataFrame, rounds: DataFrame, chain_id: int) -> DataFrame:
    """Votes whose round is a stored round of the chain (a semi-join)."""
    chain_rounds = rounds.filter(F.col("chain_id") == F.lit(chain_id).cast("bigint")).select(*ROUND_KEY)
    return votes.join(chain_rounds, ROUND_KEY, "left_semi")


# Reference SQL (DuckDB) for the curated votes, on top of the stored rounds.

LOADED_VOTES_SQL = STORED_ROUNDS_SQL + """,
round_keys AS (SELECT DISTINCT chain_id, round_address FROM stored_rounds),
known_projects AS (
    SELECT DISTINCT lower(a.projectId) AS project_key
    FROM application_feed a JOIN round_keys r ON r.chain_id = a.chainId AND r.round_address = lower(a.roundId)
),
round_donations AS (
    SELECT d.chainId AS chain_id, lower(d.roundId) AS round_address, lower(d.transactionHash) AS tx_hash,
           lower(d.projectId) AS project_key, d.id AS vote_id, TRY_CAST(d.blockNumber AS BIGINT) AS block_number,
           d.applicationId AS application_id, lower(d.donorAddress) AS voter,
           lower(d.recipientAddress) AS grant_address, lower(d.tokenAddress) AS token, d.amount,
           d.amountInUsd AS amount_usd, d.amountInRoundMatchToken AS amount_round_token, d.pulled_at
    FROM donation_feed d JOIN round_keys r ON r.chain_id = d.chainId AND r.round_address = lower(d.roundId)
),
loaded_votes AS (
    SELECT * EXCLUDE (arrival) FROM (
        SELECT *, row_number() OVER (PARTITION BY chain_id, round_address, tx_hash, project_key
                                     ORDER BY pulled_at, vote_id, amount_usd, amount_round_token, amount,
                                              block_number, application_id, voter, grant_address, token) AS arrival
        FROM round_donations WHERE project_key IN (SELECT project_key FROM known_projects)
    ) WHERE arrival = 1
),
vote_gas AS (
    SELECT v.chain_id, v.round_address, v.tx_hash, v.project_key, v.block_number, t.gas_price AS tx_gas_price,
           t.gas AS tx_gas, epoch_ms(b.block_time * 1000) AS tx_time
    FROM loaded_votes v
    LEFT JOIN chain_txs t ON t.chain_id = v.chain_id AND lower(t.tx_hash) = v.tx_hash
    LEFT JOIN block_times b ON b.chain_id = v.chain_id AND b.block_number = v.block_number
)"""

LOAD_VOTES_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT * EXCLUDE (pulled_at) FROM loaded_votes
"""

UNKNOWN_PROJECT_VOTES_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT chain_id, round_address, tx_hash, project_key, vote_id, voter, amount_usd FROM (
    SELECT *, row_number() OVER (PARTITION BY chain_id, round_address, tx_hash, project_key
                                 ORDER BY pulled_at, vote_id, amount_usd, amount_round_token, amount,
                                          block_number, application_id, voter, grant_address, token) AS arrival
    FROM round_donations WHERE project_key NOT IN (SELECT project_key FROM known_projects)
) WHERE arrival = 1
"""

FILL_VOTE_GAS_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT chain_id, round_address, tx_hash, project_key, tx_gas_price, tx_gas, tx_time FROM vote_gas
"""

PENDING_VOTES_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT chain_id, round_address, tx_hash, project_key, block_number FROM vote_gas
WHERE tx_time IS NULL AND chain_id = 1
"""

PENDING_TRANSACTIONS_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT chain_id, tx_hash, min(block_number) AS block_number, count(*) AS votes FROM vote_gas
WHERE tx_time IS NULL GROUP BY chain_id, tx_hash
"""

VOTES_ON_CHAIN_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT chain_id, round_address, tx_hash, project_key, voter, grant_address, amount_usd
FROM loaded_votes WHERE (chain_id, round_address) IN (SELECT chain_id, round_address FROM round_keys WHERE chain_id = 1)
"""

BADGE_WORK_LIST_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT DISTINCT voter AS address FROM loaded_votes
"""

LOAD_PROJECTS_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT project_key FROM known_projects
"""
