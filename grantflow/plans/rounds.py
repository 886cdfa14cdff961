"""Rounds: pulled round records to the curated rounds table, and round-level lookups.

A round is ``(chain_id, round_address)``.  The indexer is pulled daily, so a
round arrives several times with growing totals; the latest pull wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.addresses import ZERO_ADDRESS, canonical_address, is_address
from grantflow.functions.text import json_fields
from grantflow.functions.times import epoch_millis_text, epoch_seconds
from grantflow.operators.dedupe import first_per_key
from grantflow.schemas import ROUND_FLAGS, ROUND_KEY

ROUND_COLUMNS = [
    "chain_id", "round_address", "program_address", "amount_usd", "vote_count",
    "unique_contributors", "token", "match_amount", "match_amount_usd", "application_meta_ptr",
    "meta_ptr", "applications_start", "applications_end", "round_start", "round_end",
    "created_block", "updated_block", "created_at", "updated_at",
]


def round_rejects(round_feed: DataFrame) -> DataFrame:
    """Pulled rounds whose id is not an address, with the reason."""
    return round_feed.filter(~is_address(F.col("id"))).select(
        "chainId", "id", "pulled_at", F.lit("round id is not an address").alias("reason")
    )


def current_round_records(round_feed: DataFrame) -> DataFrame:
    """Latest pull of every round with a valid id (ties: larger updated block)."""
    valid = round_feed.filter(is_address(F.col("id"))).withColumns(
        {"chain_id": F.col("chainId"), "round_address": F.lower("id")}
    )
    return first_per_key(
        valid,
        ROUND_KEY,
        [F.col("pulled_at").desc(), F.col("updatedAtBlock").try_cast("bigint").desc_nulls_last()],
    )


def normalize_rounds(current: DataFrame) -> DataFrame:
    """Curated round columns from the latest pull, without block times."""
    meta = json_fields(F.col("roundMetadata"), "programContractAddress STRING")
    return current.select(
        "chain_id",
        "round_address",
        canonical_address(meta["programContractAddress"], ZERO_ADDRESS).alias("program_address"),
        F.col("totalAmountDonatedInUsd").alias("amount_usd"),
        F.col("totalDonationsCount").alias("vote_count"),
        F.col("uniqueDonorsCount").alias("unique_contributors"),
        F.lower("matchTokenAddress").alias("token"),
        F.col("matchAmount").alias("match_amount"),
        F.col("matchAmountInUsd").alias("match_amount_usd"),
        F.col("applicationMetadataCid").alias("application_meta_ptr"),
        F.col("roundMetadataCid").alias("meta_ptr"),
        F.col("applicationMetadata").alias("application_metadata"),
        F.col("roundMetadata").alias("metadata"),
        epoch_millis_text(F.col("applicationsStartTime")).alias("applications_start"),
        epoch_millis_text(F.col("applicationsEndTime")).alias("applications_end"),
        epoch_millis_text(F.col("donationsStartTime")).alias("round_start"),
        epoch_millis_text(F.col("donationsEndTime")).alias("round_end"),
        F.col("createdAtBlock").try_cast("bigint").alias("created_block"),
        F.col("updatedAtBlock").try_cast("bigint").alias("updated_block"),
    )


def block_time_lookup(keys: DataFrame, block_times: DataFrame) -> DataFrame:
    """Block times of the ``(chain_id, block_number)`` pairs in ``keys`` only.

    The pairs are few next to the block table, so the inner join lets Spark
    broadcast them (when their runtime size allows) and scan the block table
    once, instead of shuffling it for an outer join.
    """
    wanted = keys.select("chain_id", "block_number").where(F.col("block_number").isNotNull()).distinct()
    return block_times.join(wanted, ["chain_id", "block_number"], "inner").select(
        "chain_id", "block_number", epoch_seconds(F.col("block_time")).alias("block_ts")
    ).dropDuplicates(["chain_id", "block_number"])


def attach_round_block_times(rounds: DataFrame, block_times: DataFrame) -> DataFrame:
    """Add ``created_at`` and ``updated_at`` from the blocks of the round's creation and last update."""
    wanted = rounds.select("chain_id", F.col("created_block").alias("block_number")).unionByName(
        rounds.select("chain_id", F.col("updated_block").alias("block_number"))
    )
    times = block_time_lookup(wanted, block_times)
    created = times.withColumnsRenamed({"block_number": "created_block", "block_ts": "created_at"})
    updated = times.withColumnsRenamed({"block_number": "updated_block", "block_ts": "updated_at"})
    return rounds.join(created, ["chain_id", "created_block"], "left").join(
        updated, ["chain_id", "updated_block"], "left"
    )


def load_rounds(round_feed: DataFrame, block_times: DataFrame) -> DataFrame:
    """The curated rounds table (full column set, metadata text included)."""
    rounds = normalize_rounds(current_round_records(round_feed))
    return attach_round_block_times(rounds, block_times)


def round_keys(round_feed: DataFrame) -> DataFrame:
    """Keys of the rounds that the load keeps: every valid round id, lower-cased.

    Repeated pulls repeat a key.  That is harmless for the semi-joins that use
    this set and saves a shuffle; use :func:`stored_round_keys` for one row per round.
    """
    return round_feed.filter(is_address(F.col("id"))).select(
        F.col("chainId").alias("chain_id"), F.lower("id").alias("round_address")
    )


def stored_round_keys(round_feed: DataFrame) -> DataFrame:
    """One row per stored round."""
    return round_keys(round_feed).distinct()


def distinct_programs(rounds: DataFrame) -> DataFrame:
    """Program dimension: every program address of the rounds, the zero address included."""
    return rounds.select("program_address").distinct()


def round_block_times(rounds: DataFrame) -> DataFrame:
    return rounds.select(
        "chain_id", "round_address", "created_block", "created_at", "updated_block", "updated_at"
    )


def close_flags(
    rounds: DataFrame,
    votes: DataFrame,
    as_of,
    stored_flags: DataFrame | None = None,
) -> DataFrame:
    """Sticky closed flags as of a time.

    Applications close once their period is over; votes close on ended rounds
    that have loaded votes.  A null end keeps the round open.  Flags already
    true in ``stored_flags`` stay true; they never block loading.
    """
    as_of = F.lit(as_of) if not hasattr(as_of, "_jc") else as_of
    voted = votes.select(*ROUND_KEY).distinct().withColumn("has_votes", F.lit(True))
    flags = rounds.select(*ROUND_KEY, "applications_end", "round_end").join(voted, ROUND_KEY, "left")
    flags = flags.select(
        *ROUND_KEY,
        F.coalesce(F.col("applications_end").isNotNull() & (as_of > F.col("applications_end")), F.lit(False)).alias(
            "applications_closed"
        ),
        F.coalesce(
            F.col("round_end").isNotNull() & (as_of > F.col("round_end")) & F.col("has_votes").isNotNull(),
            F.lit(False),
        ).alias("votes_closed"),
        F.lit(False).alias("scores_closed"),
    )
    if stored_flags is not None:
        prev = stored_flags.select(*ROUND_KEY, *[F.col(f).alias(f"prev_{f}") for f in ROUND_FLAGS])
        flags = flags.join(prev, ROUND_KEY, "left").select(
            *ROUND_KEY, *[(F.col(f) | F.coalesce(F.col(f"prev_{f}"), F.lit(False))).alias(f) for f in ROUND_FLAGS]
        )
    return flags


def scope_rounds(rounds: DataFrame, chain_id: int, round_address: str | None = None) -> DataFrame:
    """Rounds of one chain, or one round of it; an invalid or unknown round raises ``ValueError``."""
    scoped = rounds.filter(F.col("chain_id") == F.lit(chain_id).cast("bigint")).select(*ROUND_KEY).distinct()
    if round_address is None:
        return scoped.select(*ROUND_KEY)
    if not _looks_like_address(round_address):
        raise ValueError(f"invalid round address: {round_address!r}")
    scoped = scoped.filter(F.col("round_address") == round_address.lower()).select(*ROUND_KEY)
    if scoped.isEmpty():
        raise ValueError(f"unknown round {round_address!r} on chain {chain_id}")
    return scoped


def _looks_like_address(text: str) -> bool:
    return (
        isinstance(text, str)
        and len(text) == 42
        and text.startswith("0x")
        and all(ch in "0123456789abcdefABCDEF" for ch in text[2:])
    )


# Reference SQL (DuckDB, over the landed feeds as views) for the stored rounds.
STORED_ROUNDS_SQL = """
round_pulls AS (
    SELECT *, chainId AS chain_id, lower(id) AS round_address,
           CASE WHEN json_valid(roundMetadata)
                THEN json_extract_string(roundMetadata, '$.programContractAddress') END AS program_text,
           row_number() OVER (PARTITION BY chainId, lower(id)
                              ORDER BY pulled_at DESC, TRY_CAST(updatedAtBlock AS BIGINT) DESC NULLS LAST) AS pull_rank
    FROM round_feed
    WHERE regexp_full_match(id, '0x[0-9a-fA-F]{40}')
),
stored_rounds AS (
    SELECT chain_id, round_address,
           CASE WHEN regexp_full_match(program_text, '0x[0-9a-fA-F]{40}') THEN lower(program_text)
                ELSE '0x0000000000000000000000000000000000000000' END AS program_address,
           totalAmountDonatedInUsd AS amount_usd, totalDonationsCount AS vote_count,
           uniqueDonorsCount AS unique_contributors, lower(matchTokenAddress) AS token,
           matchAmount AS match_amount, matchAmountInUsd AS match_amount_usd,
           applicationMetadataCid AS application_meta_ptr, roundMetadataCid AS meta_ptr,
           CASE WHEN TRY_CAST(applicationsStartTime AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                THEN epoch_ms(TRY_CAST(applicationsStartTime AS BIGINT)) END AS applications_start,
           CASE WHEN TRY_CAST(applicationsEndTime AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                THEN epoch_ms(TRY_CAST(applicationsEndTime AS BIGINT)) END AS applications_end,
           CASE WHEN TRY_CAST(donationsStartTime AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                THEN epoch_ms(TRY_CAST(donationsStartTime AS BIGINT)) END AS round_start,
           CASE WHEN TRY_CAST(donationsEndTime AS BIGINT) BETWEEN -62135596800000 AND 253402300799999
                THEN epoch_ms(TRY_CAST(donationsEndTime AS BIGINT)) END AS round_end,
           TRY_CAST(createdAtBlock AS BIGINT) AS created_block,
           TRY_CAST(updatedAtBlock AS BIGINT) AS updated_block
    FROM round_pulls WHERE pull_rank = 1
)"""

LOAD_ROUNDS_SQL = "WITH " + STORED_ROUNDS_SQL + """
SELECT r.*, epoch_ms(c.block_time * 1000) AS created_at, epoch_ms(u.block_time * 1000) AS updated_at
FROM stored_rounds r
LEFT JOIN block_times c ON c.chain_id = r.chain_id AND c.block_number = r.created_block
LEFT JOIN block_times u ON u.chain_id = r.chain_id AND u.block_number = r.updated_block
"""

LOAD_PROGRAMS_SQL = "WITH " + STORED_ROUNDS_SQL + """
SELECT DISTINCT program_address FROM stored_rounds
"""

ROUND_BLOCK_TIMES_SQL = "WITH " + STORED_ROUNDS_SQL + """
SELECT r.chain_id, r.round_address, r.created_block, epoch_ms(c.block_time * 1000) AS created_at,
       r.updated_block, epoch_ms(u.block_time * 1000) AS updated_at
FROM stored_rounds r
LEFT JOIN block_times c ON c.chain_id = r.chain_id AND c.block_number = r.created_block
LEFT JOIN block_times u ON u.chain_id = r.chain_id AND u.block_number = r.updated_block
"""

# Rounds of the default scope: every stored round of chain 1.
SCOPE_ROUNDS_SQL = "WITH " + STORED_ROUNDS_SQL + """
SELECT chain_id, round_address FROM stored_rounds WHERE chain_id = 1
"""
