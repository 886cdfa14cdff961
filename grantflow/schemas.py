"""Explicit schemas of the landed feeds and of the curated tables.

Landed feeds are read with these schemas instead of inferring them, so that a
scan never lists or samples files to guess types and nested fields are pruned
by name.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from grantflow.sources.historical import HISTORICAL_SCHEMAS


def _f(name: str, data_type) -> StructField:
    return StructField(name, data_type, True)


# --- landed feeds -----------------------------------------------------------

ROUND_FEED = StructType([_f("id", StringType()), _f("chainId", LongType()), _f("applicationMetadata", StringType()), _f("applicationMetadataCid", StringType()), _f("applicationsStartTime", StringType()), _f("applicationsEndTime", StringType()), _f("donationsStartTime", StringType()), _f("donationsEndTime", StringType()), _f("createdAtBlock", StringType()), _f("updatedAtBlock", StringType()), _f("managerRole", StringType()), _f("matchAmount", StringType()), _f("matchAmountInUsd", DoubleType()), _f("matchTokenAddress", StringType()), _f("projectId", StringType()), _f("roundMetadata", StringType()), _f("roundMetadataCid", StringType()), _f("strategyAddress", StringType()), _f("strategyId", StringType()), _f("strategyName", StringType()), _f("tags", ArrayType(StringType())), _f("totalAmountDonatedInUsd", DoubleType()), _f("totalDonationsCount", LongType()), _f("uniqueDonorsCount", LongType()), _f("pulled_at", TimestampType())])

APPLICATION_FEED = StructType([_f("id", StringType()), _f("projectId", StringType()), _f("roundId", StringType()), _f("chainId", LongType()), _f("status", StringType()), _f("metadataCid", StringType()), _f("uniqueDonorsCount", LongType()), _f("totalDonationsCount", LongType()), _f("totalAmountDonatedInUsd", DoubleType()), _f("statusUpdatedAtBlock", StringType()), _f("createdAtBlock", StringType()), _f("metadata", StringType()), _f("pulled_at", TimestampType())])

DONATION_FEED = StructType([_f("id", StringType()), _f("chainId", LongType()), _f("roundId", StringType()), _f("projectId", StringType()), _f("applicationId", StringType()), _f("transactionHash", StringType()), _f("blockNumber", StringType()), _f("donorAddress", StringType()), _f("recipientAddress", StringType()), _f("tokenAddress", StringType()), _f("amount", StringType()), _f("amountInUsd", DoubleType()), _f("amountInRoundMatchToken", StringType()), _f("pulled_at", TimestampType())])

PRICE_FEED = StructType([_f("id", StringType()), _f("chainId", LongType()), _f("tokenAddress", StringType()), _f("blockNumber", StringType()), _f("priceInUsd", DoubleType()), _f("timestamp", TimestampType())])

SCORE_DUMP = StructType([_f("dump_date", DateType()), _f("line_no", LongType()), _f("passport", StructType([_f("address", StringType()), _f("community", StringType())])), _f("score", StringType()), _f("last_score_timestamp", StringType()), _f("evidence", StructType([_f("rawScore", StringType()), _f("threshold", StringType())])), _f("stamp_scores", ArrayType(StructType([_f("stamp", StringType()), _f("score", StringType())])))])

BLOCK_TIMES = StructType([_f("chain_id", LongType()), _f("block_number", LongType()), _f("block_time", LongType())])

CHAIN_TXS = StructType([_f("chain_id", LongType()), _f("tx_hash", StringType()), _f("gas_price", LongType()), _f("gas", LongType())])

CHAIN_LOGS = StructType([_f("chain_id", LongType()), _f("address", StringType()), _f("block_number", LongType()), _f("log_index", LongType()), _f("tx_hash", StringType()), _f("topics", ArrayType(StringType()))])

PAYOUT_STATE = StructType([_f("chain_id", LongType()), _f("round_address", StringType()), _f("payout_contract", StringType()), _f("pointer", StringType()), _f("token", StringType()), _f("token_decimals", LongType()), _f("token_symbol", StringType())])

TOKEN_AMOUNT = "STRUCT<type: STRING, hex: STRING>"

DISTRIBUTION_ITEM = StructType([_f("contributionsCount", StringType()), _f("projectPayoutAddress", StringType()), _f("applicationId", StringType()), _f("projectId", StringType()), _f("matchPoolPercentage", DoubleType()), _f("projectName", StringType()), _f("matchAmountInToken", StructType([_f("type", StringType()), _f("hex", StringType())])), _f("originalMatchAmountInToken", StructType([_f("type", StringType()), _f("hex", StringType())])), _f("index", LongType())])

DISTRIBUTION_DOCS = StructType(
    [
        StructField("pointer", StringType()),
        StructField("matchingDistribution", ArrayType(DISTRIBUTION_ITEM)),
    ]
)

BADGE_EVENT = StructType([_f("id", LongType()), _f("fancy_id", StringType()), _f("name", StringType()), _f("event_url", StringType()), _f("image_url", StringType()), _f("country", StringType()), _f("city", StringType()), _f("description", StringType()), _f("year", LongType()), _f("start_date", StringType()), _f("end_date", StringType()), _f("expiry_date", StringType()), _f("supply", LongType())])

BADGE_ITEM = StructType(
    [
        StructField("event", BADGE_EVENT),
        StructField("tokenId", StringType()),
        StructField("owner", StringType()),
        StructField("chain", StringType()),
        StructField("created", StringType()),
    ]
)

BADGE_PAYLOADS = StructType(
    [
        StructField("address", StringType()),
        StructField("response", ArrayType(BADGE_ITEM)),
        StructField("fetched_at", TimestampType()),
    ]
)

LABEL_ENTITY = StructType([_f("name", StringType()), _f("note", StringType()), _f("id", StringType()), _f("type", StringType()), _f("service", StringType()), _f("addresses", StringType()), _f("website", StringType()), _f("twitter", StringType()), _f("crunchbase", StringType()), _f("linkedin", StringType())])

LABEL_ITEM = StructType(
    [
        StructField("chain_key", StringType()),
        StructField("address", StringType()),
        StructField("chain", StringType()),
        StructField("entity", LABEL_ENTITY),
        StructField("label", StructType([_f("name", StringType()), _f("address", StringType()), _f("chainType", StringType())])),
        StructField("isUserAddress", BooleanType()),
        StructField("contract", BooleanType()),
    ]
)

LABEL_PAYLOADS = StructType(
    [
        StructField("address", StringType()),
        StructField("response", ArrayType(LABEL_ITEM)),
        StructField("fetched_at", TimestampType()),
    ]
)

FEEDS: dict[str, StructType] = {
    "round_feed": ROUND_FEED,
    "application_feed": APPLICATION_FEED,
    "donation_feed": DONATION_FEED,
    "price_feed": PRICE_FEED,
    "score_dump": SCORE_DUMP,
    "block_times": BLOCK_TIMES,
    "chain_txs": CHAIN_TXS,
    "chain_logs": CHAIN_LOGS,
    "payout_state": PAYOUT_STATE,
    "distribution_docs": DISTRIBUTION_DOCS,
    "badge_payloads": BADGE_PAYLOADS,
    "label_payloads": LABEL_PAYLOADS,
    # Archives of the earlier grant programs.
    "archive_contributions": HISTORICAL_SCHEMAS["cgrantsContributions"],
    "archive_grants": HISTORICAL_SCHEMAS["cgrantsGrants"],
    "archive_matches": HISTORICAL_SCHEMAS["cgrantsMatches"],
    "archive_round_timings": HISTORICAL_SCHEMAS["cgrantsRoundTimings"],
}

# --- curated tables -----------------------------------------------------------

ROUNDS = StructType([_f("chain_id", LongType()), _f("round_address", StringType()), _f("program_address", StringType()), _f("amount_usd", DoubleType()), _f("vote_count", LongType()), _f("unique_contributors", LongType()), _f("token", StringType()), _f("match_amount", StringType()), _f("match_amount_usd", DoubleType()), _f("application_meta_ptr", StringType()), _f("meta_ptr", StringType()), _f("applications_start", TimestampType()), _f("applications_end", TimestampType()), _f("round_start", TimestampType()), _f("round_end", TimestampType()), _f("created_block", LongType()), _f("updated_block", LongType()), _f("created_at", TimestampType()), _f("updated_at", TimestampType())])
ROUND_KEY = ["chain_id", "round_address"]
ROUND_FLAGS = ["applications_closed", "votes_closed", "scores_closed"]

APPLICATIONS = StructType([_f("chain_id", LongType()), _f("round_address", StringType()), _f("project_key", StringType()), _f("application_id", LongType()), _f("status", StringType()), _f("amount_usd", DoubleType()), _f("vote_count", LongType()), _f("unique_contributors", LongType()), _f("payout_address", StringType()), _f("project_name", StringType()), _f("project_desc", StringType()), _f("project_website", StringType()), _f("project_github", StringType()), _f("user_github", StringType()), _f("tx_hash", StringType()), _f("tx_gas_price", LongType()), _f("tx_gas", LongType())])
APPLICATION_KEY = ["chain_id", "round_address", "project_key", "application_id"]

VOTES = StructType([_f("chain_id", LongType()), _f("round_address", StringType()), _f("tx_hash", StringType()), _f("project_key", StringType()), _f("vote_id", StringType()), _f("block_number", LongType()), _f("application_id", StringType()), _f("voter", StringType()), _f("grant_address", StringType()), _f("token", StringType()), _f("amount", StringType()), _f("amount_usd", DoubleType()), _f("amount_round_token", StringType())])
VOTE_KEY = ["chain_id", "round_address", "tx_hash", "project_key"]

DISTRIBUTIONS = StructType([_f("chain_id", LongType()), _f("round_address", StringType()), _f("project_key", StringType()), _f("application_id", LongType()), _f("project_name", StringType()), _f("payout_address", StringType()), _f("payout_index", LongType()), _f("contributions_count", LongType()), _f("match_pool_percentage", DoubleType()), _f("match_hex", StringType()), _f("match_amount", StringType()), _f("match_usd", DoubleType()), _f("original_match_hex", StringType()), _f("original_match_amount", StringType()), _f("original_match_usd", DoubleType())])
DISTRIBUTION_KEY = [
    "chain_id",
    "round_address",
    "project_name",
    "project_key",
    "application_id",
    "match_pool_percentage",
    "contributions_count",
]

IDENTITY_SCORES = StructType(
    [
        StructField("address", StringType()),
        StructField("score", DoubleType()),
        StructField("threshold", DoubleType()),
        StructField("score_time", TimestampType()),
        StructField("updated_at", TimestampType()),
        StructField("stamps", MapType(StringType(), StringType())),
    ]
)

BADGES = StructType(
    [
        StructField("fancy_id", StringType()),
        StructField("owner", StringType()),
        StructField("token_id", StringType()),
        StructField("event_id", LongType()),
        StructField("name", StringType()),
        StructField("event_url", StringType()),
        StructField("image_url", StringType()),
        StructField("country", StringType()),
        StructField("city", StringType()),
        StructField("description", StringType()),
        StructField("year", LongType()),
        StructField("start_date", DateType()),
        StructField("end_date", DateType()),
        StructField("expiry_date", DateType()),
        StructField("supply", LongType()),
        StructField("chain", StringType()),
        StructField("created", TimestampType()),
    ]
)
BADGE_KEY = ["fancy_id", "owner", "token_id"]

ENTITY_LABEL_KEY = ["address", "chain"]
