"""Matching distributions: payout configuration, pricing and payout rows.

A round's matching pool is paid by a payout contract.  The contract points to
a published distribution document; the block of the latest
distribution-published event fixes the token price used to value it.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.addresses import ZERO_ADDRESS
from grantflow.functions.amounts import hex_digits, hex_to_text, token_usd
from grantflow.operators.asof import asof_backward
from grantflow.operators.dedupe import first_per_key
from grantflow.plans.rounds import STORED_ROUNDS_SQL
from grantflow.schemas import DISTRIBUTION_KEY, ROUND_KEY

# topics[0] of the event a payout contract emits when it publishes a distribution.
DISTRIBUTION_UPDATED_TOPIC = "0xdc7180ca4affc84269428ed20ef950e745126f11691b010c4a7d49458421008f"

# The native coin: the zero address on every chain, with 18 decimals.
NATIVE_DECIMALS = 18
NATIVE_SYMBOL = "ETH"

DISTRIBUTION_COLUMNS = [
    "chain_id", "round_address", "project_key", "application_id", "project_name", "payout_address",
    "payout_index", "contributions_count", "match_pool_percentage", "match_hex", "match_amount",
    "match_usd", "original_match_hex", "original_match_amount", "original_match_usd",
]


def to_count(text):
    """Numeric text as a whole number; null or '' gives 0, unparsable gives null."""
    cleaned = F.nullif(F.trim(text), F.lit(""))
    number = F.coalesce(cleaned.try_cast("bigint"), cleaned.try_cast("double").try_cast("bigint"))
    return F.when(cleaned.isNull(), F.lit(0).cast("bigint")).otherwise(number)


def to_id(text):
    cleaned = F.nullif(F.trim(text), F.lit(""))
    return F.coalesce(cleaned.try_cast("bigint"), cleaned.try_cast("double").try_cast("bigint"))


def load_prices(price_feed: DataFrame) -> DataFrame:
    """One USD price per chain, token and block; the larger id text wins on repeats."""
    prices = price_feed.select(
        F.col("chainId").alias("chain_id"),
        F.lower("tokenAddress").alias("token"),
        F.col("blockNumber").try_cast("bigint").alias("block_number"),
        F.col("priceInUsd").alias("price_usd"),
        F.col("timestamp").alias("price_time"),
        F.col("id"),
    )
    return first_per_key(prices, ["chain_id", "token", "block_number"], [F.col("id").desc()]).drop("id")


def payout_rows(payout_state: DataFrame) -> DataFrame:
    """One payout configuration per round, addresses lower-cased."""
    return payout_state.select(
        "chain_id",
        F.lower("round_address").alias("round_address"),
        F.lower("payout_contract").alias("payout_contract"),
        "pointer",
        F.lower("token").alias("token"),
        "token_decimals",
        "token_symbol",
    ).dropDuplicates(["chain_id", "round_address"])


def token_metadata(payout_state: DataFrame) -> DataFrame:
    """Decimals and symbol per chain and token; the zero address is the native coin."""
    tokens = payout_state.select(
        "chain_id", F.lower("token").alias("token"), "token_decimals", "token_symbol"
    )
    native = F.col("token") == ZERO_ADDRESS
    return tokens.groupBy("chain_id", "token").agg(
        F.max("token_decimals").alias("token_decimals"),
        F.max("token_symbol").alias("token_symbol"),
    ).select(
        "chain_id",
        "token",
        F.when(native, F.lit(NATIVE_DECIMALS).cast("bigint")).otherwise(F.col("token_decimals")).alias("decimals"),
        F.when(native, F.lit(NATIVE_SYMBOL)).otherwise(F.col("token_symbol")).alias("symbol"),
    )


def round_payout_config(round_keys: DataFrame, payout_state: DataFrame, distribution_docs: DataFrame) -> DataFrame:
    """Payout contract, pointer and token per stored round; rounds without a pointer drop out."""
    config = payout_rows(payout_state).join(round_keys, ROUND_KEY, "left_semi").filter(
        F.col("pointer").isNotNull() & (F.length("pointer") > 0)
    )
    docs = distribution_docs.filter(F.col("matchingDistribution").isNotNull()).select("pointer").distinct()
    docs = docs.withColumn("has_document", F.lit(True))
    return config.join(docs, "pointer", "left").select(
        *ROUND_KEY,
        "payout_contract",
        "pointer",
        "token",
        F.coalesce(F.col("has_document"), F.lit(False)).alias("has_document"),
        "token_decimals",
    )


def latest_distribution_event(chain_logs: DataFrame) -> DataFrame:
    """Newest distribution-published log per payout contract, by (block, log index)."""
    events = chain_logs.filter(F.col("topics")[0] == DISTRIBUTION_UPDATED_TOPIC).select(
        "chain_id", F.lower("address").alias("address"), "block_number", "log_index", "tx_hash"
    )
    return events.groupBy("chain_id", "address").agg(
        F.max(F.struct("block_number", "log_index", "tx_hash")).alias("latest")
    ).select("chain_id", "address", "latest.block_number", "latest.log_index", "latest.tx_hash")


def price_asof(config: DataFrame, chain_logs: DataFrame, prices: DataFrame) -> DataFrame:
    """Price of each round's token at its pricing block (latest published distribution).

    A backward as-of join: the latest price at or before the block, even when
    that price is null.  Prices are first reduced to the tokens in use.
    """
    events = latest_distribution_event(chain_logs).select(
        "chain_id", F.col("address").alias("payout_contract"), F.col("block_number").alias("pricing_block")
    )
    probes = config.join(events, ["chain_id", "payout_contract"], "left")
    # The tokens in use come from the configuration itself, so the price filter does not wait for the log scan.
    tokens = config.select("chain_id", "token").distinct()
    series = prices.join(tokens, ["chain_id", "token"], "left_semi").select(
        "chain_id", "token", "block_number", "price_usd"
    )
    return asof_backward(
        probes, series, ["chain_id", "token"], "pricing_block", "block_number", ["price_usd"], matched_at="price_block"
    )


def distribution_items(config: DataFrame, distribution_docs: DataFrame) -> DataFrame:
    """One row per item of each round's distribution document, with the columns of ``config``."""
    docs = distribution_docs.filter(F.col("matchingDistribution").isNotNull())
    return config.join(docs, "pointer", "inner").select(
        *[c for c in config.columns if c != "pointer"], F.explode("matchingDistribution").alias("item")
    ).filter(F.col("item").isNotNull())


def load_distributions(priced_config: DataFrame, distribution_docs: DataFrame) -> DataFrame:
    """Matching payouts with exact token amounts and USD at the pricing block.

    ``priced_config`` is :func:`price_asof` output (with token decimals).
    Rows of the same key keep the larger payout index.
    """
    decimals = F.when(F.col("token") == ZERO_ADDRESS, F.lit(NATIVE_DECIMALS).cast("bigint")).otherwise(
        F.col("token_decimals")
    )
    config = priced_config.select(*ROUND_KEY, "pointer", "token", decimals.alias("decimals"), "price_usd")
    item = F.col("item")
    rows = distribution_items(config, distribution_docs).select(
        *ROUND_KEY,
        F.lower(item["projectId"]).alias("project_key"),
        to_id(item["applicationId"]).alias("application_id"),
        item["projectName"].alias("project_name"),
        F.lower(item["projectPayoutAddress"]).alias("payout_address"),
        item["index"].alias("payout_index"),
        to_count(item["contributionsCount"]).alias("contributions_count"),
        item["matchPoolPercentage"].alias("match_pool_percentage"),
        item["matchAmountInToken"]["hex"].alias("match_hex"),
        hex_to_text(item["matchAmountInToken"]["hex"]).alias("match_amount"),
        item["originalMatchAmountInToken"]["hex"].alias("original_match_hex"),
        hex_to_text(item["originalMatchAmountInToken"]["hex"]).alias("original_match_amount"),
        "decimals",
        "price_usd",
    )
    rows = rows.withColumns(
        {
            "match_usd": token_usd(F.col("match_amount"), F.col("price_usd"), F.col("decimals")),
            "original_match_usd": token_usd(F.col("original_match_amount"), F.col("price_usd"), F.col("decimals")),
        }
    )
    return first_per_key(rows, DISTRIBUTION_KEY, [F.col("payout_index").desc_nulls_last()]).select(
        *DISTRIBUTION_COLUMNS
    )


def wide_amounts(priced_config: DataFrame, distribution_docs: DataFrame) -> DataFrame:
    """Distribution items whose match or original amount is 10^38 or more, with exact text."""
    match, original = F.col("item.matchAmountInToken.hex"), F.col("item.originalMatchAmountInToken.hex")
    # 10^38 has 32 hex digits, so shorter amounts are never converted.
    long = reduce(or_, [F.length(hex_digits(amount)) >= 32 for amount in (match, original)])
    items = distribution_items(priced_config.select(*ROUND_KEY, "pointer"), distribution_docs).where(long)
    rows = items.select(
        *ROUND_KEY,
        F.col("item.index").alias("payout_index"),
        match.alias("match_hex"),
        hex_to_text(match).alias("match_amount"),
        original.alias("original_match_hex"),
        hex_to_text(original).alias("original_match_amount"),
    )
    return rows.filter((F.length("match_amount") >= 39) | (F.length("original_match_amount") >= 39))


# Reference SQL (DuckDB) for prices, payout configuration and pricing.
LOAD_PRICES_SQL = """
SELECT chain_id, token, block_number, price_usd, price_time FROM (
    SELECT chainId AS chain_id, lower(tokenAddress) AS token, TRY_CAST(blockNumber AS BIGINT) AS block_number,
           priceInUsd AS price_usd, "timestamp" AS price_time,
           row_number() OVER (PARTITION BY chainId, lower(tokenAddress), TRY_CAST(blockNumber AS BIGINT)
                              ORDER BY id DESC) AS rn
    FROM price_feed
) WHERE rn = 1
"""

LATEST_DISTRIBUTION_EVENT_SQL = """
SELECT chain_id, address, block_number, log_index, tx_hash FROM (
    SELECT chain_id, lower(address) AS address, block_number, log_index, tx_hash,
           row_number() OVER (PARTITION BY chain_id, lower(address) ORDER BY block_number DESC, log_index DESC) AS rn
    FROM chain_logs WHERE topics[1] = '0xdc7180ca4affc84269428ed20ef950e745126f11691b010c4a7d49458421008f'
) WHERE rn = 1
"""

TOKEN_METADATA_SQL = """
SELECT chain_id, lower(token) AS token,
       CASE WHEN lower(token) = '0x0000000000000000000000000000000000000000' THEN 18 ELSE any_value(token_decimals) END AS decimals,
       CASE WHEN lower(token) = '0x0000000000000000000000000000000000000000' THEN 'ETH' ELSE any_value(token_symbol) END AS symbol
FROM payout_state GROUP BY chain_id, lower(token)
"""

PAYOUT_CONFIG_SQL = STORED_ROUNDS_SQL + """,
payout_config AS (
    SELECT DISTINCT p.chain_id, lower(p.round_address) AS round_address, lower(p.payout_contract) AS payout_contract,
           p.pointer, lower(p.token) AS token, p.token_decimals
    FROM payout_state p
    JOIN (SELECT DISTINCT chain_id, round_address FROM stored_rounds) r
      ON r.chain_id = p.chain_id AND r.round_address = lower(p.round_address)
    WHERE p.pointer IS NOT NULL AND length(p.pointer) > 0
)"""

ROUND_PAYOUT_CONFIG_SQL = "WITH " + PAYOUT_CONFIG_SQL + """
SELECT c.chain_id, c.round_address, c.payout_contract, c.pointer, c.token,
       EXISTS (SELECT 1 FROM distribution_docs d WHERE d.pointer = c.pointer AND d.matchingDistribution IS NOT NULL)
           AS has_document
FROM payout_config c
"""

PRICE_ASOF_SQL = "WITH " + PAYOUT_CONFIG_SQL + """,
latest_event AS (
    SELECT chain_id, lower(address) AS payout_contract, max(block_number) AS pricing_block
    FROM chain_logs WHERE topics[1] = '0xdc7180ca4affc84269428ed20ef950e745126f11691b010c4a7d49458421008f'
    GROUP BY ALL
),
prices AS (""" + LOAD_PRICES_SQL + """),
probes AS (
    SELECT c.chain_id, c.round_address, c.token, e.pricing_block
    FROM payout_config c LEFT JOIN latest_event e USING (chain_id, payout_contract)
)
SELECT p.chain_id, p.round_address, p.token, p.pricing_block, x.block_number AS price_block, x.price_usd
FROM probes p ASOF LEFT JOIN prices x
  ON x.chain_id = p.chain_id AND x.token = p.token AND p.pricing_block >= x.block_number
"""
