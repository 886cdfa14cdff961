"""Votes that the indexer left without a USD value, valued at the token's latest price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.addresses import ZERO_ADDRESS
from grantflow.functions.amounts import is_whole_number_text, token_usd
from grantflow.operators.asof import asof_backward
from grantflow.plans.distributions import LOAD_PRICES_SQL, NATIVE_DECIMALS
from grantflow.plans.votes import LOADED_VOTES_SQL
from grantflow.schemas import VOTE_KEY


def fill_vote_usd(votes: DataFrame, prices: DataFrame, payout_state: DataFrame) -> DataFrame:
    """Every vote with its USD value, and whether that was worked out here (``filled``).

    Only votes without a value look for a price: the latest of their token at or
    before their block, even if that price is null.  A value stays null without a
    price above 0, without the token's decimals, or when the amount is no whole number.
    """
    valued = votes.where("amount_usd IS NOT NULL").select(*VOTE_KEY, "amount_usd", F.lit(False).alias("filled"))
    decimals = payout_state.groupBy("chain_id", F.lower("token").alias("token")).agg(F.max("token_decimals").alias("decimals"))
    missing = votes.where("amount_usd IS NULL").select(*VOTE_KEY, "token", "block_number", "amount").join(
        decimals, ["chain_id", "token"], "left")
    wanted = missing.select("chain_id", "token").distinct()
    series = prices.join(wanted, ["chain_id", "token"], "left_semi").select(
        "chain_id", "token", F.col("block_number").alias("price_block"), "price_usd")
    priced = asof_backward(missing, series, ["chain_id", "token"], "block_number", "price_block", ["price_usd"])
    amount = F.when(is_whole_number_text(F.col("amount")), F.col("amount"))
    places = F.when(F.col("token") == ZERO_ADDRESS, F.lit(NATIVE_DECIMALS).cast("bigint")).otherwise(F.col("decimals"))
    value = token_usd(amount, F.col("price_usd"), places)
    return valued.unionByName(priced.select(*VOTE_KEY, value.alias("amount_usd"), value.isNotNull().alias("filled")))


# Reference SQL (DuckDB) on top of the curated votes' CTEs.
FILL_VOTE_USD_SQL = "WITH " + LOADED_VOTES_SQL + """,
prices AS (""" + LOAD_PRICES_SQL + """),
decimals AS (SELECT chain_id, lower(token) AS token, max(token_decimals) AS decimals FROM payout_state GROUP BY ALL),
worked_out AS (
    SELECT v.*, CASE WHEN v.amount_usd IS NULL AND p.price_usd > 0 AND regexp_full_match(v.amount, '[0-9]+')
        THEN CAST(v.amount AS DOUBLE) / pow(10, CASE WHEN v.token = '0x0000000000000000000000000000000000000000' THEN 18
                                                    ELSE d.decimals END) * p.price_usd END AS found
    FROM loaded_votes v
    ASOF LEFT JOIN prices p ON p.chain_id = v.chain_id AND p.token = v.token AND v.block_number >= p.block_number
    LEFT JOIN decimals d ON d.chain_id = v.chain_id AND d.token = v.token
)
SELECT chain_id, round_address, tx_hash, project_key, COALESCE(amount_usd, found) AS amount_usd, found IS NOT NULL AS filled
FROM worked_out
"""
