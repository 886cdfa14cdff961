"""Data-quality audits: key rules, broken references and address spellings.

The warehouse has no database constraints; these audits state the same rules
as aggregations over the raw feeds, so they run before a merge.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.functions.addresses import is_address
from grantflow.plans.wallets import CURRENT_SCORES_SQL

# Chain id to chain name, for every chain the warehouse loads.
CHAIN_NAMES = [
    (1, "eth"),
    (10, "optimism"),
    (137, "polygon"),
    (250, "fantom"),
    (424, "pgn"),
    (42161, "arbitrum"),
    (534352, "scroll"),
]


def chain_names(spark, chain_ids: DataFrame) -> DataFrame:
    """Name of every distinct chain id; an unknown id gets a null name.

    The name table has seven rows, so it is broadcast.
    """
    names = spark.createDataFrame(CHAIN_NAMES, "chain_id BIGINT, chain_name STRING")
    return chain_ids.select("chain_id").distinct().join(F.broadcast(names), "chain_id", "left")


def key_violations(feed: str, rows: DataFrame, key: Sequence[Column]) -> DataFrame:
    """Duplicate keys, rows beyond the first per key, exact copies and null key parts of one feed.

    Key statistics come from one aggregate per key (null key parts form
    their own groups, so null keys are counted there too).  Exact copies
    are found without shuffling whole rows: a 64-bit hash of each row is
    counted first, and only rows whose hash occurs more than once (every
    copy does) are grouped by their full content.  A hash collision only
    sends extra rows to that exact check, so the count stays exact.
    """
    key_names = [f"__k{i}" for i in range(len(key))]
    keyed = rows.select(*[k.alias(n) for k, n in zip(key, key_names)], F.xxhash64(*rows.columns).alias("__h"))
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key_names])
    per_key = keyed.groupBy(*key_names).agg(F.count(F.lit(1)).alias("n")).withColumn("__null", any_null)
    key_stats = per_key.agg(
        F.count_if(F.col("n") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.coalesce(F.sum(F.when(F.col("__null"), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    ).withColumn("feed", F.lit(feed))
    repeated = keyed.groupBy("__h").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select("__h")
    candidates = rows.select(F.xxhash64(*rows.columns).alias("__h"), F.struct(*rows.columns).alias("__row")).join(
        repeated, "__h", "left_semi"
    )
    per_row = candidates.groupBy("__row").agg(F.count(F.lit(1)).alias("n"))
    copy_stats = per_row.agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("exact_copies")
    ).withColumn("feed", F.lit(feed))
    return key_stats.join(copy_stats, "feed").select(
        "feed", "duplicate_keys", "duplicate_rows", "exact_copies", "null_keys"
    )


def constraint_violations(round_feed, application_feed, donation_feed, score_dump) -> DataFrame:
    """Unique and not-null rules of the curated keys, checked on the raw feeds."""
    checks = [
        key_violations("rounds", round_feed, [F.col("chainId"), F.lower("id")]),
        key_violations(
            "applications",
            application_feed,
            [F.col("chainId"), F.lower("roundId"), F.lower("projectId"), F.col("id")],
        ),
        key_violations(
            "votes",
            donation_feed,
            [F.col("chainId"), F.lower("roundId"), F.lower("transactionHash"), F.lower("projectId")],
        ),
        key_violations("scores", score_dump, [F.lower("passport.address")]),
    ]
    return reduce(DataFrame.unionByName, checks)


def references(rows: DataFrame, keys: dict[str, Column]) -> DataFrame:
    """The key that each row has for every named relation, as one table; null keys are left out."""
    tagged = F.array(*[F.struct(F.lit(name).alias("relation"), key.cast("string").alias("key")) for name, key in keys.items()])
    return rows.select(F.explode(tagged).alias("reference")).select("reference.*").where("key IS NOT NULL")


def orphans(children: Sequence[DataFrame], parents: Sequence[DataFrame], relations: Sequence[str]) -> DataFrame:
    """Per relation the child rows whose key has no parent row, and their distinct keys.

    Children and parents are :func:`references`, so a feed that points to several
    parents is read once.  Child keys are counted before they are compared, so a
    busy key is one row in the join.
    """
    counted = reduce(DataFrame.unionByName, children).groupBy("relation", "key").agg(F.count("*").alias("rows"))
    broken = counted.join(reduce(DataFrame.unionByName, parents), ["relation", "key"], "left_anti")
    found = broken.groupBy("relation").agg(F.sum("rows").alias("orphans"), F.count("*").alias("distinct_keys"))
    names = children[0].sparkSession.createDataFrame([(name,) for name in relations], "relation string")
    return names.join(found, "relation", "left").na.fill(0)


def mixed_case_wallets(donation_feed: DataFrame) -> DataFrame:
    """Distinct donor address texts with upper-case letters, and their lower-case form."""
    return (
        donation_feed.select(F.col("donorAddress").alias("address"))
        .filter(F.col("address") != F.lower("address"))
        .distinct()
        .withColumn("lower_address", F.lower("address"))
    )


def address_spellings(donation_feed: DataFrame, score_dump: DataFrame) -> DataFrame:
    """One row per lower-case address with the number of distinct spellings seen and a mixed-case flag."""
    spellings = donation_feed.select(F.col("donorAddress").alias("spelling")).unionByName(
        score_dump.select(F.col("passport.address").alias("spelling"))
    ).filter(is_address(F.col("spelling")))
    distinct = spellings.distinct()
    return distinct.groupBy(F.lower("spelling").alias("address")).agg(
        F.count(F.lit(1)).alias("spellings"),
        F.max(F.col("spelling") != F.lower("spelling")).alias("mixed"),
    )


def canonicalize(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rewrite address columns lower-case; callers then merge rows that became twins."""
    return df.withColumns({c: F.lower(c) for c in cols})


# Reference SQL (DuckDB) of the audits over the landed feeds.
MIXED_CASE_WALLETS_SQL = """
SELECT DISTINCT donorAddress AS address, lower(donorAddress) AS lower_address
FROM donation_feed WHERE donorAddress <> lower(donorAddress)
"""

CANONICALIZE_ADDRESSES_SQL = """
SELECT lower(spelling) AS address, count(DISTINCT spelling) AS spellings, bool_or(spelling <> lower(spelling)) AS mixed
FROM (SELECT donorAddress AS spelling FROM donation_feed UNION ALL SELECT passport.address FROM score_dump)
WHERE regexp_full_match(spelling, '0x[0-9a-fA-F]{40}')
GROUP BY lower(spelling)
"""

CHAIN_NAMES_SQL = """
SELECT c.chain_id, n.chain_name FROM (
    SELECT chainId AS chain_id FROM round_feed UNION SELECT chainId FROM donation_feed UNION SELECT chainId FROM price_feed
) c LEFT JOIN (VALUES (1, 'eth'), (10, 'optimism'), (137, 'polygon'), (250, 'fantom'), (424, 'pgn'),
                      (42161, 'arbitrum'), (534352, 'scroll')) n(chain_id, chain_name) USING (chain_id)
WHERE c.chain_id IS NOT NULL
"""

ORPHAN_ROWS_SQL = "WITH " + CURRENT_SCORES_SQL + """,
wallet_set AS (SELECT voter AS address FROM round_donations UNION SELECT address FROM valid_lines),
checks AS (
    SELECT 'donation_round' AS relation, (chainId, lower(roundId)) AS k FROM donation_feed
    WHERE roundId IS NOT NULL AND (chainId, lower(roundId)) NOT IN (SELECT (chain_id, round_address) FROM round_keys)
    UNION ALL
    SELECT 'donation_project', (lower(projectId), NULL) FROM donation_feed
    WHERE projectId IS NOT NULL AND lower(projectId) NOT IN (SELECT project_key FROM known_projects)
    UNION ALL
    SELECT 'application_round', (chainId, lower(roundId)) FROM application_feed
    WHERE roundId IS NOT NULL AND (chainId, lower(roundId)) NOT IN (SELECT (chain_id, round_address) FROM round_keys)
    UNION ALL
    SELECT 'badge_wallet', (lower(address), NULL) FROM badge_payloads
    WHERE address IS NOT NULL AND lower(address) NOT IN (SELECT address FROM wallet_set)
    UNION ALL
    SELECT 'label_wallet', (lower(address), NULL) FROM label_payloads
    WHERE address IS NOT NULL AND lower(address) NOT IN (SELECT address FROM wallet_set)
    UNION ALL
    SELECT 'payout_round', (chain_id, lower(round_address)) FROM payout_state
    WHERE round_address IS NOT NULL
      AND (chain_id, lower(round_address)) NOT IN (SELECT (chain_id, round_address) FROM round_keys)
    UNION ALL
    SELECT 'document_pointer', (pointer, NULL) FROM payout_state
    WHERE length(pointer) > 0 AND pointer NOT IN (SELECT pointer FROM distribution_docs)
),
relations(relation) AS (VALUES ('donation_round'), ('donation_project'), ('application_round'), ('badge_wallet'),
                               ('label_wallet'), ('payout_round'), ('document_pointer'))
SELECT r.relation, count(c.k) AS orphans, count(DISTINCT c.k) AS distinct_keys
FROM relations r LEFT JOIN checks c USING (relation) GROUP BY r.relation
"""

CONSTRAINT_VIOLATIONS_SQL = """
WITH keyed AS (
    SELECT 'rounds' AS feed, [chainId::VARCHAR, lower(id)] AS k, to_json(r)::VARCHAR AS row_text FROM round_feed r
    UNION ALL
    SELECT 'applications', [chainId::VARCHAR, lower(roundId), lower(projectId), id], to_json(a)::VARCHAR
    FROM application_feed a
    UNION ALL
    SELECT 'votes', [chainId::VARCHAR, lower(roundId), lower(transactionHash), lower(projectId)], to_json(d)::VARCHAR
    FROM donation_feed d
    UNION ALL
    SELECT 'scores', [lower(passport.address)], to_json(s)::VARCHAR FROM score_dump s
),
per_key AS (SELECT feed, k, count(*) AS n FROM keyed GROUP BY feed, k),
per_row AS (SELECT feed, row_text, count(*) AS n FROM keyed GROUP BY feed, row_text)
SELECT f.feed,
       (SELECT count(*) FROM per_key p WHERE p.feed = f.feed AND p.n > 1) AS duplicate_keys,
       (SELECT COALESCE(sum(n - 1), 0) FROM per_key p WHERE p.feed = f.feed)::BIGINT AS duplicate_rows,
       (SELECT COALESCE(sum(n - 1), 0) FROM per_row p WHERE p.feed = f.feed)::BIGINT AS exact_copies,
       (SELECT count(*) FROM keyed x WHERE x.feed = f.feed AND list_contains(list_transform(x.k, lambda e: e IS NULL), true))
           AS null_keys
FROM (VALUES ('rounds'), ('applications'), ('votes'), ('scores')) f(feed)
"""
