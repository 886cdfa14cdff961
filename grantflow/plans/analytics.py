"""Analyses over the curated tables.

All are declarative DataFrame plans: aggregations get a partial (map-side)
stage before their shuffle, distinct counts are planned by Catalyst, and
top-k reports use ``row_number`` windows that Catalyst turns into
``WindowGroupLimit`` or ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.functions.addresses import ZERO_ADDRESS
from grantflow.functions.amounts import sum_amounts
from grantflow.functions.times import utc_day
from grantflow.operators.dedupe import top_per_key
from grantflow.plans.applications import LOADED_APPLICATIONS_SQL
from grantflow.plans.votes import LOADED_VOTES_SQL
from grantflow.plans.wallets import CURRENT_SCORES_SQL
from grantflow.schemas import APPLICATION_KEY, ROUND_KEY, VOTE_KEY

# The operator's own code-host organisation, left out of the project registry.
DEFAULT_REGISTRY_EXCLUDE = ("https://github.com/operator-org",)


def _usd_sum(col: str = "amount_usd"):
    """Sum ignoring nulls; null when every value is null."""
    return F.sum(col)


def donor_leaderboard(votes: DataFrame) -> DataFrame:
    """Per voter: USD donated and distinct projects, recipients and rounds, largest first."""
    return (
        votes.groupBy("voter")
        .agg(
            _usd_sum().alias("sum_usd"),
            F.count_distinct("project_key").alias("projects"),
            F.count_distinct("grant_address").alias("recipients"),
            F.count_distinct("chain_id", "round_address").alias("rounds"),
        )
        .orderBy(F.col("sum_usd").desc_nulls_last(), F.col("voter").asc())
    )


def self_donations(votes: DataFrame) -> DataFrame:
    """Votes whose donor is also the recipient (both lower-case); a row filter, not cycle detection."""
    return votes.filter(F.col("voter") == F.col("grant_address")).select(
        *VOTE_KEY, "voter", "amount_usd"
    )


def github_registry(applications: DataFrame, exclude: Sequence[str] = DEFAULT_REGISTRY_EXCLUDE) -> DataFrame:
    """Approved applications with contributors and a code-host link other than the excluded ones.

    A project approved in several rounds appears once per round.
    """
    keep = (
        (F.col("status") == "APPROVED")
        & (F.col("unique_contributors") > 0)
        & F.col("project_github").isNotNull()
        & (F.col("project_github") != "")
    )
    if exclude:
        keep = keep & ~F.col("project_github").isin(list(exclude))
    return applications.filter(keep).select(
        *APPLICATION_KEY,
        "project_name",
        "project_github",
        "payout_address",
        "amount_usd",
        "unique_contributors",
        "project_desc",
    )


def top_chain_donations(chain_votes: DataFrame, k: int = 10) -> DataFrame:
    """The k largest single votes; ties by the vote key; numbered 1..k.

    The ordered limit runs as a top-k per task merged into one (no global
    sort), and the numbering window then sees only those k rows.
    """
    order = [F.col("amount_usd").desc_nulls_last(), *[F.col(c).asc() for c in VOTE_KEY]]
    top = chain_votes.orderBy(*order).limit(k)
    ranked = top_per_key(top.withColumn("__all", F.lit(0)), ["__all"], order, k)
    return ranked.select(
        "rank", *VOTE_KEY, "voter", "grant_address", "amount_usd"
    )


def vote_stats_per_round(votes: DataFrame) -> DataFrame:
    return votes.groupBy(*ROUND_KEY).agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_distinct("voter").alias("donors"),
        F.count_distinct("project_key").alias("projects"),
        _usd_sum().alias("usd"),
        F.count_if(F.col("amount_usd").isNull()).alias("usd_missing"),
    )


def round_summary(rounds: DataFrame, votes: DataFrame) -> DataFrame:
    """Per stored round: votes, donors, projects and USD from loaded votes; zeros when none."""
    stats = vote_stats_per_round(votes)
    return rounds.select(*ROUND_KEY).join(stats, ROUND_KEY, "left").select(
        *ROUND_KEY,
        F.coalesce("votes", F.lit(0)).alias("votes"),
        F.coalesce("donors", F.lit(0)).alias("donors"),
        F.coalesce("projects", F.lit(0)).alias("projects"),
        "usd",
        F.coalesce("usd_missing", F.lit(0)).alias("usd_missing"),
    )


def round_reconciliation(rounds: DataFrame, votes: DataFrame) -> DataFrame:
    """Indexer-reported round totals against totals recomputed from loaded votes."""
    stats = votes.groupBy(*ROUND_KEY).agg(
        F.count(F.lit(1)).alias("loaded_votes"),
        F.count_distinct("voter").alias("loaded_donors"),
        F.sum("amount_usd").alias("loaded_usd"),
    )
    joined = rounds.select(
        *ROUND_KEY,
        F.col("vote_count").alias("reported_votes"),
        F.col("unique_contributors").alias("reported_donors"),
        F.col("amount_usd").alias("reported_usd"),
    ).join(stats, ROUND_KEY, "left")
    loaded_votes = F.coalesce("loaded_votes", F.lit(0))
    loaded_usd = F.coalesce("loaded_usd", F.lit(0.0))
    return joined.select(
        *ROUND_KEY,
        "reported_votes",
        loaded_votes.alias("loaded_votes"),
        "reported_donors",
        F.coalesce("loaded_donors", F.lit(0)).alias("loaded_donors"),
        "reported_usd",
        loaded_usd.alias("loaded_usd"),
        (F.col("reported_votes") - loaded_votes).alias("vote_gap"),
        (F.col("reported_usd") - loaded_usd).alias("usd_gap"),
    )


def project_funding(applications: DataFrame, votes: DataFrame, distributions: DataFrame) -> DataFrame:
    """Per application: crowdfunded USD from votes, matched USD from distributions and the total."""
    crowd = votes.groupBy(*ROUND_KEY, "project_key").agg(
        F.count(F.lit(1)).alias("contributions"),
        F.count_distinct("voter").alias("contributors"),
        F.sum("amount_usd").alias("crowdfund_usd"),
    )
    matched = distributions.groupBy(*APPLICATION_KEY).agg(F.sum("match_usd").alias("match_usd"))
    joined = (
        applications.select(*APPLICATION_KEY)
        .join(crowd, [*ROUND_KEY, "project_key"], "left")
        .join(matched, APPLICATION_KEY, "left")
    )
    crowdfund = F.coalesce("crowdfund_usd", F.lit(0.0))
    return joined.select(
        *APPLICATION_KEY,
        F.coalesce("contributions", F.lit(0)).alias("contributions"),
        F.coalesce("contributors", F.lit(0)).alias("contributors"),
        crowdfund.alias("crowdfund_usd"),
        "match_usd",
        (crowdfund + F.coalesce("match_usd", F.lit(0.0))).alias("total_usd"),
    )


def round_top_projects(votes: DataFrame, k: int = 10) -> DataFrame:
    """Per round, the k projects with the most USD (ties by project key), numbered 1..k."""
    per_project = votes.groupBy(*ROUND_KEY, "project_key").agg(
        F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("usd"),
        F.count_distinct("voter").alias("donors"),
    )
    top = top_per_key(per_project, ROUND_KEY, [F.col("usd").desc(), F.col("project_key").asc()], k)
    return top.select(*ROUND_KEY, "rank", "project_key", "usd", "donors")


def chain_daily_donations(enriched_votes: DataFrame) -> DataFrame:
    """Votes, donors and USD per chain and UTC day of the vote's block (null day when unknown)."""
    return (
        enriched_votes.withColumn("day", utc_day(F.col("tx_time")))
        .groupBy("chain_id", "day")
        .agg(
            F.count(F.lit(1)).alias("votes"),
            F.count_distinct("voter").alias("donors"),
            F.sum("amount_usd").alias("usd"),
        )
    )


def token_mix(votes: DataFrame) -> DataFrame:
    """Per round and donated token: votes, exact summed amount in base units and USD."""
    sums = {"votes": F.lit(1), "usd": F.col("amount_usd")}
    return sum_amounts(votes, [*ROUND_KEY, "token"], F.col("amount"), "amount", sums).select(
        *ROUND_KEY, "token", "votes", "amount", "usd")


def tracked_addresses(votes: DataFrame, scores: DataFrame) -> DataFrame:
    """Every voter and every positive-score holder, with voter and holder flags and the score."""
    voters = votes.select(F.col("voter").alias("address")).distinct().withColumn("is_voter", F.lit(True))
    holders = scores.select("address", "score", "score_time").withColumn("is_holder", F.lit(True))
    joined = voters.join(holders, "address", "full_outer")
    return joined.filter(F.col("is_voter").isNotNull() | (F.col("score") > 0)).select(
        "address",
        F.coalesce("is_voter", F.lit(False)).alias("is_voter"),
        F.coalesce("is_holder", F.lit(False)).alias("is_holder"),
        "score",
        "score_time",
    )


def late_donations(votes: DataFrame, rounds: DataFrame) -> DataFrame:
    """Votes first pulled after their round closed, with whole days of lateness.

    ``votes`` carry ``pulled_at`` of the winning line.  The earliest pull of
    a vote key wins the load, so that is the key's first pull time and no
    second pass over the donations is needed.
    """
    ends = rounds.select(*ROUND_KEY, "round_end").filter(F.col("round_end").isNotNull())
    joined = votes.select(*VOTE_KEY, F.col("pulled_at").alias("first_pulled")).join(ends, ROUND_KEY, "inner")
    late = joined.filter(F.col("first_pulled") > F.col("round_end"))
    seconds = F.unix_micros("first_pulled") - F.unix_micros("round_end")
    return late.select(
        *VOTE_KEY,
        "first_pulled",
        F.floor(seconds / F.lit(86_400_000_000)).cast("bigint").alias("lateness_days"),
    )


def voter_scores(votes: DataFrame, scores: DataFrame) -> DataFrame:
    """Per voter: votes, USD, and the current identity score and threshold."""
    per_voter = votes.groupBy("voter").agg(
        F.count(F.lit(1)).alias("votes"), F.sum("amount_usd").alias("usd")
    )
    joined = per_voter.join(
        scores.select(F.col("address").alias("voter"), "score", "threshold"), "voter", "left"
    )
    return joined.select(
        "voter", "votes", "usd", "score", "threshold",
        F.when(F.col("score").isNotNull(), F.col("score") >= F.col("threshold")).alias("passes"),
    )


def donor_badges(votes: DataFrame, badges: DataFrame) -> DataFrame:
    """Per voter: badges held, distinct events and first badge time; zeros without badges."""
    voters = votes.select("voter").distinct()
    held = badges.groupBy(F.col("owner").alias("voter")).agg(
        F.count(F.lit(1)).alias("badges"),
        F.count_distinct("event_id").alias("events"),
        F.min("created").alias("first_badge"),
    )
    return voters.join(held, "voter", "left").select(
        "voter",
        F.coalesce("badges", F.lit(0)).alias("badges"),
        F.coalesce("events", F.lit(0)).alias("events"),
        "first_badge",
    )


def labeled_donors(votes: DataFrame, labels: DataFrame) -> DataFrame:
    """USD donated per label chain and entity type, from voters with entity labels.

    Votes are pre-aggregated per voter before meeting the labels, so the join
    carries one row per voter instead of one per vote.
    """
    per_voter = votes.groupBy("voter").agg(
        F.count(F.lit(1)).alias("votes"),
        F.sum("amount_usd").alias("usd"),
    )
    pairs = labels.select(F.col("address").alias("voter"), "chain", "entity_type").join(per_voter, "voter", "inner")
    return pairs.groupBy("chain", "entity_type").agg(
        F.count_distinct("voter").alias("voters"),
        F.sum("votes").cast("bigint").alias("votes"),
        F.sum("usd").alias("usd"),
    )


def gas_by_round(enriched_votes: DataFrame) -> DataFrame:
    """Per round: transactions with known gas, summed gas limit and exact fee ceiling in wei."""
    txs = enriched_votes.select(*ROUND_KEY, "tx_hash", "tx_gas", "tx_gas_price").dropDuplicates(
        [*ROUND_KEY, "tx_hash"]
    )
    known = F.col("tx_gas").isNotNull()
    fee = (F.col("tx_gas").cast("decimal(38,0)") * F.col("tx_gas_price").cast("decimal(38,0)")).cast("decimal(38,0)")
    fee_text = F.when(known & F.col("tx_gas_price").isNotNull(), fee.cast("string"))
    sums = {"transactions": known.cast("int"), "gas": F.when(known, F.col("tx_gas")), "unknown": (~known).cast("int")}
    return sum_amounts(txs, ROUND_KEY, fee_text, "fee_wei", sums).select(
        *ROUND_KEY, "transactions", "gas", "fee_wei", "unknown")


def match_share_check(distributions: DataFrame, applications: DataFrame) -> DataFrame:
    """Per distributed round: item count, pool-share sum, items without an application, not approved, wide amounts."""
    apps = applications.select(*APPLICATION_KEY, "status").withColumn("__known", F.lit(True))
    joined = distributions.join(apps, APPLICATION_KEY, "left")
    return joined.groupBy(*ROUND_KEY).agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("match_pool_percentage").alias("share_sum"),
        F.count_if(F.col("__known").isNull()).alias("unknown_items"),
        # Items without an application are counted in unknown_items, not here.
        F.count_if(F.col("status") != "APPROVED").alias("not_approved"),
        F.count_if(F.length("match_amount") > 38).alias("wide_amounts"),
    )


def round_match_totals(distributions: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per distributed round: payouts, exact token total and USD against the announced pool."""
    totals = sum_amounts(distributions, ROUND_KEY, F.col("match_amount"), "match_amount",
                         {"payouts": F.lit(1), "match_usd": F.col("match_usd")})
    pool = rounds.select(*ROUND_KEY, F.col("match_amount").alias("pool_amount"), F.col("match_amount_usd").alias("pool_usd"))
    return totals.join(pool, ROUND_KEY, "left").select(
        *ROUND_KEY, "payouts", "match_amount", "match_usd", "pool_amount", "pool_usd"
    )


def stamp_breakdown(scores: DataFrame) -> DataFrame:
    """Per stamp name: current holders and mean stamp score (unparsable values ignored)."""
    stamps = scores.select("address", F.explode("stamps").alias("stamp", "value"))
    return stamps.groupBy("stamp").agg(
        F.count_distinct("address").alias("holders"),
        F.avg(F.col("value").try_cast("double")).alias("mean_score"),
    )


def badge_event_counts(badges: DataFrame, votes: DataFrame) -> DataFrame:
    """Per badge event held by voters: its name, how many voters hold it and the USD they donated.

    One pass over the badges: reduced to one row per event and owner (with
    the owner's smallest badge for the name), then joined to per-voter USD.
    The name is that of the badge row with the smallest (owner, token id)
    over all holders; voters count once per event, and events no voter holds
    are left out.
    """
    per_owner = badges.groupBy("event_id", "owner").agg(
        F.min(F.struct("owner", "token_id", "name")).alias("first")
    )
    per_voter = votes.groupBy("voter").agg(F.sum("amount_usd").alias("usd")).select(
        F.col("voter").alias("owner"), "usd", F.lit(True).alias("__voter")
    )
    counts = per_owner.join(per_voter, "owner", "left").groupBy("event_id").agg(
        F.min("first").alias("first"),
        F.count("__voter").alias("holders"),
        F.sum("usd").alias("usd"),
    )
    return counts.where(F.col("holders") > 0).select("event_id", F.col("first.name").alias("name"), "holders", "usd")


def project_history(applications: DataFrame, votes: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per project: rounds applied to and approved in, chains, USD raised and first round start.

    Every project of the dimension has at least one application, so the
    per-project aggregate of the applications already lists them all.
    """
    apps = applications.select("project_key", *ROUND_KEY, "status").join(
        rounds.select(*ROUND_KEY, "round_start"), ROUND_KEY, "left"
    )
    per_app = apps.groupBy("project_key").agg(
        F.count_distinct("chain_id", "round_address").alias("rounds"),
        F.count_distinct(F.when(F.col("status") == "APPROVED", F.struct(*ROUND_KEY))).alias("approved"),
        F.count_distinct("chain_id").alias("chains"),
        F.min("round_start").alias("first_round_start"),
    )
    raised = votes.groupBy("project_key").agg(F.sum("amount_usd").alias("usd"))
    return per_app.join(raised, "project_key", "left").select(
        "project_key",
        "rounds",
        "approved",
        "chains",
        F.coalesce("usd", F.lit(0.0)).alias("usd"),
        "first_round_start",
    )


def load_coverage(rounds: DataFrame, votes: DataFrame, applications: DataFrame, feed_apps: DataFrame) -> DataFrame:
    """Per stored round: share of reported votes loaded, and of pulled applications loaded, in percent."""
    loaded_votes = votes.groupBy(*ROUND_KEY).agg(F.count(F.lit(1)).alias("loaded_votes"))
    loaded_apps = applications.groupBy(*ROUND_KEY).agg(F.count(F.lit(1)).alias("applications_loaded"))
    pulled = feed_apps.groupBy(*ROUND_KEY).agg(
        F.count_distinct(F.struct("project_key", F.col("id"))).alias("application_feed_rows")
    )
    joined = (
        rounds.select(*ROUND_KEY, "vote_count")
        .join(loaded_votes, ROUND_KEY, "left")
        .join(loaded_apps, ROUND_KEY, "left")
        .join(pulled, ROUND_KEY, "left")
    )
    votes_n = F.coalesce("loaded_votes", F.lit(0))
    apps_n = F.coalesce("applications_loaded", F.lit(0))
    feed_n = F.coalesce("application_feed_rows", F.lit(0))
    return joined.select(
        *ROUND_KEY,
        percent(votes_n, F.col("vote_count")).alias("votes_pct"),
        apps_n.alias("applications_loaded"),
        feed_n.alias("application_feed_rows"),
        percent(apps_n, feed_n).alias("applications_pct"),
    )


def percent(done, total):
    """Percentage rounded half up to two places; null when the total is 0 or null."""
    ratio = done.cast("decimal(38,10)") * F.lit(100) / total.cast("decimal(38,10)")
    return F.when(total.isNotNull() & (total != 0), F.round(ratio, 2).cast("double"))


def load_counts(rounds: DataFrame, applications: DataFrame, votes: DataFrame, wallets: DataFrame) -> DataFrame:
    """Load report at three levels: per chain, per round and overall."""
    per_chain = rounds.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("rounds"), F.count_distinct("program_address").alias("programs")
    ).select(
        F.lit("chain").alias("level"), "chain_id", F.lit(None).cast("string").alias("round_address"),
        "rounds", "programs", F.lit(None).cast("bigint").alias("applications"),
        F.lit(None).cast("bigint").alias("votes"), F.lit(None).cast("bigint").alias("wallets"),
    )
    apps = applications.groupBy(*ROUND_KEY).agg(F.count(F.lit(1)).alias("applications"))
    vts = votes.groupBy(*ROUND_KEY).agg(F.count(F.lit(1)).alias("votes"))
    per_round = rounds.select(*ROUND_KEY).join(apps, ROUND_KEY, "left").join(vts, ROUND_KEY, "left").select(
        F.lit("round").alias("level"), *ROUND_KEY,
        F.lit(None).cast("bigint").alias("rounds"), F.lit(None).cast("bigint").alias("programs"),
        F.coalesce("applications", F.lit(0)).alias("applications"), F.coalesce("votes", F.lit(0)).alias("votes"),
        F.lit(None).cast("bigint").alias("wallets"),
    )
    overall = wallets.agg(F.count(F.lit(1)).alias("wallets")).select(
        F.lit("all").alias("level"), F.lit(None).cast("bigint").alias("chain_id"),
        F.lit(None).cast("string").alias("round_address"), F.lit(None).cast("bigint").alias("rounds"),
        F.lit(None).cast("bigint").alias("programs"), F.lit(None).cast("bigint").alias("applications"),
        F.lit(None).cast("bigint").alias("votes"), "wallets",
    )
    return per_chain.unionByName(per_round).unionByName(overall)


def wallet_page(wallets: DataFrame, after: str = "", n: int = 100) -> DataFrame:
    """Keyset page: the n smallest addresses greater than ``after`` (binary order)."""
    return wallets.filter(F.col("address") > F.lit(after)).orderBy("address").limit(n)


def matching_efficiency(rounds: DataFrame, votes: DataFrame, distributions: DataFrame) -> DataFrame:
    """Per stored round: crowdfunded USD and donors from votes, matched USD from payouts, and the ratios.

    ``match_per_crowd_usd`` is matched USD per crowdfunded USD and
    ``match_per_donor_usd`` matched USD per distinct donor; both are null when
    the round has no match or the divisor is zero.  Both sides are aggregated
    per round before they meet, so a busy round is combined map-side.
    """
    crowd = votes.groupBy(*ROUND_KEY).agg(
        F.count(F.lit(1)).alias("votes"),
        F.count_distinct("voter").alias("donors"),
        F.coalesce(F.sum("amount_usd"), F.lit(0.0)).alias("crowdfund_usd"),
    )
    matched = distributions.groupBy(*ROUND_KEY).agg(F.sum("match_usd").alias("match_usd"))
    joined = rounds.select(*ROUND_KEY).join(crowd, ROUND_KEY, "left").join(matched, ROUND_KEY, "left")
    crowdfund = F.coalesce(F.col("crowdfund_usd"), F.lit(0.0))
    donors = F.coalesce(F.col("donors"), F.lit(0).cast("bigint"))
    return joined.select(
        *ROUND_KEY,
        F.coalesce(F.col("votes"), F.lit(0).cast("bigint")).alias("votes"),
        donors.alias("donors"),
        crowdfund.alias("crowdfund_usd"),
        "match_usd",
        F.try_divide(F.col("match_usd"), F.nullif(crowdfund, F.lit(0.0))).alias("match_per_crowd_usd"),
        F.try_divide(F.col("match_usd"), F.nullif(donors, F.lit(0)).cast("double")).alias("match_per_donor_usd"),
    )


def donor_retention(votes: DataFrame, rounds: DataFrame) -> DataFrame:
    """Per voter and program: rounds given in, first and last round start, and whether the voter came back.

    ``returned`` is true when the voter gave in a round of the same program
    that started later than the first round they gave in.  Rounds without a
    program (the zero address) are left out, as are rounds without a start
    for the comparison.  Votes are reduced to one row per voter and round
    before the join, and the per-voter aggregate is combined map-side.
    """
    voted = votes.select("voter", *ROUND_KEY).distinct()
    programs = rounds.where(F.col("program_address") != ZERO_ADDRESS).select(*ROUND_KEY, "program_address", "round_start")
    joined = voted.join(programs, ROUND_KEY, "inner")
    per_program = joined.groupBy("voter", "program_address").agg(
        F.count(F.lit(1)).alias("rounds"),
        F.min("round_start").alias("first_round_start"),
        F.max("round_start").alias("last_round_start"),
    )
    return per_program.withColumn(
        "returned", F.coalesce(F.col("last_round_start") > F.col("first_round_start"), F.lit(False))
    )


# Reference SQL (DuckDB) of the reports, on top of the curated tables' CTEs.
DONOR_LEADERBOARD_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT voter, sum(amount_usd) AS sum_usd, count(DISTINCT project_key) AS projects,
       count(DISTINCT grant_address) AS recipients, count(DISTINCT (chain_id, round_address)) AS rounds
FROM loaded_votes GROUP BY voter
"""

SELF_DONATIONS_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT chain_id, round_address, tx_hash, project_key, voter, amount_usd FROM loaded_votes WHERE voter = grant_address
"""

TOP_CHAIN_DONATIONS_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY amount_usd DESC NULLS LAST, chain_id, round_address, tx_hash, project_key) AS rank,
           chain_id, round_address, tx_hash, project_key, voter, grant_address, amount_usd
    FROM loaded_votes
    WHERE (chain_id, round_address) IN (SELECT chain_id, round_address FROM round_keys WHERE chain_id = 1)
) WHERE rank <= 10
"""

ROUND_SUMMARY_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT r.chain_id, r.round_address, count(v.voter) AS votes, count(DISTINCT v.voter) AS donors,
       count(DISTINCT v.project_key) AS projects, sum(v.amount_usd) AS usd,
       count(v.voter) - count(v.amount_usd) AS usd_missing
FROM round_keys r LEFT JOIN loaded_votes v ON v.chain_id = r.chain_id AND v.round_address = r.round_address
GROUP BY r.chain_id, r.round_address
"""

ROUND_RECONCILIATION_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT r.chain_id, r.round_address, r.vote_count AS reported_votes, count(v.voter) AS loaded_votes,
       r.unique_contributors AS reported_donors, count(DISTINCT v.voter) AS loaded_donors,
       r.amount_usd AS reported_usd, COALESCE(sum(v.amount_usd), 0) AS loaded_usd,
       r.vote_count - count(v.voter) AS vote_gap, r.amount_usd - COALESCE(sum(v.amount_usd), 0) AS usd_gap
FROM stored_rounds r LEFT JOIN loaded_votes v ON v.chain_id = r.chain_id AND v.round_address = r.round_address
GROUP BY r.chain_id, r.round_address, r.vote_count, r.unique_contributors, r.amount_usd
"""

ROUND_TOP_PROJECTS_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT chain_id, round_address, rank, project_key, usd, donors FROM (
    SELECT *, row_number() OVER (PARTITION BY chain_id, round_address ORDER BY usd DESC, project_key) AS rank
    FROM (SELECT chain_id, round_address, project_key, COALESCE(sum(amount_usd), 0) AS usd,
                 count(DISTINCT voter) AS donors
          FROM loaded_votes GROUP BY chain_id, round_address, project_key)
) WHERE rank <= 10
"""

CHAIN_DAILY_DONATIONS_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT v.chain_id, CAST(g.tx_time AS DATE) AS day, count(*) AS votes, count(DISTINCT v.voter) AS donors,
       sum(v.amount_usd) AS usd
FROM loaded_votes v JOIN vote_gas g USING (chain_id, round_address, tx_hash, project_key)
GROUP BY v.chain_id, CAST(g.tx_time AS DATE)
"""

LATE_DONATIONS_SQL = "WITH " + LOADED_VOTES_SQL + """,
first_pull AS (
    SELECT chain_id, round_address, tx_hash, project_key, min(pulled_at) AS first_pulled
    FROM round_donations GROUP BY ALL
)
SELECT v.chain_id, v.round_address, v.tx_hash, v.project_key, f.first_pulled,
       CAST(floor(epoch_us(f.first_pulled) / 86400000000.0 - epoch_us(r.round_end) / 86400000000.0) AS BIGINT) AS lateness_days
FROM loaded_votes v
JOIN first_pull f USING (chain_id, round_address, tx_hash, project_key)
JOIN stored_rounds r USING (chain_id, round_address)
WHERE r.round_end IS NOT NULL AND f.first_pulled > r.round_end
"""

PROJECT_HISTORY_SQL = "WITH " + LOADED_APPLICATIONS_SQL + """,
per_app AS (
    SELECT a.project_key, count(DISTINCT (a.chain_id, a.round_address)) AS rounds,
           count(DISTINCT CASE WHEN a.status = 'APPROVED' THEN (a.chain_id, a.round_address) END) AS approved,
           count(DISTINCT a.chain_id) AS chains, min(r.round_start) AS first_round_start
    FROM app_last a JOIN stored_rounds r USING (chain_id, round_address) GROUP BY a.project_key
),
raised AS (SELECT project_key, sum(amount_usd) AS usd FROM loaded_votes GROUP BY project_key)
SELECT p.project_key, COALESCE(a.rounds, 0) AS rounds, COALESCE(a.approved, 0) AS approved,
       COALESCE(a.chains, 0) AS chains, COALESCE(r.usd, 0) AS usd, a.first_round_start
FROM known_projects p LEFT JOIN per_app a USING (project_key) LEFT JOIN raised r USING (project_key)
"""

LOAD_COVERAGE_SQL = "WITH " + LOADED_APPLICATIONS_SQL + """,
lv AS (SELECT chain_id, round_address, count(*) AS n FROM loaded_votes GROUP BY ALL),
la AS (SELECT chain_id, round_address, count(*) AS n FROM app_last GROUP BY ALL),
fa AS (SELECT chain_id, round_address, count(DISTINCT (project_key, id)) AS n FROM app_rows GROUP BY ALL)
SELECT r.chain_id, r.round_address,
       CASE WHEN r.vote_count <> 0 THEN round(CAST(COALESCE(lv.n, 0) AS DECIMAL(38, 10)) * 100 / r.vote_count, 2) END::DOUBLE AS votes_pct,
       COALESCE(la.n, 0) AS applications_loaded, COALESCE(fa.n, 0) AS application_feed_rows,
       CASE WHEN COALESCE(fa.n, 0) <> 0 THEN round(CAST(COALESCE(la.n, 0) AS DECIMAL(38, 10)) * 100 / fa.n, 2) END::DOUBLE AS applications_pct
FROM stored_rounds r
LEFT JOIN lv USING (chain_id, round_address) LEFT JOIN la USING (chain_id, round_address)
LEFT JOIN fa USING (chain_id, round_address)
"""

ROUND_CLOSE_FLAGS_SQL = "WITH " + LOADED_VOTES_SQL + """,
as_of AS (SELECT max(pulled_at) AS t FROM round_feed)
SELECT r.chain_id, r.round_address,
       COALESCE(r.applications_end IS NOT NULL AND (SELECT t FROM as_of) > r.applications_end, false) AS applications_closed,
       COALESCE(r.round_end IS NOT NULL AND (SELECT t FROM as_of) > r.round_end
                AND EXISTS (SELECT 1 FROM loaded_votes v WHERE v.chain_id = r.chain_id AND v.round_address = r.round_address),
                false) AS votes_closed,
       false AS scores_closed
FROM stored_rounds r
"""

TOKEN_MIX_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT chain_id, round_address, token, count(*) AS votes,
       CASE WHEN bool_and(regexp_full_match(amount, '[0-9]+')) THEN CAST(sum(TRY_CAST(amount AS HUGEINT)) AS VARCHAR) END
           AS amount,
       sum(amount_usd) AS usd
FROM loaded_votes GROUP BY chain_id, round_address, token
"""

GAS_BY_ROUND_SQL = "WITH " + LOADED_VOTES_SQL + """,
txs AS (SELECT DISTINCT chain_id, round_address, tx_hash, tx_gas, tx_gas_price FROM vote_gas)
SELECT chain_id, round_address, count(tx_gas) AS transactions, sum(tx_gas) AS gas,
       CAST(sum(CAST(tx_gas AS HUGEINT) * tx_gas_price) AS VARCHAR) AS fee_wei,
       count(*) - count(tx_gas) AS unknown
FROM txs GROUP BY chain_id, round_address
"""

LOAD_COUNTS_SQL = "WITH " + LOADED_APPLICATIONS_SQL + """
SELECT 'chain' AS level, chain_id, NULL AS round_address, count(*) AS rounds, count(DISTINCT program_address) AS programs,
       NULL::BIGINT AS applications, NULL::BIGINT AS votes, NULL::BIGINT AS wallets
FROM stored_rounds GROUP BY chain_id
UNION ALL
SELECT 'round', r.chain_id, r.round_address, NULL, NULL,
       (SELECT count(*) FROM app_last a WHERE a.chain_id = r.chain_id AND a.round_address = r.round_address),
       (SELECT count(*) FROM loaded_votes v WHERE v.chain_id = r.chain_id AND v.round_address = r.round_address),
       NULL
FROM stored_rounds r
UNION ALL
SELECT 'all', NULL, NULL, NULL, NULL, NULL, NULL,
       (SELECT count(*) FROM (SELECT voter FROM round_donations UNION
                              SELECT lower(passport.address) FROM score_dump
                              WHERE passport IS NOT NULL AND regexp_full_match(passport.address, '0x[0-9a-fA-F]{40}')
                                AND TRY_CAST(passport.community AS DOUBLE) = 335))
"""

# The first page of the wallet work list with the default size (after '', n = 100).
WALLET_PAGE_SQL = "WITH " + CURRENT_SCORES_SQL + """,
wallets AS (SELECT voter AS address FROM round_donations UNION SELECT address FROM valid_lines)
SELECT address FROM wallets WHERE address > '' ORDER BY address LIMIT 100
"""

DONOR_RETENTION_SQL = "WITH " + LOADED_VOTES_SQL + """
SELECT v.voter, r.program_address, count(*) AS rounds, min(r.round_start) AS first_round_start,
       max(r.round_start) AS last_round_start,
       COALESCE(max(r.round_start) > min(r.round_start), FALSE) AS returned
FROM (SELECT DISTINCT voter, chain_id, round_address FROM loaded_votes) v
JOIN stored_rounds r ON r.chain_id = v.chain_id AND r.round_address = v.round_address
WHERE r.program_address <> '0x0000000000000000000000000000000000000000'
GROUP BY v.voter, r.program_address
"""
