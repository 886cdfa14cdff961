"""Named jobs: each takes a Spark session and a landing folder and returns a DataFrame.

These are the user-facing entry points.  Each one builds the curated tables it
needs from the landed feeds (:class:`grantflow.warehouse.Warehouse`) and
applies one plan.  Parameters have defaults so every job runs as is; pass
them to scope a run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.functions.checksum import checksum_addresses as add_checksums
from grantflow.plans import analytics, archives, quality, valuation, voting
from grantflow.plans import applications as app_plans
from grantflow.plans import distributions as dist_plans
from grantflow.plans import rounds as round_plans
from grantflow.plans import snapshots as snapshot_plans
from grantflow.plans import votes as vote_plans
from grantflow.plans import wallet_refresh
from grantflow.plans import wallets as wallet_plans
from grantflow.plans.repair import repair_addresses
from grantflow.schemas import APPLICATION_KEY, ROUND_KEY, VOTE_KEY
from grantflow.session import work_folder
from grantflow.sources.store import Store
from grantflow.warehouse import Warehouse

#: The landed archives of the earlier grant programs.
ARCHIVES = ["archive_contributions", "archive_grants", "archive_matches", "archive_round_timings"]

# --- loads of curated tables -----------------------------------------------------


def load_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Curated rounds: latest pull per round, parsed periods, block times."""
    return Warehouse(spark, folder).rounds


def load_programs(spark: SparkSession, folder: str) -> DataFrame:
    """Program dimension of the curated rounds, the zero address included."""
    return Warehouse(spark, folder).programs


def load_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Curated applications with project fields and the filing transaction."""
    return Warehouse(spark, folder).applications


def load_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Project dimension: every project that filed to a stored round."""
    return Warehouse(spark, folder).projects


def load_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Curated votes: first arrival per vote key, known projects only."""
    return Warehouse(spark, folder).votes


def load_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Wallet dimension: donors of stored rounds and valid score holders."""
    return Warehouse(spark, folder).wallets


def load_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Typed price series, one price per chain, token and block."""
    return Warehouse(spark, folder).prices


def load_scores(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Current identity score per wallet (community 335)."""
    wh = Warehouse(spark, folder)
    return wh.scores(as_of=_time(as_of)).select("address", "score", "threshold", "score_time", "updated_at", "stamps")


def load_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Matching payouts with exact amounts and USD at the publication price."""
    return Warehouse(spark, folder).distributions


def load_badges(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance badges of every voter."""
    return Warehouse(spark, folder).badges


def load_entity_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Entity labels of every stored wallet."""
    return Warehouse(spark, folder).entity_labels


# --- reports ------------------------------------------------------------------------


def donor_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Per voter: USD donated and distinct projects, recipients and rounds, largest first."""
    return analytics.donor_leaderboard(Warehouse(spark, folder).votes_with("voter", "grant_address", "amount_usd"))


def self_donations(spark: SparkSession, folder: str) -> DataFrame:
    """Votes whose donor is the recipient."""
    return analytics.self_donations(Warehouse(spark, folder).votes_with("voter", "grant_address", "amount_usd"))


def github_registry(
    spark: SparkSession, folder: str, exclude: Sequence[str] = analytics.DEFAULT_REGISTRY_EXCLUDE
) -> DataFrame:
    """Approved applications with contributors and a code-host link."""
    return analytics.github_registry(Warehouse(spark, folder).applications_core, exclude)


def top_chain_donations(spark: SparkSession, folder: str, chain_id: int = 1, k: int = 10) -> DataFrame:
    """The k largest single votes on a chain."""
    wh = Warehouse(spark, folder)
    votes = wh.votes_with("voter", "grant_address", "amount_usd")
    return analytics.top_chain_donations(vote_plans.votes_on_chain(votes, wh.round_keys, chain_id), k)


def votes_on_chain(spark: SparkSession, folder: str, chain_id: int = 1) -> DataFrame:
    """Votes whose round is a stored round of the chain."""
    wh = Warehouse(spark, folder)
    votes = wh.votes_with("voter", "grant_address", "amount_usd")
    return vote_plans.votes_on_chain(votes, wh.round_keys, chain_id).select(
        *VOTE_KEY, "voter", "grant_address", "amount_usd"
    )


def round_summary(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return analytics.round_summary(wh.stored_round_keys, wh.votes_with("voter", "amount_usd"))


def round_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    rounds = wh.rounds_core
    return analytics.round_reconciliation(rounds, wh.votes_with("voter", "amount_usd"))


def project_funding(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return analytics.project_funding(wh.applications_core, wh.votes_with("voter", "amount_usd"), wh.distributions)


def round_top_projects(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return analytics.round_top_projects(Warehouse(spark, folder).votes_with("voter", "amount_usd"), k)


def chain_daily_donations(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.chain_daily_donations(Warehouse(spark, folder).vote_tx_with("voter", "amount_usd"))


def token_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.token_mix(Warehouse(spark, folder).votes_with("token", "amount", "amount_usd"))


def fill_vote_gas(spark: SparkSession, folder: str) -> DataFrame:
    """Gas price, gas limit and time of every loaded vote."""
    return Warehouse(spark, folder).vote_tx_with().select(*VOTE_KEY, "tx_gas_price", "tx_gas", "tx_time")


def pending_votes(spark: SparkSession, folder: str, chain_id: int = 1) -> DataFrame:
    wh = Warehouse(spark, folder)
    return vote_plans.pending_votes(wh.vote_tx_with(), chain_id).select(*VOTE_KEY, "block_number")


def pending_transactions(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return vote_plans.pending_transactions(vote_plans.pending_votes(wh.vote_tx_with()))


def round_close_flags(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Sticky closed flags of every stored round as of a time (default: the latest pull)."""
    wh = Warehouse(spark, folder)
    when = wh.load_time() if as_of is None else _time(as_of)
    return round_plans.close_flags(wh.rounds_core, wh.votes_with(), when)


def round_block_times(spark: SparkSession, folder: str) -> DataFrame:
    return round_plans.round_block_times(Warehouse(spark, folder).rounds)


def application_tx(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return wh.applications.select(*APPLICATION_KEY, "tx_hash", "tx_gas_price", "tx_gas")


def round_payout_config(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).payout_config.select(
        *ROUND_KEY, "payout_contract", "pointer", "token", "has_document"
    )


def latest_distribution_event(spark: SparkSession, folder: str) -> DataFrame:
    return dist_plans.latest_distribution_event(Warehouse(spark, folder).feeds.chain_logs)


def price_asof(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).priced_config.select(
        *ROUND_KEY, "token", "pricing_block", "price_block", "price_usd"
    )


def token_metadata(spark: SparkSession, folder: str) -> DataFrame:
    return dist_plans.token_metadata(Warehouse(spark, folder).feeds.payout_state)


def wide_amounts(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return dist_plans.wide_amounts(wh.payout_config, wh.feeds.distribution_docs)


def match_share_check(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return analytics.match_share_check(wh.distributions, wh.applications_core)


def round_match_totals(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    rounds = wh.rounds_core
    return analytics.round_match_totals(wh.distributions, rounds)


def export_tracked_addresses(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write the tracked-address export as one CSV file with a header and return what was written."""
    from grantflow.sources.sinks import export_csv

    wh = Warehouse(spark, folder)
    tracked = analytics.tracked_addresses(wh.votes_with("voter"), wh.scores())
    target = target or work_folder(spark, "tracked-addresses")
    return export_csv(spark, tracked, target)


def voter_scores(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return analytics.voter_scores(wh.votes_with("voter", "amount_usd"), wh.scores())


def donor_badges(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return analytics.donor_badges(wh.votes_with("voter"), wh.badges)


def labeled_donors(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return analytics.labeled_donors(wh.votes_with("voter", "amount_usd"), wh.entity_labels)


def gas_by_round(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.gas_by_round(Warehouse(spark, folder).vote_tx_with())


def stamp_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.stamp_breakdown(Warehouse(spark, folder).scores())


def badge_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return analytics.badge_event_counts(wh.badges, wh.votes_with("voter", "amount_usd"))


def project_history(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    rounds = wh.rounds_core
    return analytics.project_history(wh.applications_core, wh.votes_with("amount_usd"), rounds)


def late_donations(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    rounds = wh.rounds_core
    return analytics.late_donations(wh.votes_with("pulled_at"), rounds)


def matching_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored round: matched USD per crowdfunded USD and per donor."""
    wh = Warehouse(spark, folder)
    return analytics.matching_efficiency(wh.stored_round_keys, wh.votes_with("voter", "amount_usd"), wh.distributions)


def donor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Per voter and program: rounds given in and whether the voter returned in a later round."""
    wh = Warehouse(spark, folder)
    return analytics.donor_retention(wh.votes_with("voter"), wh.rounds_core)


def application_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """How the status of every application changed over the pulls."""
    return app_plans.status_history(Warehouse(spark, folder).application_rows)


def quadratic_matching(spark: SparkSession, folder: str) -> DataFrame:
    """How quadratic funding would split each round's matching pool among its projects."""
    wh = Warehouse(spark, folder)
    return voting.quadratic_matching(wh.votes_with("voter", "amount_usd"), wh.rounds_core)


def donor_clusters(spark: SparkSession, folder: str, min_projects: int = voting.MIN_PROJECTS) -> DataFrame:
    """Groups of wallets that vote alike, a sign of one person behind many wallets."""
    return voting.donor_clusters(Warehouse(spark, folder).votes_with("voter"), min_projects)


def project_affinity(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """For every project the k projects whose donors overlap most with its own."""
    return voting.project_affinity(Warehouse(spark, folder).votes_with("voter"), k)


def fill_vote_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Votes with their USD value, worked out from token prices where the indexer gave none."""
    wh = Warehouse(spark, folder)
    votes = wh.votes_with("block_number", "token", "amount", "amount_usd")
    return valuation.fill_vote_usd(votes, wh.prices, wh.feeds.payout_state)


def load_historical(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scans of the archives of the earlier grant programs, with what each of them holds."""
    feeds = Warehouse(spark, folder).feeds
    return archives.archive_counts({name: feeds.read(name) for name in ARCHIVES})


def archive_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Funding of every grant and round of the earlier programs."""
    return archives.archive_funding(*[Warehouse(spark, folder).feeds.read(name) for name in ARCHIVES])


def donation_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Circular donations: wallets whose gifts come back to them within one round."""
    wh = Warehouse(spark, folder)
    contributions, grants, _, timings = [wh.feeds.read(name) for name in ARCHIVES]
    return archives.donation_rings(wh.votes_with("voter", "grant_address", "amount_usd"), contributions, grants, timings)


def grantee_funding(spark: SparkSession, folder: str) -> DataFrame:
    """Archived grants and current projects by grantee, with what each grantee raised over all programs."""
    wh = Warehouse(spark, folder)
    grants, contributions = wh.feeds.read("archive_grants"), wh.feeds.read("archive_contributions")
    return archives.grantee_funding(grants, contributions, wh.applications_core, wh.votes_with("amount_usd"))


def load_coverage(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    rounds = wh.rounds_core
    return analytics.load_coverage(rounds, wh.votes_with(), wh.applications_core, wh.application_rows)


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    rounds = wh.rounds_core
    return analytics.load_counts(rounds, wh.applications_core, wh.votes_with(), wh.wallets)


def wallet_page(spark: SparkSession, folder: str, after: str = "", n: int = 100) -> DataFrame:
    return analytics.wallet_page(Warehouse(spark, folder).wallets, after, n)


def badge_work_list(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).voters


def unknown_project_votes(spark: SparkSession, folder: str) -> DataFrame:
    return Warehouse(spark, folder).vote_rejects.select(*VOTE_KEY, "vote_id", "voter", "amount_usd")


def valid_scores(spark: SparkSession, folder: str) -> DataFrame:
    return wallet_plans.valid_scores(Warehouse(spark, folder).feeds.score_dump).select(
        "line_no", "dump_date", "address"
    )


def scope_rounds(spark: SparkSession, folder: str, chain_id: int = 1, round_address: str | None = None) -> DataFrame:
    return round_plans.scope_rounds(Warehouse(spark, folder).round_keys, chain_id, round_address)


def score_snapshots(
    spark: SparkSession,
    folder: str,
    rounds: Sequence[tuple[int, str]] | None = None,
    as_of=None,
    root: str | None = None,
) -> DataFrame:
    """Scores frozen for the listed rounds (default: the round that closed last by ``as_of``), once per wallet and round.

    Snapshots stored below ``root`` by earlier runs stay as they are; the listed rounds are closed for scores.
    """
    wh = Warehouse(spark, folder)
    when = wh.dump_time() if as_of is None else _time(as_of)
    if rounds is None:
        rounds = snapshot_plans.last_closed_round(wh.rounds_core, when)
    scores = wh.scores(as_of=when, dumps_until=when)
    fresh = snapshot_plans.score_snapshots(scores, rounds, wh.round_keys)
    listed = snapshot_plans.listed_rounds(rounds, wh.round_keys)
    return snapshot_plans.store_snapshots(_store(spark, root, "snapshots"), fresh, listed)


# --- audits ---------------------------------------------------------------------------


def mixed_case_wallets(spark: SparkSession, folder: str) -> DataFrame:
    return quality.mixed_case_wallets(Warehouse(spark, folder).feeds.donation_feed)


def canonicalize_addresses(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Spellings of every address in the feeds; tables stored below ``root`` are first rewritten in lower case."""
    if root is not None:
        repair_addresses(Store(spark, root))
    feeds = Warehouse(spark, folder).feeds
    return quality.address_spellings(feeds.donation_feed, feeds.score_dump)


def chain_names(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Warehouse(spark, folder).feeds
    ids = (
        feeds.round_feed.select(F.col("chainId").alias("chain_id"))
        .unionByName(feeds.donation_feed.select(F.col("chainId").alias("chain_id")))
        .unionByName(feeds.price_feed.select(F.col("chainId").alias("chain_id")))
        .where(F.col("chain_id").isNotNull())
    )
    return quality.chain_names(spark, ids)


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    feeds = Warehouse(spark, folder).feeds
    return quality.constraint_violations(
        feeds.round_feed, feeds.application_feed, feeds.donation_feed, feeds.score_dump
    )


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Broken references between raw feeds and the curated parents they point to."""
    wh = Warehouse(spark, folder)
    feeds = wh.feeds

    def round_key(chain: str, address: str):
        return F.concat(F.col(chain).cast("string"), F.lit(":"), F.lower(address))

    wallet, stored_round = F.lower("address"), round_key("chain_id", "round_address")
    children = [
        quality.references(feeds.donation_feed, {
            "donation_round": round_key("chainId", "roundId"), "donation_project": F.lower("projectId")}),
        quality.references(feeds.application_feed, {"application_round": round_key("chainId", "roundId")}),
        quality.references(feeds.badge_payloads, {"badge_wallet": wallet}),
        quality.references(feeds.label_payloads, {"label_wallet": wallet}),
        quality.references(feeds.payout_state, {
            "payout_round": stored_round, "document_pointer": F.nullif(F.col("pointer"), F.lit(""))}),
    ]
    parents = [
        quality.references(wh.round_keys, dict.fromkeys(["donation_round", "application_round", "payout_round"], stored_round)),
        quality.references(wh.projects, {"donation_project": F.col("project_key")}),
        quality.references(wh.wallets, dict.fromkeys(["badge_wallet", "label_wallet"], wallet)),
        quality.references(feeds.distribution_docs, {"document_pointer": F.col("pointer")}),
    ]
    relations = ["donation_round", "donation_project", "application_round", "badge_wallet", "label_wallet", "payout_round",
                 "document_pointer"]
    return quality.orphans(children, parents, relations)


def checksum_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """EIP-55 display form of every program and badge-owner address."""
    wh = Warehouse(spark, folder)
    owners = wh.feeds.badge_payloads.select(F.explode("response").alias("item")).select(
        F.lower("item.owner").alias("address")
    )
    addresses = wh.programs.select(F.col("program_address").alias("address")).unionByName(owners)
    addresses = addresses.where(F.col("address").isNotNull()).distinct()
    return add_checksums(addresses, "address", "checksummed")


def adhoc_sql(spark: SparkSession, folder: str, text: str | None = None) -> DataFrame:
    """Run analyst SQL over the curated tables (registered as temporary views)."""
    from grantflow.plans.adhoc import run_sql

    return run_sql(Warehouse(spark, folder), text)


def refresh_chain(
    spark: SparkSession, folder: str, chain_id: int = 1, round_address: str | None = None, root: str | None = None
) -> DataFrame:
    """Daily refresh of one chain (or round) in the tables stored below ``root``; returns rows per table."""
    from grantflow.plans.refresh import refresh_chain as run_refresh

    return run_refresh(Warehouse(spark, folder), _store(spark, root, "refresh-chain"), chain_id, round_address)


def refresh_scores(spark: SparkSession, folder: str, root: str | None = None, export: str | None = None) -> DataFrame:
    """Merge every new score dump into the scores stored below ``root``, then export the tracked addresses.

    The export is one CSV file in the folder ``export`` (default: a new one in the shared work folder).
    """
    from grantflow.sources.sinks import export_csv

    wh = Warehouse(spark, folder)
    scores = wallet_refresh.refresh_scores(wh.feeds.score_dump, _store(spark, root, "refresh-scores"), wh.community)
    tracked = analytics.tracked_addresses(wh.votes_with("voter"), scores)
    export_csv(spark, tracked, export or work_folder(spark, "tracked-addresses"))
    return scores.drop("stamps")


def refresh_badges(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Add the new attendance badges of all voters to those stored below ``root``."""
    wh = Warehouse(spark, folder)
    return wallet_refresh.refresh_badges(wh.feeds.badge_payloads, wh.voters, _store(spark, root, "refresh-badges"))


def refresh_entity_labels(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Add the new entity labels of all wallets to those stored below ``root``."""
    wh = Warehouse(spark, folder)
    return wallet_refresh.refresh_labels(wh.feeds.label_payloads, wh.wallets, _store(spark, root, "refresh-labels"))


def _store(spark: SparkSession, root: str | None, purpose: str) -> Store:
    """The stored tables below ``root``; new ones in the shared work folder if none is given."""
    return Store(spark, root or work_folder(spark, purpose))


def _time(value):
    if value is None or hasattr(value, "_jc"):
        return value
    return F.lit(value).cast("timestamp")

