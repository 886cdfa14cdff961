"""The curated warehouse as lazily built DataFrame plans over one landing folder.

``Warehouse(spark, folder)`` reads the landed feeds of ``folder`` and exposes
the curated tables (rounds, applications, votes, distributions, scores, ...)
as DataFrames.  Nothing runs until an action; each table is defined once and
shared by every report that uses it, so Catalyst sees one plan per report and
can prune columns and push filters down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.plans import applications as app_plans
from grantflow.plans import distributions as dist_plans
from grantflow.plans import rounds as round_plans
from grantflow.plans import votes as vote_plans
from grantflow.plans import wallets as wallet_plans
from grantflow.sources.feeds import Feeds


class Warehouse:
    """Curated tables derived from one landing folder."""

    def __init__(self, spark: SparkSession, folder: str, community: int = wallet_plans.DEFAULT_COMMUNITY):
        self.spark = spark
        self.folder = folder
        self.feeds = Feeds(spark, folder)
        self.community = community

    # --- times ---------------------------------------------------------------

    def load_time(self) -> Column:
        """Default "now" of a chain load: the latest pull time of the round feed (a scalar subquery)."""
        return self.feeds.round_feed.select(F.max("pulled_at")).scalar()

    def dump_time(self) -> Column:
        """Default "now" of a score load: midnight UTC of the latest dump date (a scalar subquery)."""
        return self.feeds.score_dump.select(
            F.timestamp_seconds(F.unix_date(F.max("dump_date")).cast("bigint") * 86400)
        ).scalar()

    # --- rounds and dimensions -------------------------------------------------

    @cached_property
    def round_keys(self) -> DataFrame:
        return round_plans.round_keys(self.feeds.round_feed)

    @cached_property
    def stored_round_keys(self) -> DataFrame:
        return round_plans.stored_round_keys(self.feeds.round_feed)

    @cached_property
    def rounds_full(self) -> DataFrame:
        return round_plans.load_rounds(self.feeds.round_feed, self.feeds.block_times)

    @cached_property
    def rounds_core(self) -> DataFrame:
        """Current round records without the block-time lookups (for reports that need no block times)."""
        return round_plans.normalize_rounds(round_plans.current_round_records(self.feeds.round_feed))

    @cached_property
    def rounds(self) -> DataFrame:
        return self.rounds_full.select(*round_plans.ROUND_COLUMNS)

    @cached_property
    def programs(self) -> DataFrame:
        return round_plans.distinct_programs(self.rounds_core)

    @cached_property
    def projects(self) -> DataFrame:
        return app_plans.distinct_projects(self.feeds.application_feed, self.round_keys)

    @cached_property
    def application_rows(self) -> DataFrame:
        return app_plans.keyed_application_rows(self.feeds.application_feed, self.round_keys)

    @cached_property
    def applications_full(self) -> DataFrame:
        return app_plans.load_applications(
            self.feeds.application_feed, self.round_keys, self.feeds.chain_logs, self.feeds.chain_txs
        )

    @cached_property
    def applications(self) -> DataFrame:
        return self.applications_full.select(*app_plans.APPLICATION_COLUMNS)

    @cached_property
    def applications_core(self) -> DataFrame:
        """Applications without the filing-transaction lookup (for reports that do not need it)."""
        return app_plans.normalize_applications(self.application_rows)

    # --- votes -----------------------------------------------------------------

    @cached_property
    def donations(self) -> DataFrame:
        return vote_plans.donations_of_rounds(self.feeds.donation_feed, self.round_keys)

    @cached_property
    def votes_full(self) -> DataFrame:
        return vote_plans.load_votes(self.donations, self.projects)

    @cached_property
    def votes(self) -> DataFrame:
        return self.votes_full.select(*vote_plans.VOTE_COLUMNS)

    def votes_with(self, *columns: str) -> DataFrame:
        """Curated votes holding only the key, ``vote_id`` and ``columns``.

        Which of several tied copies wins is decided on all columns, so every
        report sees the same votes.
        """
        return self.votes_full.select(*vote_plans.VOTE_KEY, "vote_id", *columns)

    @cached_property
    def vote_rejects(self) -> DataFrame:
        return vote_plans.unknown_project_votes(self.donations, self.projects)

    @cached_property
    def vote_tx(self) -> DataFrame:
        return vote_plans.vote_tx_metadata(self.votes, self.feeds.chain_txs, self.feeds.block_times)

    def vote_tx_with(self, *columns: str) -> DataFrame:
        """Votes holding the key, block and ``columns``, with gas and time looked up (a pruned :attr:`vote_tx`)."""
        return vote_plans.vote_tx_metadata(
            self.votes_with("block_number", *columns), self.feeds.chain_txs, self.feeds.block_times
        )

    @cached_property
    def enriched_votes(self) -> DataFrame:
        """Votes with gas price, gas limit and time filled in (one pass over the votes)."""
        return self.vote_tx

    # --- wallets -----------------------------------------------------------------

    @cached_property
    def wallets(self) -> DataFrame:
        return wallet_plans.wallet_universe(self.donations, self.feeds.score_dump, self.community)

    @cached_property
    def voters(self) -> DataFrame:
        return wallet_plans.distinct_voters(self.votes_with("voter"))

    def scores(self, as_of: Column | None = None, dumps_until: Column | None = None) -> DataFrame:
        dump = self.feeds.score_dump
        if dumps_until is not None:
            dump = dump.filter(F.timestamp_seconds(F.unix_date("dump_date").cast("bigint") * 86400) <= dumps_until)
        as_of = self.dump_time() if as_of is None else as_of
        return wallet_plans.load_scores(dump, as_of, self.community)

    @cached_property
    def badges(self) -> DataFrame:
        return wallet_plans.load_badges(self.feeds.badge_payloads, self.voters)

    @cached_property
    def entity_labels(self) -> DataFrame:
        return wallet_plans.load_entity_labels(self.feeds.label_payloads, self.wallets)

    # --- distributions and prices ---------------------------------------------------

    @cached_property
    def prices(self) -> DataFrame:
        return dist_plans.load_prices(self.feeds.price_feed)

    @cached_property
    def payout_config(self) -> DataFrame:
        return dist_plans.round_payout_config(self.round_keys, self.feeds.payout_state, self.feeds.distribution_docs)

    @cached_property
    def priced_config(self) -> DataFrame:
        return dist_plans.price_asof(self.payout_config, self.feeds.chain_logs, self.prices)

    @cached_property
    def distributions(self) -> DataFrame:
        return dist_plans.load_distributions(self.priced_config, self.feeds.distribution_docs)
