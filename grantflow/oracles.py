"""Reference SQL of the jobs that have one, gathered from the plan modules.

Each statement is DuckDB SQL over the landed feeds registered as views under
their own names; the tests compare each job with its statement.  Where a job
returns columns that SQL cannot state the same way (maps), the statement
returns the others and the comparison covers those.
"""

from __future__ import annotations

from grantflow.plans import (
    analytics,
    applications,
    archives,
    distributions,
    quality,
    rounds,
    snapshots,
    valuation,
    votes,
    voting,
    wallets,
)

ORACLE_SQL: dict[str, str] = {
    "load_rounds": rounds.LOAD_ROUNDS_SQL,
    "load_programs": rounds.LOAD_PROGRAMS_SQL,
    "round_block_times": rounds.ROUND_BLOCK_TIMES_SQL,
    "load_votes": votes.LOAD_VOTES_SQL,
    "load_projects": votes.LOAD_PROJECTS_SQL,
    "unknown_project_votes": votes.UNKNOWN_PROJECT_VOTES_SQL,
    "fill_vote_gas": votes.FILL_VOTE_GAS_SQL,
    "pending_votes": votes.PENDING_VOTES_SQL,
    "pending_transactions": votes.PENDING_TRANSACTIONS_SQL,
    "votes_on_chain": votes.VOTES_ON_CHAIN_SQL,
    "badge_work_list": votes.BADGE_WORK_LIST_SQL,
    "load_applications": applications.LOAD_APPLICATIONS_SQL,
    "application_tx": applications.APPLICATION_TX_SQL,
    "github_registry": applications.GITHUB_REGISTRY_SQL,
    "donor_leaderboard": analytics.DONOR_LEADERBOARD_SQL,
    "self_donations": analytics.SELF_DONATIONS_SQL,
    "top_chain_donations": analytics.TOP_CHAIN_DONATIONS_SQL,
    "round_summary": analytics.ROUND_SUMMARY_SQL,
    "round_reconciliation": analytics.ROUND_RECONCILIATION_SQL,
    "round_top_projects": analytics.ROUND_TOP_PROJECTS_SQL,
    "chain_daily_donations": analytics.CHAIN_DAILY_DONATIONS_SQL,
    "late_donations": analytics.LATE_DONATIONS_SQL,
    "project_history": analytics.PROJECT_HISTORY_SQL,
    "load_coverage": analytics.LOAD_COVERAGE_SQL,
    "load_scores": wallets.LOAD_SCORES_SQL,
    "valid_scores": wallets.VALID_SCORES_SQL,
    "load_wallets": wallets.LOAD_WALLETS_SQL,
    "voter_scores": wallets.VOTER_SCORES_SQL,
    "export_tracked_addresses": wallets.EXPORT_TRACKED_ADDRESSES_SQL,
    "load_badges": wallets.LOAD_BADGES_SQL,
    "donor_badges": wallets.DONOR_BADGES_SQL,
    "badge_event_counts": wallets.BADGE_EVENT_COUNTS_SQL,
    "load_entity_labels": wallets.LOAD_ENTITY_LABELS_SQL,
    "labeled_donors": wallets.LABELED_DONORS_SQL,
    "load_prices": distributions.LOAD_PRICES_SQL,
    "latest_distribution_event": distributions.LATEST_DISTRIBUTION_EVENT_SQL,
    "token_metadata": distributions.TOKEN_METADATA_SQL,
    "round_payout_config": distributions.ROUND_PAYOUT_CONFIG_SQL,
    "price_asof": distributions.PRICE_ASOF_SQL,
    "stamp_breakdown": wallets.STAMP_BREAKDOWN_SQL,
    "round_close_flags": analytics.ROUND_CLOSE_FLAGS_SQL,
    "token_mix": analytics.TOKEN_MIX_SQL,
    "gas_by_round": analytics.GAS_BY_ROUND_SQL,
    "load_counts": analytics.LOAD_COUNTS_SQL,
    "orphan_rows": quality.ORPHAN_ROWS_SQL,
    "constraint_violations": quality.CONSTRAINT_VIOLATIONS_SQL,
    "mixed_case_wallets": quality.MIXED_CASE_WALLETS_SQL,
    "chain_names": quality.CHAIN_NAMES_SQL,
    "wallet_page": analytics.WALLET_PAGE_SQL,
    "donor_retention": analytics.DONOR_RETENTION_SQL,
    "scope_rounds": rounds.SCOPE_ROUNDS_SQL,
    "score_snapshots": snapshots.SCORE_SNAPSHOTS_SQL,
    "application_status_history": applications.APPLICATION_STATUS_HISTORY_SQL,
    "quadratic_matching": voting.QUADRATIC_MATCHING_SQL,
    "project_affinity": voting.PROJECT_AFFINITY_SQL,
    "donor_clusters": voting.DONOR_CLUSTERS_SQL,
    "fill_vote_usd": valuation.FILL_VOTE_USD_SQL,
    "donation_rings": archives.DONATION_RINGS_SQL,
    "archive_funding": archives.ARCHIVE_FUNDING_SQL,
    "grantee_funding": archives.GRANTEE_FUNDING_SQL,
}
