"""The daily chain refresh: rounds, distributions, applications, votes and gas.

One run loads a chain (or one round of it) from the landed feeds and merges it
into the stored tables (:mod:`grantflow.sources.store`).  The tables of a chain are
parts of their own, so other chains are neither read nor written, and all tables
change together when the run commits.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.operators.dedupe import first_per_key
from grantflow.operators.merge import merge_columns, merge_keep_first, merge_overwrite, only_new
from grantflow.plans import applications as app_plans
from grantflow.plans import rounds as round_plans
from grantflow.plans import votes as vote_plans
from grantflow.schemas import APPLICATION_KEY, DISTRIBUTION_KEY, ROUND_KEY, VOTE_KEY
from grantflow.sources.store import Store

#: Tables with a part for every chain, and dimensions that only ever grow.
CHAIN_TABLES = ["rounds", "round_flags", "round_rejects", "distributions", "applications", "votes", "vote_rejects"]
DIMENSIONS = ["programs", "projects", "wallets"]


def refresh_chain(warehouse, store: Store, chain_id: int = 1, round_address: str | None = None, as_of=None) -> DataFrame:
    """Refresh one chain (or round) in ``store`` and return the rows that each table then has for it.

    ``round_rejects`` holds the pulled rounds of the chain whose id is no address.
    Programs, projects and wallets are shared by all chains and counted whole.
    """
    scope = round_plans.scope_rounds(warehouse.round_keys, chain_id, round_address)
    part = str(int(chain_id))
    run = store.run()

    def stored(table: str, rows: DataFrame) -> DataFrame:
        return store.read(table, rows.schema, [part])

    # The later state of a round wins, so an older landing changes nothing.
    rounds = warehouse.rounds.join(scope, ROUND_KEY, "left_semi")
    both = stored("rounds", rounds).withColumn("_new", F.lit(0)).unionByName(rounds.withColumn("_new", F.lit(1)))
    latest = [F.col("updated_block").desc_nulls_last(), F.desc("_new")]
    rounds = run.replace("rounds", first_per_key(both, ROUND_KEY, latest).drop("_new"), part)
    rejects = round_plans.round_rejects(warehouse.feeds.round_feed).where(F.col("chainId") == F.lit(chain_id).cast("bigint"))
    run.replace("round_rejects", stored("round_rejects", rejects).unionByName(rejects).distinct(), part)

    distributions = warehouse.distributions.join(scope, ROUND_KEY, "left_semi")
    run.replace("distributions", merge_overwrite(
        stored("distributions", distributions), distributions, DISTRIBUTION_KEY, [F.col("payout_index").desc()],
        keep_if_null=["match_usd", "original_match_usd"]), part)

    # What was read from the first metadata stays; later pulls refresh the status, the totals and the metadata text.
    applications = warehouse.applications_full.select(*app_plans.APPLICATION_COLUMNS, "metadata").join(
        scope, ROUND_KEY, "left_semi")
    applications = run.replace("applications", merge_columns(
        stored("applications", applications), applications, APPLICATION_KEY, [F.lit(1)], [F.lit(1)],
        app_plans.REFRESHED_COLUMNS), part)

    # Projects of earlier runs are known too, and donations rejected then are tried again.
    projects = warehouse.projects.unionByName(applications.select("project_key")).distinct()
    known = projects.unionByName(store.read("projects", projects.schema)).distinct()
    donations = warehouse.donations.join(scope, ROUND_KEY, "left_semi")
    donations = donations.unionByName(stored("vote_rejects", donations))
    run.replace("vote_rejects", vote_plans.unknown_project_votes(donations, known), part)
    votes = vote_plans.load_votes(donations, known).select(*vote_plans.VOTE_COLUMNS).withColumns(
        {"tx_gas_price": F.lit(None).cast("bigint"), "tx_gas": F.lit(None).cast("bigint"),
         "tx_time": F.lit(None).cast("timestamp")}
    )
    votes = merge_keep_first(stored("votes", votes), votes, VOTE_KEY, [F.col("vote_id").asc()])
    votes = run.replace("votes", vote_plans.fill_vote_gas(votes, warehouse.feeds.chain_txs, warehouse.feeds.block_times), part)

    # The flags are computed from the written rounds and votes, so no plan is evaluated a second time.
    when = warehouse.load_time() if as_of is None else as_of
    flags = round_plans.close_flags(rounds, votes, when)
    run.replace("round_flags", round_plans.close_flags(rounds, votes, when, stored("round_flags", flags)), part)

    dimensions = {
        "programs": rounds.select("program_address").distinct(),
        "projects": applications.select("project_key").distinct(),
        "wallets": donations.select(F.col("voter").alias("address")).distinct(),
    }
    for name, rows in dimensions.items():
        run.append(name, only_new(store.read(name, rows.schema), rows, rows.columns))
    run.commit()

    counts = [store.read(name, "chain_id bigint", None if name in DIMENSIONS else [part]).agg(F.count("*").alias("rows"))
              .select(F.lit(name).alias("table"), "rows") for name in [*CHAIN_TABLES, *DIMENSIONS]]
    return reduce(DataFrame.unionByName, counts)
