"""Repair of stored tables that hold addresses in mixed case.

Addresses are stored in lower case.  Tables filled by other means may hold the
spellings they were given; lower-casing them can leave several rows with one key
(twins), and each table has its rule for which of them counts.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.operators.dedupe import first_per_key
from grantflow.plans.quality import canonicalize
from grantflow.plans.snapshots import SNAPSHOT_KEY
from grantflow.schemas import BADGE_KEY, ENTITY_LABEL_KEY, VOTE_KEY
from grantflow.sources.store import Store

#: Per table its address columns, its key and which of several twins counts.
RULES: dict[str, tuple[list[str], list[str], list[Column | str]]] = {
    "votes": (["round_address", "tx_hash", "project_key", "voter", "grant_address", "token"], VOTE_KEY, ["vote_id"]),
    "scores": (["address"], ["address"], ["last_dump DESC", "score_time DESC", "score DESC"]),
    "badges": (["owner"], BADGE_KEY, ["added_at", "created"]),
    "labels": (["address"], ENTITY_LABEL_KEY, ["added_at", "entity_name"]),
    "snapshots": (["address", "round_address"], SNAPSHOT_KEY, ["score_time"]),
    "wallets": (["address"], ["address"], ["address"]),
}


def merge_twins(table: str, rows: DataFrame) -> DataFrame:
    """``rows`` of a stored table with lower-case addresses and one row per key.

    The first vote, badge, label or snapshot counts, and the latest score; a
    score keeps the earliest ``first_dump`` and the largest ``dumps`` of its twins.
    """
    addresses, keys, order = RULES[table]
    lower = canonicalize(rows, addresses)
    if table == "scores":
        own = "OVER (PARTITION BY address)"
        lower = lower.withColumns({"first_dump": F.expr(f"min(first_dump) {own}"), "dumps": F.expr(f"max(dumps) {own}")})
    columns = [F.col(c.removesuffix(" DESC")).desc() if c.endswith(" DESC") else F.col(c).asc() for c in order]
    return first_per_key(lower, keys, columns)


def repair_addresses(store: Store) -> list[str]:
    """Rewrite the parts of all stored tables that hold mixed-case addresses, in one commit; returns ``table/part`` of each.

    Twins have the same chain, so they lie in the same part.
    """
    run = store.run()
    repaired = []
    for table, (addresses, _, _) in RULES.items():
        for part in store.parts(table):
            rows = store.read(table, None, [part])
            if not rows.where(reduce(or_, [F.col(c) != F.lower(c) for c in addresses])).isEmpty():
                run.replace(table, merge_twins(table, rows), part)
                repaired.append(f"{table}/{part}")
    if repaired:
        run.commit()
    return repaired
