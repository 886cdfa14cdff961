"""Analyst SQL over the curated tables.

The curated tables that a text names are views while it is analysed, and the text
runs through ``spark.sql``, so analysts get the same optimizer as every built-in
report.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# The example question answered when no text is given: votes, donors and USD per chain.
DEFAULT_SQL = """
SELECT r.chain_id,
       COUNT(*)                AS votes,
       COUNT(DISTINCT v.voter) AS donors,
       SUM(v.amount_usd)       AS usd
FROM votes v
JOIN rounds r ON r.chain_id = v.chain_id AND r.round_address = v.round_address
GROUP BY r.chain_id
"""


# Every curated table by the name that analysts use.
TABLES = {
    "rounds": lambda wh: wh.rounds,
    "programs": lambda wh: wh.programs,
    "projects": lambda wh: wh.projects,
    "applications": lambda wh: wh.applications,
    "votes": lambda wh: wh.votes,
    "wallets": lambda wh: wh.wallets,
    "identity_scores": lambda wh: wh.scores(),
    "prices": lambda wh: wh.prices,
    "distributions": lambda wh: wh.distributions,
    "badges": lambda wh: wh.badges,
    "entity_labels": lambda wh: wh.entity_labels,
}


def run_sql(warehouse, text: str | None = None) -> DataFrame:
    """The result of ``text`` over the curated tables it names.

    Views exist only while the text is analysed; the session's own temporary
    views of the same names are there again afterwards.
    """
    spark, text = warehouse.spark, text or DEFAULT_SQL
    named = [name for name in TABLES if re.search(rf"\b{name}\b", text, re.IGNORECASE)]
    temporary = {view.name for view in spark.catalog.listTables() if view.isTemporary}
    own = {name: spark.table(name) for name in named if name in temporary}
    for name in named:
        TABLES[name](warehouse).createOrReplaceTempView(name)
    try:
        return spark.sql(text)
    finally:
        for name in named:
            if name in own:
                own[name].createOrReplaceTempView(name)
            else:
                spark.catalog.dropTempView(name)
