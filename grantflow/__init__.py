"""grantflow: a Spark warehouse for on-chain grant funding data.

Landed feeds of funding rounds, applications, donations, prices, identity
scores, badges and entity labels become curated tables, enrichments and
reports, all as DataFrame plans (see :mod:`grantflow.jobs`).
"""
