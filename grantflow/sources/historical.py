"""Typed scans of the historical grant tables (earlier grant programs).

These tables come pre-filled from archives (CSV or Parquet) and are read with
explicit schemas; every column but ``id`` may be null.  ``token_quantity`` is
read as text because its 65-digit decimal does not fit Spark's decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from grantflow.session import join_path

S, L, D, T, B = StringType(), LongType(), DoubleType(), TimestampType(), BooleanType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, name != "id") for name, kind in fields])


HISTORICAL_SCHEMAS: dict[str, StructType] = {
    "AlphaMatching": _schema(("id", L), ("round_num", L), ("grant_id", S), ("title", S), ("match_amount_dai", D),
                             ("sub_round_slug", S)),
    "AlphaRoundGranteeAddresses": _schema(("id", L), ("title", S), ("address", S), ("round_name", S),
                                          ("round_address", S)),
    "AlphaRoundsAllDonations": _schema(("id", L), ("title", S), ("round_name", S), ("usd_amount", D),
                                       ("block_time", T), ("donor", S), ("token_quantity", S)),
    "cgrantsContributions": _schema(("id", L), ("voter_address", S), ("grant_id", L), ("created_on", T),
                                    ("amountUSD", D), ("checkout_type", S), ("tx_id", S), ("match", B),
                                    ("token_address", S), ("token_symbol", S), ("amountToken", D),
                                    ("gas_price", D), ("anonymous", B)),
    "cgrantsGrants": _schema(("id", L), ("grantid", L), ("createdon", T), ("name", S), ("slug", S),
                             ("websiteurl", S), ("logo", S), ("payoutaddress", S), ("newgrantid", S),
                             ("twitter", S), ("github", S), ("region", S), ("description", S)),
    "cgrantsMatches": _schema(("id", L), ("round_num", L), ("sub_round_id", L), ("sub_round_slug", S),
                              ("grant_id", L), ("match_amount", D)),
    "cgrantsRoundTimings": _schema(("id", L), ("round_num", L), ("start_date", T), ("end_date", T)),
    "GrantsProgramRoundsOnGrantsStack": _schema(("id", L), ("program", S), ("type", S), ("chain_name", S),
                                                ("chain_id", L), ("round_name", S), ("round_id", S),
                                                ("matching_pool", L), ("starting_time", T)),
    "GrantsByRound": _schema(("id", L), ("round_num", L), ("title", S), ("total_unique_contributors", L),
                             ("total_contributions", L), ("total_crowdfund_amount", D), ("total_match_amount", D),
                             ("total_funding", D), ("themes", S)),
    "OrgName": _schema(("id", L), ("round_num", L), ("title", S), ("total_unique_contributors", L),
                       ("total_contributions", L), ("total_crowdfund_amount", D), ("total_match_amount", D),
                       ("total_funding", D), ("themes", S), ("name", S), ("grantid", L), ("payoutaddress", S),
                       ("github", S), ("substring", S)),
}


def scan_historical(
    spark: SparkSession, folder: str, table: str, fmt: str = "csv", multi_line: bool = False
) -> DataFrame:
    """Scan ``<folder>/<table>`` (CSV with a header, or Parquet) with the table's declared schema.

    Malformed CSV values become null instead of failing the scan; a row
    without an ``id`` is dropped, as ``id`` is the only required column.
    ``multi_line`` admits quoted values that span lines; Spark then reads each
    CSV file in one task, so it is off unless an archive needs it.
    """
    schema = HISTORICAL_SCHEMAS[table]
    location = join_path(folder, table)
    if fmt == "csv":
        df = (
            spark.read.schema(schema)
            .option("header", True)
            .option("mode", "PERMISSIVE")
            .option("escape", '"')
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS][XXX]")
            .option("multiLine", multi_line)
            .csv(location)
        )
    else:
        df = spark.read.schema(schema).parquet(location)
    return df.where(df["id"].isNotNull())
