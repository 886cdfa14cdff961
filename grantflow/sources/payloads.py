"""Readers for raw JSON payloads as the indexer and wallet services return them.

Each reader scans landed JSON files with an explicit nested schema (never
inferred), flattens the nesting with ``posexplode`` and returns the feed shape
of :mod:`grantflow.schemas`, so the warehouse can load JSON landings and
Parquet landings alike.  The pull time of a payload is its file's
modification time, taken from Spark's ``_metadata`` column; the position of a
record in its file is kept for ordering.

Payload shapes:

* rounds: ``{"rounds": [round, ...]}``
* applications: ``{"round": {"applications": [application, ...]}}``
* donations: ``{"round": {"donations": [donation, ...]}}``
* prices: ``{"prices": [price, ...]}``
* score dumps: one JSON object per line, stamps as an object (stamp -> score)
* distribution documents: one JSON document per file, named by its pointer
* badges and labels: one JSON object per line with ``address``, ``response`` and ``fetched_at``;
  label responses are objects keyed by chain
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType, TimestampType

from grantflow import schemas


def _without(schema: StructType, *names: str) -> StructType:
    return StructType([f for f in schema.fields if f.name not in names])


def _records(spark: SparkSession, path: str, schema: StructType, array_path: str, record: StructType) -> DataFrame:
    df = spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)
    items = df.select(
        F.col("_metadata.file_modification_time").alias("pulled_at"),
        F.col("_metadata.file_name").alias("source_file"),
        F.posexplode(array_path).alias("position", "record"),
    )
    return items.select(*[F.col(f"record.{f.name}").alias(f.name) for f in record.fields],
                        "pulled_at", "source_file", "position")


def scan_round_payloads(spark: SparkSession, path: str) -> DataFrame:
    record = _without(schemas.ROUND_FEED, "pulled_at")
    schema = StructType([StructField("rounds", ArrayType(record))])
    return _records(spark, path, schema, "rounds", record)


def scan_application_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Applications of one round per file; a null round gives no rows."""
    record = _without(schemas.APPLICATION_FEED, "pulled_at")
    schema = StructType([StructField("round", StructType([StructField("applications", ArrayType(record))]))])
    return _records(spark, path, schema, "round.applications", record)


def scan_donation_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Donations of one round per file; a null round gives no rows."""
    record = _without(schemas.DONATION_FEED, "pulled_at")
    schema = StructType([StructField("round", StructType([StructField("donations", ArrayType(record))]))])
    return _records(spark, path, schema, "round.donations", record)


def scan_price_payloads(spark: SparkSession, path: str) -> DataFrame:
    record = _without(schemas.PRICE_FEED, "timestamp")
    schema = StructType([StructField("prices", ArrayType(record))])
    return _records(spark, path, schema, "prices", record).withColumnRenamed("pulled_at", "timestamp")


SCORE_LINE = StructType(
    [
        StructField("passport", StructType([StructField("address", StringType()),
                                            StructField("community", StringType())])),
        StructField("score", StringType()),
        StructField("last_score_timestamp", StringType()),
        StructField("evidence", StructType([StructField("rawScore", StringType()),
                                            StructField("threshold", StringType())])),
        StructField("stamp_scores", MapType(StringType(), StringType())),
        StructField("line_no", schemas.SCORE_DUMP["line_no"].dataType),
    ]
)


def scan_score_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Score-dump lines in the ``score_dump`` shape, and the lines that did not parse (with their text).

    Lines are read as text and parsed with ``from_json``, so a malformed line
    keeps its raw text for the quarantine.  The dump date is the file's
    modification date; ``line_no`` is kept when the dump carries one.  Stamps
    (an object per line) become name/score pairs.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.to_date(F.col("_metadata.file_modification_time")).alias("dump_date")
    ).filter(F.trim("line") != "")
    parsed = lines.withColumn("p", F.from_json("line", SCORE_LINE, {"mode": "PERMISSIVE"}))
    fields = [F.col(f"p.{f.name}").isNotNull() for f in SCORE_LINE.fields]
    parsed_any = fields[0]
    for field in fields[1:]:
        parsed_any = parsed_any | field
    ok = F.coalesce(parsed_any, F.lit(False))
    bad = parsed.filter(~ok).select("dump_date", "line")
    good = parsed.filter(ok).select(
        "dump_date",
        "p.line_no",
        "p.passport",
        "p.score",
        "p.last_score_timestamp",
        "p.evidence",
        F.transform(F.map_entries(F.coalesce("p.stamp_scores", F.create_map().cast("map<string,string>"))),
                    lambda e: F.struct(e["key"].alias("stamp"), e["value"].alias("score"))).alias("stamp_scores"),
    )
    return good, bad


def scan_distribution_documents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document file; the pointer is the file name without its extension."""
    schema = StructType([StructField("matchingDistribution", ArrayType(schemas.DISTRIBUTION_ITEM))])
    df = spark.read.schema(schema).option("multiLine", True).json(path)
    return df.select(
        F.regexp_replace(F.col("_metadata.file_name"), r"\.json$", "").alias("pointer"), "matchingDistribution"
    )


def scan_badge_payloads(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.BADGE_PAYLOADS).json(path)


LABEL_VALUE = StructType([f for f in schemas.LABEL_ITEM.fields if f.name != "chain_key"])


def scan_label_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Label payloads whose response is an object keyed by chain, as one item per chain."""
    schema = StructType(
        [
            StructField("address", StringType()),
            StructField("response", MapType(StringType(), LABEL_VALUE)),
            StructField("fetched_at", TimestampType()),
        ]
    )
    df = spark.read.schema(schema).json(path)
    items = F.transform(
        F.map_entries(F.coalesce("response", F.create_map().cast(MapType(StringType(), LABEL_VALUE)))),
        lambda e: F.struct(e["key"].alias("chain_key"), *[e["value"][f.name].alias(f.name) for f in LABEL_VALUE.fields]),
    )
    return df.select("address", items.alias("response"), "fetched_at")
