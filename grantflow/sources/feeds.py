"""Typed scans of the landed feeds.

Each feed is one Parquet dataset (a file or a folder of files) named after the
feed inside a landing folder.  Scans use the explicit schemas of
:mod:`grantflow.schemas`, so Spark never infers types, and Catalyst prunes
unused (also nested) columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from grantflow import schemas
from grantflow.session import join_path


def feed_path(folder: str, name: str) -> str:
    return join_path(folder, f"{name}.parquet")


def read_feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one landed feed with its declared schema."""
    schema = schemas.FEEDS[name]
    return spark.read.schema(schema).parquet(feed_path(folder, name))


class Feeds:
    """Lazily scanned landed feeds of one landing folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.folder, name)

    @cached_property
    def round_feed(self) -> DataFrame:
        return self.read("round_feed")

    @cached_property
    def application_feed(self) -> DataFrame:
        return self.read("application_feed")

    @cached_property
    def donation_feed(self) -> DataFrame:
        return self.read("donation_feed")

    @cached_property
    def price_feed(self) -> DataFrame:
        return self.read("price_feed")

    @cached_property
    def score_dump(self) -> DataFrame:
        return self.read("score_dump")

    @cached_property
    def block_times(self) -> DataFrame:
        return self.read("block_times")

    @cached_property
    def chain_txs(self) -> DataFrame:
        return self.read("chain_txs")

    @cached_property
    def chain_logs(self) -> DataFrame:
        return self.read("chain_logs")

    @cached_property
    def payout_state(self) -> DataFrame:
        return self.read("payout_state")

    @cached_property
    def distribution_docs(self) -> DataFrame:
        return self.read("distribution_docs")

    @cached_property
    def badge_payloads(self) -> DataFrame:
        return self.read("badge_payloads")

    @cached_property
    def label_payloads(self) -> DataFrame:
        return self.read("label_payloads")
