"""The corpus operators applied to the landed tables, with production parameters.

Each function takes a session and the landing folder, reads whole tables and
returns the operator's full result in the columns that reports use.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantflow.llm import (
    divergence,
    languages,
    manifest,
    mixing,
    near_copies,
    neighbours,
    packing,
    passages,
    resampling,
    rules,
    suffixes,
    wrappers,
)
from grantflow.session import join_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One landed table."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def tokenizer_file() -> str:
    """The word tokenizer of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    articles = wrappers.extract_articles(table(spark, folder, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, rule failure bits and the current policy's verdict for every document."""
    ledger = rules.rule_ledger(table(spark, folder, "documents"))
    judged = rules.apply_policy(rules.apply_policy(ledger, "base", "base_passed"), "v2", "kept")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~F.col("base_passed")).alias("base_failed"), "kept", "failed")


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of all documents in sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_file())


def sample_good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents drawn by how much they read like those labelled as good."""
    good = table(spark, folder, "labels").where("quality = 1").select("doc_id")
    return resampling.resample(table(spark, folder, "documents"), good)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    found = neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("id") % 100 == 0)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    cut = suffixes.remove_repeated_strings(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 20-word passages that occur earlier."""
    cut = passages.remove_repeated_passages(table(spark, folder, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that every document belongs to; ``root`` tells classes apart, ``class_id`` names them."""
    return near_copies.near_copies(table(spark, folder, "documents")).select("doc_id", "class_id", "root")


def tell_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned without those that are held out."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    known = languages.prototypes(docs.where(~held_out))
    told = docs.select("doc_id", held_out.alias("held_out"), languages.language(known, F.col("text")).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score")


def verify_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proofs of every document in a Merkle manifest, after a seventh of them was tampered with."""
    docs = table(spark, folder, "documents")
    tampered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    n_chars = F.when(tampered, F.col("n_chars") + 1).otherwise(F.col("n_chars"))
    before, after = (manifest.leaf_hash(F.col("doc_id"), F.col("source"), F.col("lang"), n, F.col("text"))
                     for n in (F.col("n_chars"), n_chars))
    return manifest.prove_rows(docs, before, after).withColumnsRenamed({"id": "doc_id", "proof": "proof_sha256"})


def audit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each of them apart."""
    return divergence.source_divergences(table(spark, folder, "documents"))
