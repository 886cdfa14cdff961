"""Importance resampling of a corpus towards a target.

Two generative models, one of the target texts and one of all texts, give the
probability of each hashed word and word pair.  The log ratio of the two, summed
over a text, is its importance weight.  Adding Gumbel noise to the weights and
keeping the ``k`` largest draws ``k`` texts without replacement, each with a
chance in proportion to its weight.

The models grow with the corpus: vocabularies grow about as the square root of
the text they are counted in, and so does the number of hash buckets.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.llm.tables import laid_out, map_rows, saved, text_rows

TOKEN = re.compile(r"\w+|[^\w\s]+")
# Hash buckets per square root of a character: 20,000 for 100 million characters, before rounding up to a power of two.
BUCKETS_PER_ROOT = 2
WORD_MEMORY = 400_000


def bucket_bits(n_chars: int) -> int:
    """Bits of a bucket number for models of a corpus of ``n_chars`` characters."""
    return max(10, math.ceil(math.log2(BUCKETS_PER_ROOT * math.sqrt(max(1, n_chars)))))


class NgramHasher:
    """Words and word pairs as numbers of ``bits`` bits; each distinct word is hashed once."""

    def __init__(self, bits: int) -> None:
        self._known: dict[str, int] = {}
        self._shift = np.uint64(64 - bits)

    def buckets(self, text: str) -> np.ndarray:
        """Buckets of all words and pairs of neighbouring words of a whole text."""
        known = self._known
        if len(known) > WORD_MEMORY:
            known.clear()
        tokens = TOKEN.findall(text.lower())
        for token in set(tokens).difference(known):
            known[token] = zlib.crc32(token.encode())
        words = np.fromiter(map(known.__getitem__, tokens), np.uint64, len(tokens))
        pairs = words[:-1] * np.uint64(0x9E3779B1) + words[1:] * np.uint64(0x85EBCA77)
        mixed = np.concatenate([words, pairs]) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> self._shift).astype(np.int64)


def fit_log_ratio(texts: DataFrame, bits: int) -> np.ndarray:
    """Log ratio of target to raw probability for each of the ``2 ** bits`` buckets.

    ``texts`` has ``text`` and ``is_target``.  The raw model counts every text;
    each task sends one count per bucket, and the driver gets one row per bucket.
    """
    size = 1 << bits

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, raw, target = NgramHasher(bits), np.zeros(size, np.int64), np.zeros(size, np.int64)
        for batch in batches:
            for text, is_target in zip(batch["text"], batch["is_target"]):
                seen, counts = np.unique(hasher.buckets(text), return_counts=True)
                raw[seen] += counts
                if is_target:
                    target[seen] += counts
        seen = np.flatnonzero(raw)
        yield pd.DataFrame({"bucket": seen, "raw": raw[seen], "target": target[seen]})

    counts = texts.mapInPandas(count, "bucket int, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    raw, target = np.ones(size), np.ones(size)
    raw[counts["bucket"]] += counts["raw"]
    target[counts["bucket"]] += counts["target"]
    return (np.log(target / target.sum()) - np.log(raw / raw.sum())).astype(np.float32)


def resample(
    docs: DataFrame,
    target_ids: DataFrame,
    fraction: float = 0.85,
    max_target_rows: int = 20_000,
    seed: int = 11,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``fraction`` of the documents, likelier the more they read like the target documents.

    ``target_ids`` has the ``doc_id`` of known good documents, of which up to
    ``max_target_rows``, picked by hash, form the target model.  Without any,
    all weights are 0 and the draw is uniform.  Returns ``doc_id``,
    ``log_weight`` and ``rank`` of the drawn documents.  A null text is empty
    and weighs 0; repeated rows are drawn as rows of their own; reruns agree.
    """
    rows = text_rows(docs, id_col, text_col)
    picked = target_ids.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(max_target_rows)
    flagged = rows.join(F.broadcast(picked.withColumn("is_target", F.lit(True))), "doc_id", "left").select(
        "text", F.coalesce("is_target", F.lit(False)).alias("is_target"))
    n_rows, n_chars = rows.agg(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    bits = bucket_bits(n_chars)
    log_ratio = np.zeros(1 << bits, np.float32) if target_ids.isEmpty() else fit_log_ratio(flagged, bits)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = NgramHasher(bits)
        for batch in batches:
            weights = [float(log_ratio[hasher.buckets(text)].sum(dtype=np.float64)) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "row_key": batch["row_key"], "log_weight": weights})

    weighed = map_rows(rows, weigh, "doc_id string, row_key long, log_weight double")
    uniform = (F.pmod(F.xxhash64("row_key", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    noisy = weighed.withColumn("order", F.log(-F.log(uniform)) - F.col("log_weight")).withColumn("one", F.lit(1))
    ranked = laid_out(saved(noisy, "weights"), ["order", "row_key"], "one", "resampling")
    return ranked.where(F.col("before") < round(fraction * n_rows)).select("doc_id", "log_weight", (F.col("before") + 1).alias("rank"))
