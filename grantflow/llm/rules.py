"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one long whose bit ``i`` says that rule ``i`` failed.  A policy is a named
mask over those bits, so a new policy version, or the effect of leaving one
rule out, is worked out from the ledger without reading a text again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.llm.tables import map_rows, text_rows

SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\x0b\x0c\r"

# Rule names in bit order, each with the SQL condition under which a document fails it.
# New rules go to the end: the bits of stored ledgers keep their meaning.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines >= 4 AND 100 * n_dup_lines > 30 * n_lines",
    "capitals": "100 * n_upper > 30 * word_chars",
    "exclamation_marks": "10 * n_exclamations > 3 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 20 * n_words",
}

# Policy versions: the rules whose failure rejects a document.
POLICIES = {
    "base": ("too_few_words", "repeated_phrases"),
    "v1": ("too_few_words", "repeated_phrases", "symbols", "repeated_lines"),
    "v2": tuple(RULES),
}

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper",
            "n_exclamations")


def repeated_phrase_words(words: list[bytes], width: int = 3) -> int:
    """Words covered by a window of ``width`` words that occurs at least twice in ``words``."""
    if len(words) <= width:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.int64, len(words))
    windows = ids[: len(ids) - width + 1]
    for shift in range(1, width):
        pair = windows * len(ids) + ids[shift : shift + len(windows)]
        windows = np.unique(pair, return_inverse=True)[1]
    repeated = np.flatnonzero(np.bincount(windows)[windows] > 1)
    covered = np.zeros(len(ids), bool)
    for shift in range(width):
        covered[repeated + shift] = True
    return int(covered.sum())


def measure(text: str) -> tuple[int, ...]:
    """The measurements of one whole text, in the order of ``MEASURES``."""
    raw = text.encode()
    words = raw.split()
    lines = Counter(line for line in raw.split(b"\n") if line.strip(SPACES))
    n_lines = sum(lines.values())
    return (
        len(words),
        len(text) - (len(raw) - len(raw.translate(None, SPACES))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        n_lines,
        n_lines - len(lines),
        repeated_phrase_words(words),
        sum(map(str.isupper, text)),
        raw.count(b"!"),
    )


def _measure_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = np.array([measure(text) for text in batch["text"]], np.int64).reshape(-1, len(MEASURES))
        yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, batch.index, MEASURES)], axis=1)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, measurements and ``failed``, the bits of the rules it fails.

    A null text is an empty one (it fails ``too_few_words``); repeated rows
    each get their own, equal, line; other columns are not read.
    """
    rows = text_rows(docs, id_col, text_col).select("doc_id", "text")
    schema = "doc_id string, " + ", ".join(f"{m} long" for m in MEASURES)
    failed = F.lit(0).cast("long")
    for bit, condition in enumerate(RULES.values()):
        failed = failed.bitwiseOR(F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return map_rows(rows, _measure_batches, schema).withColumn("failed", failed)


def policy_mask(policy: str) -> int:
    """The bits of the rules that a policy version applies."""
    bits = {name: 1 << bit for bit, name in enumerate(RULES)}
    return sum(bits[name] for name in POLICIES[policy])


def apply_policy(ledger: DataFrame, policy: str = "v2", column: str = "kept") -> DataFrame:
    """Add ``column``: true when the document fails no rule of the policy."""
    return ledger.withColumn(column, F.col("failed").bitwiseAND(F.lit(policy_mask(policy)).cast("long")) == 0)


def ablation(ledger: DataFrame, policy: str = "v2") -> DataFrame:
    """Per rule of a policy: documents that fail it, and documents it alone rejects.

    The ledger is first counted by failure mask, of which there are at most
    2 to the number of rules; everything else is bit arithmetic on those counts.
    """
    masks = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(policy_mask(policy)).cast("long")).alias("mask")).count()
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, name in enumerate(RULES) if name in POLICIES[policy]))
    return (
        masks.select("mask", "count", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("mask").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("mask") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_rejected_alone"),
        )
    )
