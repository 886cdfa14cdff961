"""Removal of repeated passages by seed and extend.

Documents meet on the winnowed anchors they share.  From each shared anchor the
match is extended to both sides, one window of ``length`` words at a time, and
windows that follow each other join into maximal repeats.  The first copy of a
passage, by document id and place, stays.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.llm.seeds import gram_hashes, merged_spans, repeated_runs, squeezed, without_spans
from grantflow.llm.tables import map_rows, saved, text_rows

ANCHOR_WORDS = 6
WORD_MEMORY = 400_000
_known: dict[bytes, int] = {}


def word_symbols(raw: bytes) -> np.ndarray:
    """64-bit hashes of the words of a whole text; a worker hashes each distinct word once."""
    words = raw.split()
    if len(_known) > WORD_MEMORY:
        _known.clear()
    for word in set(words).difference(_known):
        _known[word] = xxhash.xxh3_64_intdigest(word)
    return np.fromiter(map(_known.__getitem__, words), np.uint64, len(words))


def remove_repeated_passages(
    docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed``, the ``kept`` text and its ``kept_sha256``.

    A word goes when a window of ``length`` words over it also starts earlier:
    in a document with a smaller id (null: smallest), or before it in the same
    document.  Windows are judged on the input.  Kept words are joined by one
    space.  A null text has no words; repeated rows are one document, listed as
    often as they occur.
    """
    rows = text_rows(docs, id_col, text_col)
    repeated, leading = repeated_runs(rows, word_symbols, length, min(ANCHOR_WORDS, length))
    rows = rows.withColumn("text", squeezed("text"))

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for doc_id, key, text, runs in zip(batch["doc_id"], batch["row_key"], batch["text"], batch["runs"]):
                windows = gram_hashes(word_symbols(zlib.decompress(text)), length).view(np.int64)
                for run in runs:
                    first, last = run["first"], run["last"] + 1
                    parts.append((doc_id, key, run["seed"], np.arange(first, last), windows[first:last]))
            if parts:
                found = pd.DataFrame(parts, columns=["doc_id", "row_key", "seed", "first", "window"])
                yield found.explode(["first", "window"], ignore_index=True).astype(
                    {"doc_id": batch["doc_id"].dtype, "first": "int32", "window": "int64"})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text, windows in zip(batch["doc_id"], batch["text"], batch["windows"]):
                words = zlib.decompress(text).split()
                kept = [word for part in without_spans(words, merged_spans(windows, length)) for word in part]
                joined = b" ".join(kept)
                out.append((doc_id, len(words), len(words) - len(kept), joined.decode(),
                            hashlib.sha256(joined).hexdigest()))
            columns = ["doc_id", "n_words", "n_removed", "kept", "kept_sha256"]
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": batch["doc_id"].dtype})

    # Runs that differ but share an anchor: each window out from the anchor is matched on its own.
    windows = saved(
        map_rows(
            rows.join(leading, "row_key").select("doc_id", "row_key", "text", "runs"), extend,
            "doc_id string, row_key long, seed long, first int, window long"),
        "passage-windows",
    )
    place = F.struct("doc_id", "first")
    earliest = windows.groupBy("seed", "window").agg(F.min(place).alias("lead"), F.count("*").alias("n")).where("n > 1")
    later = windows.join(earliest, ["seed", "window"]).where(place > F.col("lead")).select(
        "row_key", "first", F.col("first").alias("last"))
    later = later.union(repeated.where(place > F.col("lead")).select("row_key", "first", "last"))
    later = later.groupBy("row_key").agg(F.collect_set(F.struct("first", "last")).alias("windows"))
    return map_rows(
        rows.join(later, "row_key", "left").select("doc_id", "text", "windows"), cut,
        "doc_id string, n_words long, n_removed long, kept string, kept_sha256 string")
