"""Removal of repeated byte strings with suffix arrays.

Winnowed anchors pick out the places where a string of ``length`` bytes can
repeat.  The strings around one anchor share a long core, which is contracted to
one symbol; a window of ``length`` bytes is then a window of ``STRIDE`` symbols.
The contracted strings are sorted by a suffix array, in which equal windows are
neighbours.

The array is built by grouping, in linear time.  Suffixes are grouped by their
longest Lyndon prefix: groups are taken from the largest down, and each lifts
the suffixes that its members point back to (the nearest suffix in front that is
smaller) out of their own groups.  One pass over the groups then emits the
order.  No names are given to substrings and nothing recurses.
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

from grantflow.llm.seeds import merged_spans, repeated_runs, squeezed, without_spans
from grantflow.llm.tables import map_rows, row_key, saved, text_rows

ANCHOR_BYTES = 32
STRIDE = 32
# Contracted strings sorted together, on average; a core with more strings than this goes by window fingerprints.
BLOCK_STRINGS = 8_000

_BYTE_SYMBOLS = np.random.default_rng(3).integers(1, 1 << 63, 256, dtype=np.uint64)


def byte_symbols(raw: bytes) -> np.ndarray:
    """A 64-bit number per UTF-8 byte."""
    return _BYTE_SYMBOLS[np.frombuffer(raw, np.uint8)]


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of ``symbols`` in order; the last symbol must be smaller than all others."""
    n = len(symbols)
    order = np.argsort(symbols, kind="stable")
    ranked = symbols[order]
    begins = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    sizes = np.diff(np.append(begins, n))
    group = np.empty(n, np.int64)  # of each suffix: where its group begins in the order
    group[order] = np.repeat(begins, sizes)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    ends = np.zeros(n, np.int64)  # of each group, by its begin
    ends[begins] = begins + sizes
    order, group, place, ends = order.tolist(), group.tolist(), place.tolist(), ends.tolist()
    smaller = [-1] * n  # the nearest suffix in front that is smaller

    end = n
    while end > 0:
        begin = group[order[end - 1]]
        hits: dict[int, int] = {}
        for suffix in sorted(order[begin:end]) if end - begin > 1 else (order[begin],):
            front = suffix - 1
            while front >= 0 and group[front] >= begin:
                front = smaller[front]
            smaller[suffix] = front
            if front >= 0:
                hits[front] = hits.get(front, 0) + 1
        end = begin
        # Those followed by more copies of this group's prefix are larger, so they are lifted first.
        for times in sorted(set(hits.values()), reverse=True):
            lifted: dict[int, int] = {}
            for suffix, count in hits.items():
                if count == times:
                    own = group[suffix]
                    if ends[own] - own == 1:
                        continue
                    lifted[own] = at = lifted.get(own, 0) + 1
                    to, now = ends[own] - at, place[suffix]
                    other = order[to]
                    order[to], order[now] = suffix, other
                    place[suffix], place[other] = to, now
            for own, many in lifted.items():
                stop = ends[own]
                new = stop - many
                if new > own:
                    ends[own], ends[new] = new, stop
                    for at in range(new, stop):
                        group[order[at]] = new

    result, free, done = [n - 1] * n, list(range(n)), bytearray(n)
    done[n - 1] = 1
    free[0] = 1
    for at in range(n):
        suffix = result[at] - 1
        while suffix >= 0 and not done[suffix]:
            own = group[suffix]
            result[free[own]] = suffix
            free[own] += 1
            done[suffix] = 1
            suffix = smaller[suffix]
    return np.array(result)


def contracted_strings(raw: bytes, place: int, first: int, last: int, length: int) -> Iterator[tuple]:
    """The strings around one anchor: core digest, bytes left and right of the core, and the first window start.

    Windows are classed by their distance to the anchor, so equal windows have equal cores.
    """
    core_size = length - STRIDE + 1
    for nearest in range((place - last) // STRIDE * STRIDE, place - first + 1, STRIDE):
        low, high = max(place - last, nearest), min(place - first, nearest + STRIDE - 1)
        core = place - nearest
        yield (xxhash.xxh3_128_digest(raw[core : core + core_size]), raw[place - high : core],
               raw[core + core_size : place - low + length], place - high)


def repeated_windows(cores: list[bytes], lefts: list[bytes], rights: list[bytes]) -> list[list[tuple[int, int]]]:
    """Per distinct contracted string: ranges of its windows that also occur at another place in the strings."""
    names: dict[bytes, int] = {}
    parts, starts, at = [], [], 0
    for core, left, right in zip(cores, lefts, rights):
        name = names.setdefault(core, len(names) + 258)
        parts += [np.frombuffer(left, np.uint8).astype(np.int64) + 2, (name,), np.frombuffer(right, np.uint8) + 2, (1,)]
        starts.append(at)
        at += len(left) + len(right) + 2
    symbols = np.concatenate([*parts, (0,)]).astype(np.int64)
    starts = np.array([*starts, at])
    counts = np.diff(starts) - STRIDE  # windows per string: its symbols without the separator, less STRIDE - 1
    is_window = np.zeros(len(symbols), bool)
    is_window[np.repeat(starts[:-1] - np.append(0, np.cumsum(counts)[:-1]), counts) + np.arange(counts.sum())] = True
    ranked = suffix_array(symbols)
    ranked = ranked[is_window[ranked]]
    equal = np.ones(max(0, len(ranked) - 1), bool)
    for shift in range(STRIDE):
        ahead = symbols[ranked + shift]
        equal &= ahead[1:] == ahead[:-1]
    repeated = np.sort(ranked[np.append(equal, False) | np.append(False, equal)])
    cuts = np.searchsorted(repeated, starts)
    out = []
    for i, j, start in zip(cuts, cuts[1:], starts):
        own = repeated[i:j] - start
        breaks = np.flatnonzero(np.diff(own) > 1)
        out.append(list(zip(own[np.append(0, breaks + 1)].tolist(), own[np.append(breaks, -1)].tolist())) if len(own) else [])
    return out


def repeated_byte_windows(rows: DataFrame, length: int) -> DataFrame:
    """Per ``row_key``: ranges (``windows``) of the starts of ``length``-byte strings that also start elsewhere."""
    repeated, leading = repeated_runs(rows, byte_symbols, length, ANCHOR_BYTES)

    def contract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [
                (key, *string)
                for key, text, runs in zip(batch["row_key"], batch["text"], batch["runs"])
                for raw in (zlib.decompress(text),)
                for run in runs
                for string in contracted_strings(raw, run["place"], run["first"], run["last"], length)
            ]
            yield pd.DataFrame(out, columns=["row_key", "core", "left", "right", "start"])

    places = saved(
        rows.select("row_key", squeezed("text").alias("text")).join(leading, "row_key")
        .select("row_key", "text", "runs").mapInPandas(
            contract, "row_key long, core binary, left binary, right binary, start int"),
        "suffix-strings",
    )
    strings = places.groupBy("core", "left", "right").agg(F.count("*").alias("copies"))
    cores = strings.groupBy("core").agg(F.count("*").alias("n_strings"))
    strings = saved(strings.join(cores, "core"), "suffix-distinct")
    # A string that occurs twice repeats whole; one whose core has no other string repeats nowhere else.
    ranges = "array<struct<first:int,last:int>>"
    whole = F.array(F.struct(F.lit(0).alias("first"), (F.length("left") + F.length("right") + 1 - STRIDE).alias("last")))
    whole = strings.where("copies > 1").select("core", "left", "right", whole.cast(ranges).alias("windows"))
    mixed = strings.where("n_strings > 1")
    n_blocks = max(1, mixed.count() // BLOCK_STRINGS)

    def sort_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["core", "left", "right"], ignore_index=True)
        found = repeated_windows(*(block[c].tolist() for c in ("core", "left", "right")))
        block["windows"] = [[{"first": i, "last": j} for i, j in own] for own in found]
        return block.loc[(block["copies"] == 1) & (block["windows"].map(len) > 0), ["core", "left", "right", "windows"]]

    sorted_blocks = (
        mixed.where(F.col("n_strings") <= BLOCK_STRINGS)
        .groupBy(F.pmod(F.xxhash64("core"), F.lit(n_blocks)).alias("block"))
        .applyInPandas(sort_block, f"core binary, left binary, right binary, windows {ranges}")
    )
    # Too many strings around one core for one block: its windows are grouped by their own bytes.
    numbers = F.sequence(F.lit(0), F.length("left") + F.length("right") + 1 - STRIDE)
    crowded = mixed.where(F.col("n_strings") > BLOCK_STRINGS).select(
        "core", "left", "right", "copies", F.explode(numbers).alias("number"))
    crowded = crowded.withColumn("tail", F.expr("substring(left, number + 1)")).withColumn(
        "head", F.expr(f"substring(right, 1, {STRIDE - 1} - length(tail))"))
    shared = crowded.groupBy("core", "tail", "head").count().where("count > 1").drop("count")
    crowded = crowded.where("copies = 1").join(shared, ["core", "tail", "head"]).groupBy("core", "left", "right").agg(
        F.collect_list(F.struct(F.col("number").alias("first"), F.col("number").alias("last"))).cast(ranges).alias("windows"))
    found = whole.unionByName(sorted_blocks).unionByName(crowded)
    found = places.join(found, ["core", "left", "right"]).select("row_key", "start", F.explode("windows").alias("w")).select(
        "row_key", (F.col("start") + F.col("w.first")).alias("first"), (F.col("start") + F.col("w.last")).alias("last"))
    return found.union(repeated.select("row_key", "first", "last")).groupBy("row_key").agg(
        F.collect_set(F.struct("first", "last")).alias("windows"))


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: ``row_key``, ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` and ``kept_sha256``.

    Every byte under a ``length``-byte string that also starts anywhere else,
    same document included, goes; no copy stays.  Strings are judged on the
    input and never cross documents.  ``kept`` has the remaining bytes; where a
    cut splits a character, its rest is left out of ``kept`` as text but counts
    in ``kept_sha256``.  A null text is empty; repeated rows are copies.
    """
    rows = text_rows(docs, id_col, text_col)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, key, text, windows in zip(batch["doc_id"], batch["row_key"], batch["text"], batch["windows"]):
                raw, spans = zlib.decompress(text), merged_spans(windows, length)
                rest = b"".join(without_spans(raw, spans))
                out.append((key, doc_id, len(raw), len(raw) - len(rest), len(spans), rest.decode(errors="ignore"),
                            hashlib.sha256(rest).hexdigest()))
            columns = ["row_key", "doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"]
            yield pd.DataFrame(out, columns=columns).astype({"doc_id": batch["doc_id"].dtype})

    found = repeated_byte_windows(rows, length)
    matched = rows.withColumn("text", squeezed("text")).join(found, "row_key", "left")
    return map_rows(
        matched.select("doc_id", "row_key", "text", "windows"), cut,
        "row_key long, doc_id string, n_bytes long, n_removed long, n_spans long, kept string, kept_sha256 string")


def cut_repeated_strings(docs: DataFrame, length: int = 200) -> DataFrame:
    """``docs`` with repeated strings cut out of ``text``; other columns stay, but ``n_chars`` follows the text."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, windows: pd.Series) -> pd.Series:
        return pd.Series([
            text if found is None else b"".join(without_spans(text.encode(), merged_spans(found, length))).decode(errors="ignore")
            for text, found in zip(texts, windows)
        ], dtype=object)

    repeated = repeated_byte_windows(text_rows(docs), length).select(F.col("row_key").alias("_row_key"),
                                                                     F.col("windows").alias("_windows"))
    cut_docs = docs.withColumn("_row_key", row_key()).join(repeated, "_row_key", "left").withColumn(
        "text", cut("text", "_windows"))
    if "n_chars" in docs.columns:
        cut_docs = cut_docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut_docs.select(*docs.columns)
