"""Seeds for finding text that repeats: winnowed anchors.

Of every window of ``length`` symbols (bytes or words), the gram with the
smallest hash is its anchor, the leftmost if there are several.  Equal windows
have equal anchors at equal places, so only windows whose anchor occurs more
than once in the corpus can repeat.  Neighbouring windows with one anchor form a
run; most repeated runs are equal as a whole, which a fingerprint tells.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.llm.tables import map_rows, saved

ODD = np.uint64(0x9E3779B97F4A7C15)


def gram_hashes(symbols: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` symbols from each position on; ``symbols`` are well-mixed 64-bit numbers."""
    power, width, block = int(ODD), 1, symbols
    total, covered = None, 0
    while width <= size:
        if size & width:
            if total is None:
                total = block
            else:
                n = len(symbols) - covered - width + 1
                total = total[:n] * np.uint64(power) + block[covered : covered + n]
            covered += width
        n = len(symbols) - 2 * width + 1
        if 2 * width <= size:
            block = block[:n] * np.uint64(power) + block[width : width + n]
        power = power * power % (1 << 64)
        width *= 2
    return total ^ (total >> np.uint64(31))


def window_seeds(symbols: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows: hash, place, and the first and last window start that have it."""
    if len(symbols) < length:
        none = np.empty(0, np.int64)
        return none, none, none, none
    hashes = gram_hashes(symbols, gram) * ODD
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(hashes), dtype=np.uint64)
    reach, wanted = 1, length - gram + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
    last = np.append(first[1:], len(place)) - 1
    return hashes[place[first]].view(np.int64), place[first], first, last


def repeated_runs(
    rows: DataFrame, symbols: Callable[[bytes], np.ndarray], length: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Runs whose anchor occurs more than once in ``rows`` (``row_key``, ``doc_id``, ``text``).

    The first table has a line per run: ``row_key``, ``doc_id``, ``first`` and
    ``last`` window start, ``copies`` (runs with the same symbols) and ``lead``,
    the earliest of these by ``doc_id`` and ``first``.  The second lists, per
    ``row_key``, the leading ``runs`` that share their anchor with different
    runs: what they have in common is still to be found.
    """

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for text in batch["text"]:
                codes = symbols(text.encode())
                seed, place, first, last = window_seeds(codes, length, gram)
                data = codes.tobytes()
                content = [xxhash.xxh3_64_intdigest(data[8 * i : 8 * (j + length)]) for i, j in zip(first, last)]
                parts.append((seed, place, first, last, np.array(content, np.uint64).view(np.int64)))
            if not parts:
                continue
            runs = pd.DataFrame(dict(zip(("seed", "place", "first", "last", "content"), map(np.concatenate, zip(*parts)))))
            whose = np.repeat(np.arange(len(batch)), [len(part[0]) for part in parts])
            yield pd.concat([batch[["row_key", "doc_id"]].iloc[whose].reset_index(drop=True), runs], axis=1)

    every = saved(
        map_rows(
            rows.select("row_key", "doc_id", "text"), collect,
            "row_key long, doc_id string, seed long, place int, first int, last int, content long"),
        "runs",
    )
    shared = every.groupBy("seed").count().where("count > 1").select("seed")
    runs = saved(every.join(shared, "seed"), "repeated-runs")
    distinct = runs.groupBy("seed", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "first", "row_key", "place", "last")).alias("lead"))
    distinct = saved(distinct, "distinct-runs")
    mixed = distinct.groupBy("seed").count().where("count > 1").select("seed")
    leading = distinct.join(mixed, "seed").groupBy("lead.row_key").agg(
        F.collect_list(F.struct("seed", "lead.place", "lead.first", "lead.last")).alias("runs"))
    repeated = runs.join(distinct.where("copies > 1"), ["seed", "content"]).select(
        "row_key", "doc_id", "first", "last", "copies", F.struct("lead.doc_id", "lead.first").alias("lead"))
    return repeated, leading


def _squeeze(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: zlib.compress(text.encode(), 1))


def squeezed(text_col: str) -> Column:
    """A text column as compressed UTF-8, for joins that move whole texts."""
    return F.pandas_udf(_squeeze, "binary")(text_col)


def merged_spans(windows: list | np.ndarray | None, length: int) -> list[tuple[int, int]]:
    """Maximal spans under ranges of windows of ``length`` symbols, given as pairs of first and last window start."""
    if windows is None or not len(windows):
        return []
    first, last = np.array([(w["first"], w["last"]) for w in windows]).T
    order = np.argsort(first, kind="stable")
    begin, end = first[order], np.maximum.accumulate(last[order]) + length
    breaks = np.flatnonzero(begin[1:] > end[:-1])
    return list(zip(begin[np.append(0, breaks + 1)].tolist(), end[np.append(breaks, len(end) - 1)].tolist()))


def without_spans(symbols: list | bytes, spans: list[tuple[int, int]]) -> list:
    """The parts of ``symbols`` between the spans."""
    edges = [0, *(edge for span in spans for edge in span), len(symbols)]
    return [symbols[i:j] for i, j in zip(edges[::2], edges[1::2])]
