"""How far the sources of a language differ in their words.

Partitions fold whole documents into stripes: for a term of a language, the number
of documents that hold it and the number of its occurrences, source by source.  A
task spills its stripes when they outgrow its memory, stripes of one term are
merged by key, and each merged stripe gives its share of every divergence.

Terms are runs of letters A to Z and of characters beyond ASCII; only A to Z lose
their case.  A language keeps the terms found in at least ``MIN_DOCUMENTS`` of its
documents.  The share of a term is a whole number of billionths, smoothed by
``SMOOTHING`` occurrences of every kept term, so all results are exact.  Null
texts, languages and sources count as empty text.  Without kept terms all
divergences are 0; without rows there is no result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantflow.llm.tables import saved
from grantflow.operators.dedupe import top_per_key

MIN_DOCUMENTS = 30
SMOOTHING = 5
TOP_TERMS = 50
#: A task holds counts of about so many terms at once, each counted once per language and source.
TERMS_IN_MEMORY = 400_000
#: Shares of so many terms and sources are worked out at once.
CELLS = 2**20

#: Bytes that belong to terms, A to Z in lower case; all others become spaces.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())

STRIPES = "lang string, term binary, sources array<string>, documents array<long>, counts array<long>"
FOUND = "lang string, source string, part string, item string, value long"


def _fold_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of the documents of a partition, spilled whenever they outgrow the memory."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    documents: dict[tuple[str, str], Counter] = defaultdict(Counter)
    size = 0
    for batch in batches:
        for lang, source, text in zip(*(column.to_pylist() for column in batch.columns)):
            terms = text.encode().translate(TERM_BYTES).split()
            own = counts[lang, source]
            size -= len(own)
            own.update(terms)
            documents[lang, source].update(set(terms))
            size += len(own)
            if size > TERMS_IN_MEMORY:
                yield from _spill(counts, documents)
                size = 0
    yield from _spill(counts, documents)


def _spill(counts: dict[tuple[str, str], Counter], documents: dict[tuple[str, str], Counter]) -> Iterator[pa.RecordBatch]:
    """The held counts as one stripe per language and term; they are forgotten."""
    for lang in {lang for lang, _ in counts}:
        stripes: dict[bytes, list[tuple]] = defaultdict(list)
        for source in [source for found, source in counts if found == lang]:
            seen = documents.pop((lang, source))
            for term, n in counts.pop((lang, source)).items():
                stripes[term].append((source, seen[term], n))
        ends = np.cumsum([0, *map(len, stripes.values())], dtype=np.int32)
        flat = list(zip(*(entry for stripe in stripes.values() for entry in stripe))) or [(), (), ()]
        lists = [pa.ListArray.from_arrays(ends, pa.array(values, kind))
                 for values, kind in zip(flat, (pa.string(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(stripes), pa.string()), pa.array(stripes, pa.binary()), *lists],
            ["lang", "term", "sources", "documents", "counts"])


def kept_stripes(docs: DataFrame) -> DataFrame:
    """Merged stripes of the terms that languages keep: ``lang``, ``term`` and ``sources`` (source and count).

    ``docs`` has ``lang``, ``source`` and ``text``.
    """
    stripes = docs.select("lang", "source", "text").mapInArrow(_fold_documents, STRIPES)
    # Dealt out once by language and term; both groupings below keep to that.
    entries = stripes.repartition("lang", "term").select(
        "lang", "term", F.explode(F.arrays_zip("sources", "documents", "counts")).alias("entry"))
    by_source = entries.groupBy("lang", "term", "entry.sources").agg(
        F.sum("entry.documents").alias("documents"), F.sum("entry.counts").alias("count"))
    merged = by_source.groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.collect_list(F.struct(F.col("sources").alias("source"), "count")).alias("sources"))
    return merged.where(F.col("documents") >= MIN_DOCUMENTS).select("lang", F.col("term").cast("string").alias("term"), "sources")


def shares(counts: np.ndarray, totals: np.ndarray, n_terms: int) -> np.ndarray:
    """1 + floor(10^9 (count + SMOOTHING) / (total + SMOOTHING n_terms)), exactly, for totals up to 9 * 10^15."""
    whole = totals + SMOOTHING * n_terms
    rest, share = counts + SMOOTHING, np.zeros_like(counts)
    for _ in range(3):
        rest = rest * 1000
        share = share * 1000 + rest // whole
        rest = rest % whole
    return share + 1


def _divergences(groups: dict[str, dict[str, int]], sizes: dict[str, int]):
    """A function from merged stripes to their shares of the divergences between ``groups`` (words per source)."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = {}
        for batch in batches:
            stripes = defaultdict(list)
            for lang, term, sources in zip(*(column.to_pylist() for column in batch.columns)):
                stripes[lang].append((term, sources))
            for lang, own in stripes.items():
                names = list(groups[lang])
                place = {name: i for i, name in enumerate(names)}
                totals = np.array(list(groups[lang].values()), np.int64)
                step = max(1, CELLS // len(names))
                for block in (own[i : i + step] for i in range(0, len(own), step)):
                    counts = np.zeros((len(block), len(names)), np.int64)
                    for row, (_, sources) in zip(counts, block):
                        for entry in sources:
                            row[place[entry["source"]]] = entry["count"]
                    share = shares(counts, totals, sizes[lang])
                    if lang not in pairs:
                        pairs[lang] = np.zeros((len(names), len(names)), np.int64)
                    for i in range(len(names)):
                        pairs[lang][i] += np.abs(share - share[:, i : i + 1]).sum(axis=0)
                    usual = shares(counts.sum(axis=1, keepdims=True), totals.sum(keepdims=True), sizes[lang])
                    above = share - usual
                    at, by = np.nonzero((counts > 0) & (above > 0))
                    yield _found(lang, [names[i] for i in by], "term", [block[i][0] for i in at], above[at, by])
        for lang, value in pairs.items():
            names = list(groups[lang])
            for i, name in enumerate(names):
                yield _found(lang, [name] * len(names), "pair", names, value[i])

    return emit


def _found(lang: str, sources: list[str], part: str, items: list[str], values: np.ndarray) -> pa.RecordBatch:
    n = len(items)
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * n, pa.string()), pa.array(sources, pa.string()), pa.array([part] * n, pa.string()),
         pa.array(items, pa.string()), pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])


def source_divergences(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per language and source, how far every other source is (``pair``) and the terms it overuses most (``term``).

    The ``value`` of a pair is the sum over all kept terms of the difference of
    their shares; that of a term is how far its share in the source exceeds its
    share in the language.  ``rank`` orders each part, largest value first, ties
    by item.  The driver receives one number per language and source; the result
    itself has a row for every two of them.
    """
    given = {"lang": lang_col, "source": source_col, "text": text_col}
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in given.items()])
    kept = saved(kept_stripes(docs), "stripes")
    words = kept.select("lang", F.explode("sources").alias("entry")).groupBy("lang", "entry.source").agg(
        F.sum("entry.count").alias("words"))
    every = saved(docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").na.fill(0), "sources")
    groups: dict[str, dict[str, int]] = defaultdict(dict)
    for r in every.orderBy("lang", "source").toLocalIterator():
        groups[r["lang"]][r["source"]] = r["words"]
    sizes = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    found = saved(kept.mapInArrow(_divergences(dict(groups), sizes), FOUND), "divergences")

    # A language without kept terms has pairs too, all 0.
    others = every.groupBy("lang").agg(F.collect_list("source").alias("others"))
    pairs = every.join(others, "lang").select(
        "lang", "source", F.lit("pair").alias("part"), F.explode("others").alias("item"), F.lit(0).cast("long").alias("value"))
    summed = pairs.union(found.where("part = 'pair'")).where("source <> item").groupBy("lang", "source", "part", "item").agg(
        F.sum("value").alias("value"))
    order = [F.col("value").desc(), F.col("item").asc()]
    ranked = summed.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))
    terms = top_per_key(found.where("part = 'term'"), ["lang", "source"], order, TOP_TERMS)
    return ranked.unionByName(terms.withColumn("rank", F.col("rank").cast("int")))
