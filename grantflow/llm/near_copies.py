"""Near-duplicate documents by consistent weighted sampling.

A document is a weighted set of its five-word shingles, weighted by how often it
has them and how few different texts do.  Improved consistent weighted sampling draws
the same shingle from two such sets with a chance equal to their weighted
Jaccard similarity.  Documents that agree on all samples of a band are compared,
by the exact weighted Jaccard similarity of their whole texts, and documents
linked by ``threshold`` or more, directly or through others, form one class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import batched, chain, groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantflow.llm.components import connected
from grantflow.llm.passages import word_symbols
from grantflow.llm.seeds import ODD, gram_hashes
from grantflow.llm.tables import Scratch, row_key, saved

BANDS, BAND_SAMPLES = 10, 3  # a pair of similarity 0.8 shares no band once in 1,300 cases
# The buckets of so many bands are compared before the others; they hold nearly all copies.
FIRST_BANDS = 2
FREQUENCY_BUCKETS = 1 << 16
# Texts compared by one task at a time: so many characters, with an allowance for each text.
BLOCK_CHARS, TEXT_OVERHEAD = 1 << 20, 256
CHUNK = 4096

_draw = np.random.default_rng(17)
_SALTS = _draw.integers(1, 1 << 63, (BANDS * BAND_SAMPLES, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = _draw.gamma(2, 1, CHUNK)
_LEVEL = np.log(_draw.gamma(2, 1, CHUNK))


def shingle_counts(text: str, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a whole text (sorted hashes) and their counts; a shorter text is one shingle."""
    words = word_symbols(text.encode())
    if not len(words):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.unique(gram_hashes(words, min(width, len(words))) * ODD, return_counts=True)


def frequency_bucket(shingles: np.ndarray) -> np.ndarray:
    """The bucket in which the document frequency of a shingle is counted."""
    return (shingles >> np.uint64(48)).astype(np.int64)


def inverse_frequencies(texts: DataFrame, width: int = 5) -> np.ndarray:
    """Inverse document frequency per bucket, over all ``texts``, which should be distinct.

    Copies would lower the weight of what they share, and any edit would count
    for more the more often its text is copied.

    Each task sends at most one count per bucket, so what the driver gets does
    not depend on the corpus.  Rare shingles that share a bucket look slightly
    more common than they are, all to the same degree.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n_texts = np.zeros(FREQUENCY_BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                total[np.unique(frequency_bucket(shingle_counts(text, width)[0]))] += 1
                n_texts += 1
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": np.append(seen, -1), "n": np.append(total[seen], n_texts)})

    counts = texts.select("text").mapInPandas(count, "bucket int, n long").groupBy("bucket").agg(
        F.sum("n").alias("n")).toPandas()
    n_texts = int(counts.loc[counts["bucket"] < 0, "n"].sum())
    frequency = np.zeros(FREQUENCY_BUCKETS)
    inside = counts[counts["bucket"] >= 0]
    frequency[inside["bucket"]] = inside["n"]
    return np.log((n_texts + 1) / (frequency + 1)) + 1


def weighted_samples(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One consistent weighted sample per hash function, as a hash of the shingle and its level."""
    best = np.full(len(_SALTS), np.inf)
    samples = np.zeros(len(_SALTS), np.uint64)
    every = np.arange(len(_SALTS))
    for start in range(0, len(shingles), CHUNK):
        part = shingles[start : start + CHUNK]
        mixed = part * _SALTS
        mixed ^= mixed >> np.uint64(29)
        mixed *= ODD
        step = _STEP[(mixed >> np.uint64(52)).astype(np.int64)]
        shift = ((mixed >> np.uint64(20)) & np.uint64(0xFFFFF)).astype(float) / (1 << 20)
        level = np.floor(np.log(weights[start : start + CHUNK]) / step + shift)
        value = _LEVEL[((mixed >> np.uint64(40)) & np.uint64(CHUNK - 1)).astype(np.int64)] - step * (level - shift + 1)
        least = value.argmin(axis=1)
        better = value[every, least] < best
        best = np.where(better, value[every, least], best)
        drawn = part[least] ^ (level[every, least].astype(np.int64).view(np.uint64) * ODD)
        samples = np.where(better, drawn, samples)
    return samples


def joining_links(
    sets: list[tuple[np.ndarray, np.ndarray]], asks: np.ndarray, answers: np.ndarray, classes: np.ndarray, threshold: float
) -> Iterator[tuple[int, int]]:
    """Pairs of an asking and an answering weighted set that are alike and join two classes.

    A set is its sorted elements and their weights.  Each asking set looks its
    elements up in one index of all answering sets, so its weighted Jaccard
    similarity to every one of them comes from a single pass.  Sets that are in
    one class already, given or by earlier pairs, are not paired again.
    """
    classes = classes.copy()
    owners = np.flatnonzero(answers)
    elements = np.concatenate([sets[i][0] for i in owners])
    order = np.argsort(elements, kind="stable")
    elements = elements[order]
    weights = np.concatenate([sets[i][1] for i in owners])[order]
    owner = np.repeat(owners, [len(sets[i][0]) for i in owners])[order]
    totals = np.array([weight.sum() for _, weight in sets])
    for i in np.flatnonzero(asks):
        others = answers & (classes != classes[i])
        if not others.any():
            continue
        first = np.searchsorted(elements, sets[i][0])
        n = np.searchsorted(elements, sets[i][0], "right") - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        shared = np.bincount(owner[at], np.minimum(weights[at], np.repeat(sets[i][1], n)), len(sets))
        alike = shared >= (threshold - 1e-9) * (totals + totals[i] - shared)  # sums of weights are rounded
        for j in np.flatnonzero(alike & others):
            if classes[j] != classes[i]:
                yield i, j
                classes[classes == classes[j]] = classes[i]


def similar_texts(texts: DataFrame, threshold: float, width: int, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Classes of similar texts: ``node`` (a text id) and ``root``, for texts that are like another one.

    ``texts`` has ``text_id`` and ``text``; rows with equal ids are copies.
    ``save`` keeps intermediate tables.  The buckets of the first bands are
    compared first.  Copies share most of their buckets, so few of the others
    then still hold texts of different classes, and only their texts are sent again.
    """
    texts = save(texts.select("text_id", "text").dropDuplicates(["text_id"]), "near-distinct")
    rarity = inverse_frequencies(texts, width)

    def weighted_set(text: str) -> tuple[np.ndarray, np.ndarray]:
        shingles, counts = shingle_counts(text, width)
        return shingles, counts * rarity[frequency_bucket(shingles)]

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            samples = np.zeros((len(batch), BANDS, BAND_SAMPLES), np.uint64)
            for i, text in enumerate(batch["text"]):
                samples[i] = weighted_samples(*weighted_set(text)).reshape(BANDS, BAND_SAMPLES)
            bands = np.arange(1, BANDS + 1, dtype=np.uint64)
            for i in range(BAND_SAMPLES):
                bands = (bands ^ samples[:, :, i]) * ODD
                bands = bands ^ (bands >> np.uint64(32))
            yield pd.DataFrame({"text_id": batch["text_id"], "size": batch["text"].str.len() + TEXT_OVERHEAD,
                                "buckets": list(bands.view(np.int64))})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["bucket", "asking", "answering", "text_id", "root", "asks", "answers", "text"]
        rows = chain.from_iterable(zip(*(batch[c] for c in columns)) for batch in batches)

        def links() -> Iterator[tuple[bytes, bytes]]:
            for _, tile in groupby(rows, lambda row: row[:3]):
                _, _, _, ids, roots, asks, answers, contents = zip(*tile)
                classes = pd.factorize(np.array(roots, object))[0]
                if len(set(classes)) > 1 and any(answers):
                    sets = [weighted_set(text) for text in contents]
                    for i, j in joining_links(sets, np.array(asks), np.array(answers), classes, threshold):
                        yield ids[i], ids[j]

        for found in batched(links(), 10_000):
            yield pd.DataFrame(found, columns=["a", "b"])

    signed = save(texts.mapInPandas(sign, "text_id binary, size long, buckets array<long>"), "near-signatures")
    members = signed.select("text_id", "size", F.posexplode("buckets").alias("band", "bucket")).dropDuplicates(["text_id", "bucket"])
    # Buckets of the same texts are compared once.
    buckets = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("size").alias("chars"), F.min("band").alias("band"),
             F.sum(F.xxhash64("text_id").cast("decimal(38,0)")).alias("content"))
        .where("n > 1").groupBy("n", "chars", "content").agg(F.min(F.struct("band", "bucket")).alias("first"))
        .select("first.*", "n", F.ceil(F.col("chars") / BLOCK_CHARS).cast("int").alias("blocks"))
    )
    members = save(members.drop("band").join(buckets, "bucket").withColumn("block", _block("blocks")), "near-buckets")
    pool = save(texts.join(members.select("text_id").distinct(), "text_id"), "near-texts")

    def linked(tiles: DataFrame) -> DataFrame:
        tile = ["bucket", "asking", "answering"]
        return save(tiles.join(pool, "text_id").repartition(*tile).sortWithinPartitions(*tile)
                    .mapInPandas(compare, "a binary, b binary"), "near-links")

    classes = _compare_buckets(members.where(F.col("band") < FIRST_BANDS).withColumn("root", F.col("text_id")), None, linked, save)
    rest = save(_with_roots(members.where(F.col("band") >= FIRST_BANDS), classes), "near-rest")
    mixed = rest.groupBy("bucket").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least <> most")
    return _compare_buckets(rest.join(mixed.select("bucket"), "bucket"), classes, linked, save)


def _with_roots(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """``rows`` with the ``root`` of their text, which is the text itself as long as it is like no other."""
    roots = classes.withColumnRenamed("node", "text_id")
    return rows.join(roots, "text_id", "left").withColumn("root", F.coalesce("root", "text_id"))


def _compare_buckets(
    members: DataFrame,
    known: DataFrame | None,
    linked: Callable[[DataFrame], DataFrame],
    save: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    """The ``known`` classes joined by all links between the texts of each bucket.

    All texts of a bucket are compared, in blocks of bounded size.  A bucket of
    several blocks first compares each block within itself and with the text
    that meets most others.  The texts that this leaves outside that text's
    class are then compared with all blocks, so no pair of the bucket is missed.
    """

    def tiles(rows: DataFrame, asking: str, answering: str, asks: bool, answers: bool) -> DataFrame:
        return rows.select("bucket", F.expr(asking).alias("asking"), F.expr(answering).alias("answering"), "text_id",
                           "root", F.lit(asks).alias("asks"), F.lit(answers).alias("answers"))

    def joined(links: DataFrame, classes: DataFrame | None) -> DataFrame:
        if classes is not None:
            links = links.union(classes.select(F.col("node").alias("a"), F.col("root").alias("b")))
        return connected(links, save)

    large = members.where("blocks > 1")
    meets = members.groupBy("text_id").agg(F.sum("n").alias("meets"))
    leaders = save(
        large.join(meets, "text_id").groupBy("bucket", "blocks")
        .agg(F.max_by(F.struct("text_id", "block", "root"), F.struct("meets", "text_id")).alias("leader"))
        .select("bucket", "blocks", "leader.*"),
        "near-leaders",
    )
    visits = leaders.withColumn("visited", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).where("visited <> block")
    classes = joined(linked(tiles(members, "0", "block", True, True).union(tiles(visits, "0", "visited", True, True))), known)
    if leaders.isEmpty():
        return classes

    homes = _with_roots(leaders.drop("root"), classes).select("bucket", F.col("root").alias("home"))
    placed = save(_with_roots(large.drop("root"), classes).join(homes, "bucket"), "near-placed")
    strays = placed.where("root <> home")
    parts = strays.groupBy("bucket").agg(F.ceil(F.sum("size") / BLOCK_CHARS).cast("int").alias("parts"))
    asking = strays.join(parts, "bucket").withColumn("part", _block("parts")).withColumn(
        "visited", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    answering = placed.join(parts, "bucket").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return joined(linked(tiles(asking, "part", "visited", True, False).union(tiles(answering, "part", "block", False, True))), classes)


def _block(blocks: str) -> Column:
    """The block of a text among so many, by its id."""
    return F.pmod(F.xxhash64("text_id", F.lit(1)), F.col(blocks)).cast("int")


def near_copies(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``row_key``, ``doc_id``, ``class_id`` and ``root`` of every document.

    Documents are in one class exactly when they have the same root, a key made
    from the texts.  The class id names a class by its smallest document id.  It
    is null when all ids of the class are, and two classes share it when
    different texts share an id, so group by the root.  A document like no
    other is a class of its own.  Equal texts are copies, empty and null ones
    included.  Repeated rows are listed as often as they occur.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), row_key(id_col, text_col).alias("row_key"),
                       F.unhex(F.md5(text)).alias("text_id"))
    scratch = Scratch()
    classes = similar_texts(rows.select("text_id", "text"), threshold, width, scratch.save)
    named = saved(
        rows.select("row_key", "doc_id", "text_id").join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
        .select("row_key", "doc_id", F.coalesce("root", "text_id").alias("root")),
        "near-classes",
    )
    scratch.clear()
    ids = named.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return named.join(ids, "root").select("row_key", "doc_id", "class_id", "root")


def keep_one_of_each(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one document of each class of near copies, that of the smallest id; columns stay as they are.

    A document without an id is kept only when no other of its class has one.
    """
    classes = near_copies(docs, threshold)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")
    winners = classes.groupBy("root").agg(F.min_by("row_key", order).alias("_winner"))
    keyed = docs.withColumn("_winner", row_key())
    return keyed.join(winners.select("_winner"), "_winner").dropDuplicates(["_winner"]).select(*docs.columns)
