"""Mixing sources to target token weights by entropy balancing.

Each source has a token target.  Among all document rates between 0 and the
largest number of repeats that meet the targets, entropy balancing takes those
closest to one copy of everything (the least relative entropy).  A document
weighs ``size / log2(1 + size)`` in that entropy, so the solution tilts rates
exponentially by the logarithm of the size: a shrinking source gives up more of
its long documents, a growing one repeats them more, and neither drops them.

The convex dual has one multiplier per source.  Its Newton steps need only sums
over documents, which Spark adds up per sixteenth of an octave of size, so a
step is as cheap for a source of any length.  Rates become whole copies by
rounding their running total in order of size, which keeps a source's error
below the size of its longest rounded document.  Documents so long that whole
copies would upset the mix have their last copy cut at a word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantflow.llm.tables import WORD_PATTERN, laid_out, row_key, saved, text_rows

# A document (with its repeated rows) above this share of its source's target is taken word by word, not in whole copies.
CUT_SHARE = 0.02
STEPS_PER_OCTAVE = 16
NEWTON_STEPS = 50
# Repeated rows are listed in arrays of at most this length.
ROWS_AT_ONCE = 10_000


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Token target per source: shares of all tokens by weight, capped at ``max_repeats`` times the source.

    ``sources`` has one row per ``source`` with its ``source_size``, and gets ``target``.
    Sources in code point order, null last, take the weights in turn.  What a capped source leaves is shared by
    weight among the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_level", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    table = (
        sources.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
        .withColumn("cap_level", F.col("cap") / F.col("weight"))
    )
    # With all sources of a lower cap level capped, this many tokens per weight are left for the rest.
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    table = table.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
        / F.sum("weight").over(rest),
    )
    level = F.min_by(F.when(F.col("level") <= F.col("cap_level"), F.col("level")),
                     F.when(F.col("level") <= F.col("cap_level"), F.col("cap_level"))).over(everything)
    return table.withColumn("target", F.least(F.col("cap"), F.col("weight") * level)).select(*sources.columns, "target")


def tilted_rate(multiplier: Column, octaves: Column, max_repeats: int) -> Column:
    """Copies wanted of a document whose size is ``octaves`` doublings; one without words stays as it is."""
    return F.least(F.exp(multiplier * octaves), F.lit(float(max_repeats)))


def balancing_multiplier(classes: Column, source_size: Column, target: Column, max_repeats: int) -> Column:
    """Newton steps on a source's dual, from the ``tokens`` of its size ``classes``.

    The multiplier lies between two bounds that close in; a step that leaves them halves them instead.
    """

    def add(sums: Column, part: Column) -> Column:
        rate = tilted_rate(sums["at"], part["octaves"], max_repeats)
        slope = F.when(rate < max_repeats, rate * part["octaves"] * part["tokens"]).otherwise(0.0)
        return F.struct(sums["at"].alias("at"), (sums["taken"] + rate * part["tokens"]).alias("taken"),
                        (sums["slope"] + slope).alias("slope"))

    def step(state: Column, _: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.lit(0.0).alias("taken"), F.lit(0.0).alias("slope"))

        def move(sums: Column) -> Column:
            low = F.when(sums["taken"] < target, sums["at"]).otherwise(state["low"])
            high = F.when(sums["taken"] < target, state["high"]).otherwise(sums["at"])
            newton = sums["at"] + F.try_divide(target - sums["taken"], sums["slope"])
            at = (F.when(F.abs(sums["taken"] - target) <= target * 1e-12, sums["at"])
                  .when(newton.between(low, high), newton).otherwise((low + high) / 2))
            return F.struct(at.alias("at"), low.alias("low"), high.alias("high"))

        return F.transform(F.array(F.aggregate(classes, start, add)), move)[0]

    # The shortest document with a word is one doubling long, which bounds the multiplier on both sides.
    low = F.least(F.lit(0.0), F.log(target / source_size))
    bounds = F.struct(F.lit(0.0).alias("at"), low.alias("low"), F.log(F.lit(float(max_repeats))).alias("high"))
    solved = F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), bounds, step)["at"]
    return F.when((source_size > 0) & (target > 0), solved).otherwise(0.0)


def balanced_units(docs: DataFrame, weights: Sequence[float], max_repeats: int, id_col: str, text_col: str,
                   source_col: str) -> DataFrame:
    """One line per different row of ``docs``: its key, id, source, ``size``, ``n_rows``, ``rate`` and ``taken`` words."""
    octaves = F.floor(F.log2(F.col("size") + F.lit(1.0)) * STEPS_PER_OCTAVE) / F.lit(float(STEPS_PER_OCTAVE))
    units = saved(
        text_rows(docs, id_col, text_col, F.col(source_col).alias("source"))
        .withColumn("size", F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long"))
        .groupBy("row_key", "doc_id", "source", "size").agg(F.count("*").alias("n_rows"))
        .withColumn("tokens", F.col("size") * F.col("n_rows"))
        .withColumn("octaves", octaves),
        "mix-sizes",
    )
    sources = (
        units.groupBy("source", "octaves").agg(F.sum("tokens").alias("tokens"))
        .groupBy("source").agg(F.sum("tokens").alias("source_size"),
                               F.array_sort(F.collect_list(F.struct("octaves", "tokens"))).alias("classes"))
    )
    multiplier = balancing_multiplier(F.col("classes"), F.col("source_size"), F.col("target"), max_repeats)
    solved = source_targets(sources, weights, max_repeats).select(
        F.col("source").alias("of_source"), "source_size", "target", multiplier.alias("multiplier"))
    rated = (
        units.join(solved, units["source"].eqNullSafe(solved["of_source"]))
        .withColumn("rate", tilted_rate(F.col("multiplier"), F.col("octaves"), max_repeats))
        .withColumn("cut", F.col("tokens") > F.col("target") * CUT_SHARE)
        .withColumn("longest_first", -F.col("tokens"))
        # Decimals add up to the same total in any order, so reruns agree.
        .withColumn("wanted", F.when(F.col("cut"), 0.0).otherwise(F.col("rate")).cast("decimal(18,15)"))
        .drop("of_source", "multiplier", "octaves")
    )
    placed = laid_out(rated, ["source", "longest_first", "row_key", "doc_id"], "wanted", "mix-order")
    copies = F.floor(F.col("before") + F.col("wanted") + F.lit(0.5)) - F.floor(F.col("before") + F.lit(0.5))
    taken = F.when(F.col("cut"), F.round(F.col("rate") * F.col("size"))).otherwise(copies * F.col("size"))
    return placed.withColumn("taken", taken.cast("long")).withColumn(
        "copies", F.when(F.col("cut"), F.floor(F.col("taken") / F.col("size"))).otherwise(copies).cast("int"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Copies per document so that each source's words meet its target.

    Returns one line per document row: ``doc_id``, ``source``, ``size`` (words;
    null text: 0), ``source_size``, ``target``, ``rate``, whole ``copies`` (0 to
    ``max_repeats``) and ``taken``, the words of these copies and of a last one
    that is cut at a word; only documents above ``CUT_SHARE`` of their source's
    target have such a part.  A null source is a source of its own.  Repeated
    rows get equal copies; texts without words are kept once.  An empty table
    gives an empty result.  Only built-in column functions run, and reruns agree.
    """
    units = balanced_units(docs, weights, max_repeats, id_col, text_col, source_col)
    runs = F.explode(F.sequence(F.lit(0), F.col("n_rows") - 1, F.lit(ROWS_AT_ONCE).cast("long")))
    row = F.explode(F.sequence(F.lit(1), F.least(F.lit(ROWS_AT_ONCE), F.col("n_rows") - F.col("_run")).cast("int")))
    return units.withColumn("_run", runs).withColumn("_row", row).select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies", "taken")


def repeat_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as ``mix_sources`` says, with its own columns.

    The last copy of a very long text may hold only its first words; ``n_chars`` follows the text.
    """
    units = balanced_units(docs, weights, max_repeats, "doc_id", "text", "source").where("copies > 0 OR taken > 0")
    part = F.col("taken") - F.col("copies") * F.col("size")
    lengths = F.concat(F.array_repeat(F.lit(None).cast("int"), F.col("copies")),
                       F.when(part > 0, F.array(part.cast("int"))).otherwise(F.array().cast("array<int>")))
    names = {c: f"doc_{i}" for i, c in enumerate(docs.columns)}
    text, chars = names["text"], names.get("n_chars")
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN + r"[\x20\x09-\x0D]*"), F.lit(0))
    shortened = F.array_join(F.slice(words, 1, F.col("words")), "")
    mixed = docs.withColumnsRenamed(names).withColumn("row_key", row_key(names["doc_id"], text))
    mixed = mixed.join(units.select("row_key", lengths.alias("lengths")), "row_key").withColumn("words", F.explode("lengths"))
    mixed = mixed.withColumn(text, F.when(F.col("words").isNull(), F.col(text)).otherwise(shortened))
    if chars:
        kind = docs.schema["n_chars"].dataType
        mixed = mixed.withColumn(chars, F.when(F.col("words").isNull(), F.col(chars)).otherwise(F.length(text).cast(kind)))
    return mixed.select(*(F.col(new).alias(old) for old, new in names.items()))
