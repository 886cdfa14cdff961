"""Language of texts, by hyperdimensional profiles.

Every letter has a random vector of -1 and 1.  Three letters in a row are bound
into one vector: the first letter's is permuted twice, the second's once, and the
three are multiplied.  The sum of these vectors over a text is its profile, and
the sum over a language's texts, each scaled to length 1, is the language's
prototype.  A text has the language whose prototype is nearest by cosine.

Whatever is not a letter only separates words, and case does not matter.  Texts
without a letter, null and empty ones included, have no profile: they teach
nothing and are ``und``.  Languages that are equally near give the first in order.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"

DIMENSIONS = 1024
#: Vectors are kept as bits (1 stands for -1), in words of 64, so that binding is one exclusive or.
BITS_PER_WORD = 64
#: So many different letter triples are unpacked at once, whatever the length of a text.
BLOCK_TRIPLES = 4096
#: Texts are taken together up to about so many characters, so that they share the vectors of their triples.
CHARS_AT_ONCE = 400_000
#: Numbers below this are told apart by a table, larger ones by sorting.
TABLE_SIZE = 2**22
#: Profiles of length 1 are summed as whole numbers in this unit, so the order of summing changes nothing.
UNIT = 1e-9
#: A task hands on its sums when it holds so many languages.
LANGUAGES_IN_MEMORY = 1000


@lru_cache(maxsize=50_000)
def letter_bits(code_point: int) -> np.ndarray:
    """The random vector of a letter; it depends on the letter alone, so all workers agree."""
    return np.random.default_rng(code_point).integers(0, 2**64, DIMENSIONS // BITS_PER_WORD, np.uint64)


def profiles(texts: Sequence[str | None]) -> Iterator[tuple[int, np.ndarray]]:
    """Profiles of the texts as rows, a few texts at a time, each lot with the place of its first text.

    A profile is the sum of the vectors of all letter triples of a text, word
    ends included, scaled to length 1; it is all zero for a text without letters.
    """
    start = size = 0
    for place, text in enumerate(texts):
        size += len(text or "")
        if size > CHARS_AT_ONCE or place == len(texts) - 1:
            yield start, _bundle([f" {(text or '').lower()} " for text in texts[start : place + 1]])
            start, size = place + 1, 0


def _numbered(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``values``, all below ``limit``, in order, and which of them each value is."""
    if limit > TABLE_SIZE:
        return np.unique(values, return_inverse=True)
    seen = np.zeros(limit, np.int32)
    seen[values] = 1
    distinct = np.flatnonzero(seen)
    seen[distinct] = np.arange(len(distinct))
    return distinct, seen[values]


def _bundle(texts: list[str]) -> np.ndarray:
    """Profiles of texts in lower case, each with a space at either end."""
    code_points, at = _numbered(np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32), 0x110000)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    is_letter = np.array([chr(c).isalpha() for c in code_points])
    # Letters are numbered from 1; any run of other characters becomes one 0.
    at = np.where(is_letter, np.cumsum(is_letter), 0)[at]
    kept = np.append(True, (at[1:] > 0) | (at[:-1] > 0) | (owner[1:] != owner[:-1]))
    at, owner = at[kept], owner[kept]
    last = np.stack([letter_bits(c) for c in [ord(" "), *code_points[is_letter].tolist()]])
    middle, first = np.roll(last, 1, axis=1), np.roll(last, 2, axis=1)
    n = len(last)
    inside = owner[2:] == owner[:-2]
    triples, which = _numbered(((at[:-2] * n + at[1:-1]) * n + at[2:])[inside], n**3)
    owner = owner[2:][inside]
    sums = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(triples), BLOCK_TRIPLES):
        block = triples[start : start + BLOCK_TRIPLES]
        here = (which >= start) & (which < start + len(block))
        counts = np.bincount(owner[here] * len(block) + which[here] - start, minlength=len(texts) * len(block))
        bound = first[block // (n * n)] ^ middle[block // n % n] ^ last[block % n]
        signs = 1 - 2 * np.unpackbits(bound.view(np.uint8), axis=1).astype(np.float32)
        sums += counts.reshape(len(texts), -1).astype(np.float32) @ signs
    return sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)


def _add_profiles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums of the profiles of each language, as one row per language."""
    sums: dict[str, np.ndarray] = {}

    def rows() -> pd.DataFrame:
        return pd.DataFrame({"lang": list(sums), "parts": list(sums.values())})

    for batch in batches:
        langs = batch["lang"].tolist()
        for start, found in profiles(batch["text"].tolist()):
            for lang, own in zip(langs[start:], found):
                if own.any():
                    sums[lang] = sums.get(lang, 0) + np.rint(own / UNIT).astype(np.int64)
        if len(sums) > LANGUAGES_IN_MEMORY:
            yield rows()
            sums.clear()
    if sums:
        yield rows()


def prototypes(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> dict[str, np.ndarray]:
    """The prototype of every language of ``docs``, learned from all rows that have a language.

    The driver receives one vector per language.
    """
    known = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    sums = known.where("lang IS NOT NULL AND text IS NOT NULL").mapInPandas(_add_profiles, "lang string, parts array<long>")
    added = (
        sums.select("lang", F.posexplode("parts").alias("at", "part"))
        .groupBy("lang", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).cast("double").alias("part"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "part")))["part"].alias("parts"))
    )
    return {r["lang"]: np.array(r["parts"]) / max(np.linalg.norm(r["parts"]), 1e-12) for r in added.orderBy("lang").collect()}


def language(known: dict[str, np.ndarray], text: Column) -> Column:
    """The nearest language (``lang``) of a text and its cosine (``score``, 0 where it is negative or there is none)."""
    names = list(known)
    vectors = np.stack([known[name] for name in names]) if names else np.zeros((0, DIMENSIONS))

    @F.pandas_udf("lang string, score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        found = [(UNKNOWN, 0.0)] * len(texts)
        for start, own in profiles(texts.tolist()) if names else ():
            cosines = own @ vectors.T
            for at in np.flatnonzero(own.any(axis=1)):
                best = int(cosines[at].argmax())
                found[start + at] = (names[best], min(max(float(cosines[at, best]), 0.0), 1.0))
        return pd.DataFrame(found, columns=["lang", "score"])

    return nearest(text.cast("string"))
