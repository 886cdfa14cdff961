"""Packing documents into fixed-length token sequences along a space-filling curve.

Each document's tokens are hashed into a vector and projected to a few
dimensions; the Hilbert key of that point puts documents with alike wording
next to each other.  Documents are laid end to end in key order and cut every
``length`` tokens, so only the very last sequence has padding.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.llm.tables import laid_out, map_rows, saved, text_rows

DIMENSIONS, BITS = 4, 12
HASH_BUCKETS = 4096
# Words whose ids a worker remembers; the memory starts anew when it is full.
WORD_MEMORY = 450_000
# str.split() also splits at these four control characters, which the tokenizer keeps.
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
# Punctuation that often follows a word, and letters whose lower case depends on their neighbours.
ENDINGS = ".,;:!?%$*#&"
CASE_BY_CONTEXT = ("\u03a3", "\u0130")


# Byte-level BPE writes a byte as the character of that number if it is printable, and others as 256 and up.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(sorted(set(range(256)) - _PRINTABLE))}


class Memory(dict):
    """A dictionary that works out what it lacks."""

    def __init__(self, work_out: Callable[[str], bytes]) -> None:
        super().__init__()
        self._work_out = work_out

    def __missing__(self, key: str) -> bytes:
        self[key] = value = self._work_out(key)
        return value


class WordTokenizer:
    """Token ids of whole texts, with each distinct word tokenized once.

    The vocabulary is lower-case, drops white space and never merges across it
    or between letters and punctuation, so the ids of a text are those of its
    words in turn, and a word's are those of its letters and of what follows.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self.kind = "H" if self._tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self._words = Memory(self._word)

    def _encode(self, text: str) -> bytes:
        return array(self.kind, self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_letters(self, letters: str) -> bytes:
        """The same for lower-case letters, which are one piece of byte-level BPE as they are."""
        if not letters.isascii():
            if not is_normalized("NFC", letters):
                return self._encode(letters)
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return array(self.kind, [token.id for token in self._tokenizer.model.tokenize(letters)]).tobytes()

    def _word(self, word: str) -> bytes:
        letters = word.rstrip(ENDINGS)
        # Normalizing can turn a letter into a letter and a mark, which then belongs to what follows.
        if not letters.isalpha() or any(c in letters for c in CASE_BY_CONTEXT) or not is_normalized("NFC", word):
            return self._encode(word)
        lower, ending = letters.lower(), word[len(letters) :]
        if lower == word:
            return self._encode_letters(lower)
        return self._words[lower] + self._words[ending] if ending else self._words[lower]

    def ids(self, text: str) -> bytes:
        """The ids of ``text`` without special tokens, as unsigned numbers of type ``kind``."""
        if any(c in text for c in SEPARATORS):
            return self._encode(text)
        if len(self._words) > WORD_MEMORY:
            self._words.clear()
        return b"".join(map(self._words.__getitem__, text.split()))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per worker process."""
    return WordTokenizer(path)


def hilbert_keys(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position of each row of ``points`` (non-negative integers below ``2 ** bits``) on a Hilbert curve."""
    x = points.astype(np.int64).T.copy()
    top = 1 << (bits - 1)
    q = top
    while q > 1:  # undo the rotations and reflections of each level, from the coarsest
        low = q - 1
        for i in range(len(x)):
            upper = (x[i] & q) != 0
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):  # Gray code to binary
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    q = top
    while q > 1:
        flip ^= np.where(x[-1] & q, q - 1, 0)
        q >>= 1
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = (key << 1) | ((row >> bit) & 1)
    return key


def document_points(token_ids: list[np.ndarray]) -> np.ndarray:
    """Grid points of documents: the mean random direction of their hashed tokens, squashed to the grid."""
    directions = np.random.default_rng(20).standard_normal((HASH_BUCKETS, DIMENSIONS))
    means = np.zeros((len(token_ids), DIMENSIONS))
    for i, ids in enumerate(token_ids):
        if len(ids):
            hashed = ids.astype(np.uint32) * np.uint32(2654435761) >> np.uint32(20)
            counts = np.bincount(hashed, minlength=HASH_BUCKETS)
            means[i] = np.sqrt(counts) @ directions / np.sqrt(len(ids))
    return ((np.tanh(means / 2) + 1) / 2 * ((1 << BITS) - 1)).astype(np.int64)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 2048,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    Each document is its token ids and ``end_id``; a null or empty text is the
    end id alone.  One row per piece: ``doc_id``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence,
    gapless from 0.  Repeated rows are packed once each.
    """
    rows = text_rows(docs, id_col, text_col)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(tokenizer_file)
        end = array(tokenizer.kind, [end_id]).tobytes()
        for batch in batches:
            ids = [tokenizer.ids(text) for text in batch["text"]]
            curve = hilbert_keys(document_points([np.frombuffer(x, tokenizer.kind) for x in ids]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], "row_key": batch["row_key"], "ids": [x + end for x in ids],
                                "n_tokens": [len(x) // len(end) + 1 for x in ids], "curve": curve})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kind = word_tokenizer(tokenizer_file).kind
        for batch in batches:
            pieces = []
            for doc_id, packed, first in zip(batch["doc_id"], batch["ids"], batch["before"]):
                ids, start = np.frombuffer(packed, kind).astype("<u4"), 0
                while start < len(ids):
                    sequence, offset = divmod(first + start, length)
                    end = min(len(ids), start + length - offset)
                    pieces.append((doc_id, start, end - start, zlib.crc32(ids[start:end].tobytes()), len(ids), sequence,
                                   offset))
                    start = end
            columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            yield pd.DataFrame(pieces, columns=columns).astype({"doc_id": batch["doc_id"].dtype})

    # Tokenized once and written; the row number is fixed from then on.
    tokens = map_rows(
        rows.select("doc_id", "row_key", "text"), place, "doc_id string, row_key long, ids binary, n_tokens long, curve long")
    tokens = saved(tokens.withColumn("row", F.monotonically_increasing_id()), "packing-tokens")
    places = laid_out(tokens.select("row", "row_key", "n_tokens", "curve"), ["curve", "row_key", "row"], "n_tokens",
                      "packing-order")
    schema = ("doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long")
    placed = tokens.select("doc_id", "row", "ids").join(places.select("row", "before"), "row")
    return map_rows(placed.select("doc_id", "ids", "before"), cut, schema)
