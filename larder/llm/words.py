"""Whitespace tokenisation: a word is a maximal run of characters other than ASCII whitespace."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.llm.arrays import (
    to_list_array,
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null text returns an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, flattened and dictionary-encoded per batch."""

    vocabulary: pa.Array
    ids: np.ndarray
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), list_lengths(word_lists)
        )

    def lower_ascii(self) -> Self:
        """Return a copy with A-Z lowercased. Multiple IDs may then map to the same word."""
        return type(self)(pc.ascii_lower(self.vocabulary), self.ids, self.lengths)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return lengths_to_parent_indices(self.lengths)

    def places(self) -> np.ndarray:
        """Return each word's zero-based position within its text."""
        return ranges(0, self.lengths)

    def ngram_hashes(self, n: int) -> np.ndarray:
        """Return a 64-bit hash of the n-gram ending at each word, stable across batches.

        Near the start of a text, where fewer than `n` words are available, the prefix is hashed.
        """
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64
        )[self.ids]
        starts = lengths_to_offsets(self.lengths)[:-1][self.lengths > 0]
        hashes = word_hashes.copy()
        context = np.zeros_like(word_hashes)
        for _ in range(n - 1):
            np.multiply(hashes[:-1], _HASH_MULTIPLIER, out=context[1:])
            context[starts] = 0
            np.add(context, word_hashes, out=hashes)
        return hashes

    def passages(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Decode the given word spans into strings, with words separated by single spaces."""
        words = self.vocabulary.take(self.ids[ranges(starts, lengths)])
        return pc.binary_join(to_list_array(words, lengths_to_offsets(lengths)), " ")
