"""Exact Jaccard self-join of documents on word shingles, using set-relation skipping.

This is a distributed implementation of Wang, Qin, Lin, Zhang and Chang (VLDB 2017):

1. Compute each shingle's document frequency. Shingles unique to one document are dropped from its
   set but still count towards its size, which prunes most documents and makes many others equal.
2. Group equal sets into equivalence classes, and highly similar classes into families
   (`set_families`).
3. Generate candidate family pairs from an inverted index of their rarest shingles, using position
   to skip blocks of each posting list (`prefix_index`).
4. Compare two families by their leaders, and derive the results for all other members from that.
   Tasks emit link counts and spanning edges rather than all pairs (`components`).

Shingles are compared by 64-bit hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.errors import ConfigError
from larder.llm.arrays import to_binary_array, lengths_to_offsets, find_run_starts
from larder.llm.components import NODE_TYPE, component_id, label_classes
from larder.llm.frames import row_key, stage, staged, unwrap_row, wrap_row
from larder.llm.prefix_index import find_candidate_pairs
from larder.llm.set_families import (
    build_families,
    meets_jaccard_threshold,
    link_families,
)
from larder.llm.word_blocks import Block, Totals, WordBlocks

_SETS_SCHEMA = f"doc_id long, key {NODE_TYPE}, size long, anchor long, tokens binary"
_CLASS_KEY_COLUMNS = ("size", "anchor", "signature")


@staged
def jaccard_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `percent` / 100.

    ASCII letters are lowercased first. Text with fewer than `shingle_words` words has one shingle.
    Text that is null or has no words has no shingles and is never linked.

    Returns one row per input row, with `doc_id`, `n_shingles`, `component_id` (the smallest id in
    the connected component), `n_links` (the number of other rows directly linked), `kept` (whether
    the row sorts first in its component) and `key` (its `row_key`).

    Rows that share an id are compared by their own text, and duplicate rows link to each other.
    Null ids sort last, so `component_id` is null only if every id in the component is null. Other
    columns are ignored, and empty input yields empty output.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ConfigError(
            "shingles need at least one word, and the percentage must be 1 to 100"
        )
    sets = _build_shingle_sets(docs, shingle_words, percent)
    candidates = sets.filter(F.isnotnull("anchor"))
    classes = stage(_build_equivalence_classes(candidates, percent))
    links = _links(classes, percent)
    labels = label_classes(
        classes.select(*_CLASS_KEY_COLUMNS, "node", "n_links"), links
    ).drop("node")

    singletons = sets.filter(F.isnull("anchor")).withColumn("n_links", F.lit(0))
    labelled = candidates.join(labels, list(_CLASS_KEY_COLUMNS)).unionByName(
        singletons, allowMissingColumns=True
    )
    # Rows in the same class do not necessarily match, so a row with no links is its own root.
    root = F.when(F.col("n_links") > 0, F.col("root")).otherwise(F.col("key"))
    return labelled.withColumn("root", root).select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component_id("doc_id"),
        "n_links",
        (F.col("key") == F.col("root")).alias("kept"),
        "key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the first row of each group from `jaccard_groups`, with all its columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    representative_keys = _get_representative_keys(docs, shingle_words, percent)
    return unwrap_row(
        wrap_row(docs, key=row_key())
        .join(representative_keys, "key", "semi")
        .dropDuplicates(["key"])
    )


@staged
def _get_representative_keys(docs: DataFrame, n: int, percent: int) -> DataFrame:
    return jaccard_groups(docs, n, percent).filter("kept").select("key")


@staged
def _links(classes: DataFrame, percent: int) -> DataFrame:
    families = build_families(classes, percent)
    return link_families(families, find_candidate_pairs(families), percent)


@staged
def _build_shingle_sets(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Compute each row's set size, plus `anchor` and `tokens` if it shares enough to match."""
    keyed = docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), "text")
    blocks = WordBlocks.of(keyed)
    frequencies = blocks.reduce_by_key(partial(_count_document_frequencies, n), np.add)
    sets = blocks.map_with(
        [frequencies], partial(_find_shared_shingles, n, percent), _SETS_SCHEMA
    )
    return sets.withColumn("signature", F.xxhash64("tokens"))


def _build_equivalence_classes(sets: DataFrame, percent: int) -> DataFrame:
    """Group sets by size and tokens. Any two rows in a class share exactly those tokens."""
    classes = sets.groupBy(*_CLASS_KEY_COLUMNS).agg(
        F.min("key").alias("node"),
        F.count("*").alias("copies"),
        F.first("tokens").alias("tokens"),
    )
    members_match = meets_jaccard_threshold(
        F.length("tokens") / 8, F.col("size"), F.col("size"), percent
    )
    return classes.withColumn(
        "n_links", F.when(members_match, F.col("copies") - 1).otherwise(0)
    )


def _index_shingles(n: int, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the block's distinct shingles and distinct (document index, shingle index) pairs."""
    words = block.words.lower_ascii()
    doc_indices = words.owners()
    is_shingle_end = words.places() >= (np.minimum(words.lengths, n) - 1)[doc_indices]
    shingles, shingle_indices = np.unique(
        words.ngram_hashes(n)[is_shingle_end], return_inverse=True
    )
    pairs = np.sort(doc_indices[is_shingle_end] << 32 | shingle_indices)
    pairs = pairs[find_run_starts(pairs)]
    return shingles, pairs >> 32, pairs & 0xFFFFFFFF


def _count_document_frequencies(n: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    shingles, _, shingle_indices = _index_shingles(n, block)
    return shingles, np.bincount(shingle_indices)


def _find_shared_shingles(
    n: int, percent: int, block: Block, totals: list[Totals]
) -> dict[str, np.ndarray | pa.Array]:
    """Find each document's tokens: shingles that also occur in another document, rarest first."""
    shingles, doc_indices, shingle_indices = _index_shingles(n, block)
    frequencies = totals[0].complete(np.bincount(shingle_indices))[shingle_indices]
    sizes = np.bincount(doc_indices, minlength=len(block.documents))
    n_tokens = np.bincount(doc_indices[frequencies > 1], minlength=len(sizes))
    n_tokens[100 * n_tokens < percent * sizes] = 0

    shared = np.flatnonzero((frequencies > 1) & (n_tokens > 0)[doc_indices])
    shared = shared[np.lexsort((frequencies[shared], doc_indices[shared]))]
    tokens = shingles[shingle_indices[shared]].view(np.int64)
    return {
        "doc_id": block.documents.field("doc_id"),
        "key": block.documents.field("key"),
        "size": sizes,
        "anchor": _select_anchor_tokens(
            tokens, frequencies[shared], doc_indices[shared], n_tokens
        ),
        "tokens": to_binary_array(tokens, lengths_to_offsets(n_tokens)),
    }


def _select_anchor_tokens(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    doc_indices: np.ndarray,
    n_tokens: np.ndarray,
) -> pa.Array:
    """Select one anchor token per set, such that highly similar sets likely get the same one.

    The anchor is the smallest token with at least half the set's median frequency. Rarer tokens
    come from document-specific edits and would fragment a large group of near duplicates.
    """
    medians = frequencies[
        (lengths_to_offsets(n_tokens)[:-1] + n_tokens // 2)[doc_indices]
    ]
    is_common = 2 * frequencies >= medians
    anchors = np.full(len(n_tokens), np.iinfo(np.int64).max)
    np.minimum.at(anchors, doc_indices[is_common], tokens[is_common])
    return pa.array(anchors, mask=n_tokens == 0)
