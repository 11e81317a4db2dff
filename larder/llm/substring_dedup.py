"""Exact substring deduplication across documents, using suffix automata.

The corpus is matched against itself. Streaming every document through every shard's automaton
would take quadratic time, so fingerprints are used to select candidates first:

1. Split texts into overlapping passages. Possible first occurrences of a duplicate go to their
   document's reference shard; possible duplicates are routed to the shards of their sources.
2. Build a suffix automaton for each shard on the executors.
3. Join the automata to the passages routed to them. The automata are broadcast unless their total
   size exceeds the limit; the result is the same either way.
4. Stream the passages through the automata. The matching statistics, which compare actual words
   rather than hashes, give the maximal spans to remove.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.errors import ConfigError
from larder.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    find_run_starts,
)
from larder.llm.components import NODE_TYPE
from larder.llm.frames import (
    MAX_RANK,
    row_key,
    salt_large_groups,
    stage,
    staged,
    total,
    unwrap_row,
    wrap_row,
)
from larder.llm.suffix_automaton import SuffixAutomaton, build_automaton
from larder.llm.word_blocks import Block, Totals, WordBlocks
from larder.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, Words
from larder.operators.quality import add_pushdown_barrier

PIECE_WINDOWS = 128
# An automaton takes about 400 bytes per word while it is built or used, and 12 when serialised.
SHARD_WORDS = 100_000
# When more words than this are routed to one shard, matching is split across several tasks.
STREAM_WORDS = 400_000

_PIECES = f"""
    key {NODE_TYPE}, start int, n_words int, words string, is_origin boolean, origins array<long>
"""
_AUTOMATA = "shard long, n_bytes long, automaton binary"
_SPANS = f"key {NODE_TYPE}, start int, end int"

Batches = Iterator[pa.RecordBatch]


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 13, max_broadcast_bytes: int = 32 << 20
) -> DataFrame:
    """Remove from `text` all spans of at least `min_words` words also found in a lower `doc_id`.

    Spans are matched against the original input, so the first document with a passage keeps it,
    and repeats within one document are preserved. Each word is removed with its trailing
    whitespace; the remaining text is unchanged.

    Adds `removed_spans` (sorted, maximal [`start`, `end`) ranges of zero-based word positions) and
    `n_removed`. Existing columns with these names are replaced; all other columns and all rows are
    preserved. Null text stays null, and fully duplicated text becomes empty. Rows with the same id
    are not deduplicated against each other, and null ids sort last.
    """
    if min_words < 1:
        raise ConfigError("a repeated span must have at least one word")
    spans = _find_repeated_spans(docs, min_words, max_broadcast_bytes)
    joined = wrap_row(docs, key=row_key()).join(spans, "key", "left")
    text = F.col("row.text")
    return unwrap_row(
        joined,
        text=F.when(F.isnull("spans"), text).otherwise(
            _remove_spans(text, F.col("spans"))
        ),
        removed_spans=F.coalesce("spans", F.array()),
        n_removed=F.coalesce("n_removed", F.lit(0)),
    )


def deduplicate_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Apply `remove_repeated_spans`, keep only the input columns and drop fully duplicated rows."""
    wrapped = wrap_row(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    # Blank the text in the struct that preserves the other columns, to avoid carrying it twice.
    wrapped = wrapped.withColumn("row", F.col("row").withField("text", F.lit("")))
    deduplicated = add_pushdown_barrier(remove_repeated_spans(wrapped, min_words))
    return unwrap_row(
        deduplicated.filter("n_removed = 0 OR text != ''"), text=F.col("text")
    )


@staged
def _find_repeated_spans(
    docs: DataFrame, min_words: int, max_broadcast_bytes: int
) -> DataFrame:
    candidates = _find_candidate_passages(docs, min_words)
    source_passages = candidates.filter("is_origin")
    n_shards = max(1, math.ceil(total(source_passages, "n_words") / SHARD_WORDS))

    def assign_shard(rank: Column) -> Column:
        return F.pmod(F.xxhash64(rank), F.lit(n_shards))

    shards = _batch_passages_by_shard(
        source_passages.withColumn("shard", assign_shard(F.col("key.rank"))),
        2 * SHARD_WORDS,
    )
    automata = stage(shards.mapInArrow(_build_automata, _AUTOMATA), "none")
    if total(automata, "n_bytes") <= max_broadcast_bytes:
        automata = F.broadcast(automata)

    target_shards = F.explode(F.array_distinct(F.transform("origins", assign_shard)))
    routed = _batch_passages_by_shard(
        candidates.withColumn("shard", target_shards), STREAM_WORDS
    ).join(automata, "shard")
    return _merged(routed.mapInArrow(partial(_match_passages, min_words), _SPANS))


@staged
def _find_candidate_passages(docs: DataFrame, n: int) -> DataFrame:
    blocks = WordBlocks.of(docs.select(row_key().alias("key"), "text"))
    # Nearly every window is distinct and carries an id, so a single wave would shuffle more data
    # than the text itself.
    min_ranks = blocks.reduce_by_key(
        partial(_min_rank_per_fingerprint, n), np.minimum, waves=2
    )
    return blocks.map_with([min_ranks], partial(_route_passages, n), _PIECES)


def _batch_passages_by_shard(pieces: DataFrame, max_words: int) -> DataFrame:
    """Group passages by `shard` into `pieces` arrays of up to roughly `max_words` words."""
    salted = salt_large_groups(
        pieces, ["shard"], F.col("n_words") / max_words, F.struct("key", "start")
    )
    passages = F.collect_set(F.struct("key", "start", "words")).alias("pieces")
    return salted.groupBy("shard", "part").agg(passages).drop("part")


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans; return `spans` and their total length per key."""
    window = Window.partitionBy("key").orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", F.col("start") > max_previous_end)
        .withColumn("run", F.count_if("after_gap").over(window))
        .groupBy("key", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("n_removed"),
        )
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in `spans` from the text, along with their trailing whitespace."""
    tokens = F.regexp_extract_all(
        text, F.lit(f"{WHITESPACE_PATTERN}*{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
    )
    # Bind the tokens to a lambda argument so they are evaluated once. As a column, a downstream
    # filter could make Spark inline the expression into the loop and re-tokenise for every word.
    return F.transform(
        F.array(tokens), lambda bound_tokens: _concat_outside_spans(bound_tokens, spans)
    )[0]


def _concat_outside_spans(tokens: Column, spans: Column) -> Column:
    """Concatenate the tokens that fall outside the spans."""
    starts = F.array_prepend(spans["end"], 0)
    ends = F.array_append(spans["start"], F.size(tokens))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.when(start < end, F.sequence(start, end - 1))
    )
    return F.array_join(
        F.transform(F.flatten(F.array_compact(gaps)), lambda i: tokens[i]), ""
    )


def _fingerprint_windows(
    n: int, block: Block
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct fingerprints, and each window's fingerprint index and document rank."""
    is_full_window = block.words.places() >= n - 1
    fingerprints, index = np.unique(
        block.words.ngram_hashes(n)[is_full_window], return_inverse=True
    )
    ranks = block.documents.field("key").field("rank").to_numpy()
    return (
        fingerprints,
        index,
        np.repeat(ranks, np.maximum(block.words.lengths - n + 1, 0)),
    )


def _min_rank_by_index(ranks: np.ndarray, index: np.ndarray, size: int) -> np.ndarray:
    min_ranks = np.full(size, MAX_RANK)
    np.minimum.at(min_ranks, index, ranks)
    return min_ranks


def _min_rank_per_fingerprint(n: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    fingerprints, index, ranks = _fingerprint_windows(n, block)
    return fingerprints, _min_rank_by_index(ranks, index, len(fingerprints))


def _route_passages(
    n: int, block: Block, totals: list[Totals]
) -> dict[str, np.ndarray | pa.Array]:
    """Return candidate source and duplicate passages, with the document ranks to match against."""
    fingerprints, index, ranks = _fingerprint_windows(n, block)
    min_ranks = totals[0].complete(_min_rank_by_index(ranks, index, len(fingerprints)))[
        index
    ]
    is_duplicate = min_ranks < ranks
    is_shared = totals[0].shared.copy()
    is_shared[index[is_duplicate]] = True

    lengths = block.words.lengths
    n_passages = (np.maximum(lengths - n + 1, 0) + PIECE_WINDOWS - 1) // PIECE_WINDOWS
    doc_indices = lengths_to_parent_indices(n_passages)
    starts = ranges(0, n_passages) * PIECE_WINDOWS
    n_words = np.minimum(lengths[doc_indices] - starts, PIECE_WINDOWS + n - 1)
    passage_indices = lengths_to_parent_indices(n_words - n + 1)

    is_source = (
        np.bincount(
            passage_indices[is_shared[index] & ~is_duplicate],
            minlength=len(doc_indices),
        )
        > 0
    )
    duplicate_passages = passage_indices[is_duplicate]
    source_ranks = min_ranks[is_duplicate]
    run_starts = find_run_starts(duplicate_passages, source_ranks)
    n_sources = np.bincount(duplicate_passages[run_starts], minlength=len(doc_indices))
    is_candidate = is_source | (n_sources > 0)
    return {
        "key": block.documents.field("key").take(doc_indices[is_candidate]),
        "start": starts[is_candidate],
        "n_words": n_words[is_candidate],
        "words": block.words.passages(
            (lengths_to_offsets(lengths)[doc_indices] + starts)[is_candidate],
            n_words[is_candidate],
        ),
        "is_origin": is_source[is_candidate],
        "origins": to_list_array(
            source_ranks[run_starts], lengths_to_offsets(n_sources[is_candidate])
        ),
    }


def _build_automata(batches: Batches) -> Batches:
    for batch in batches:
        for shard, passages in zip(batch["shard"].to_pylist(), batch["pieces"]):
            ranks = passages.values.field("key").field("rank").to_numpy()
            order = np.argsort(ranks)
            serialised = build_automaton(
                passages.values.field("words").take(order), ranks[order]
            )
            row = {"shard": shard, "n_bytes": len(serialised), "automaton": serialised}
            yield pa.RecordBatch.from_pylist([row])


def _match_passages(min_words: int, batches: Batches) -> Batches:
    for batch in batches:
        for serialised, passages in zip(batch["automaton"], batch["pieces"]):
            keys, starts, texts = passages.values.flatten()
            words = Words.split(texts)
            ranks = keys.field("rank").to_pylist()
            match_lengths = SuffixAutomaton(serialised.as_buffer()).matching_statistics(
                words, ranks
            )

            passage_indices = words.owners()
            positions = words.places()
            match_continues = (np.roll(match_lengths, -1) > match_lengths) & (
                np.roll(positions, -1) > 0
            )
            end_indices = np.flatnonzero(
                (match_lengths >= min_words) & ~match_continues
            )
            ends = (
                starts.to_numpy()[passage_indices[end_indices]]
                + positions[end_indices]
                + 1
            )
            start, end = (
                pa.array(bound, pa.int32())
                for bound in (ends - match_lengths[end_indices], ends)
            )
            yield pa.record_batch(
                {
                    "key": keys.take(passage_indices[end_indices]),
                    "start": start,
                    "end": end,
                }
            )
