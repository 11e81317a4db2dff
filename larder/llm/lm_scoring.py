"""Document scoring with a stupid-backoff language model (Brants et al., EMNLP 2007).

Each n-gram order has its own count table, partitioned by n-gram hash. Document n-grams are
joined to one table at a time (see `word_blocks`), so disk usage does not grow with the order.
Counts are never pruned, and no table is broadcast or collected to a single node.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.errors import ConfigError
from larder.llm.frames import staged
from larder.llm.word_blocks import Block, Totals, WordBlocks

_SCORES_SCHEMA = (
    "doc_id long, n_words long, n_unseen long, n_backoffs long, log10_score double"
)


@staged
def score_documents(
    docs: DataFrame,
    reference: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each word given its context and sum the log scores per document.

    A word's score is count(context, word) / count(context), where the context is up to
    `order` - 1 preceding words. An unseen n-gram scores `backoff` times the score for a context
    one word shorter. The unigram score is count(word) / N, where N is the total word count, and
    an out-of-vocabulary word scores `backoff` / (N + 1).

    Counts come from the `text` column of `reference`. The default is leave-one-out counts over
    `docs`: including a document's own n-grams would leave none unseen, so even gibberish would
    look fluent.

    Returns `doc_id`, `n_words`, `n_unseen`, `n_backoffs`, `log10_score` and `perplexity` for each
    input row. Text that is null or has no words scores 0 with a null perplexity. IDs may be null
    or duplicated, and duplicate rows contribute to each other's counts. Other columns are ignored,
    and empty input returns an empty result.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ConfigError(
            "the order must be at least 1 and the backoff factor in (0, 1]"
        )
    doc_blocks = _blocks(docs, counted=reference is None)
    ref_blocks = all_blocks = doc_blocks
    if reference is not None:
        ref_blocks = _blocks(reference.withColumn("doc_id", F.lit(None)), counted=True)
        all_blocks = doc_blocks.beside(ref_blocks)

    counts = [
        all_blocks.reduce_by_key(partial(_count_ngrams, n), np.add)
        for n in range(1, order + 1)
    ]
    scores = doc_blocks.map_with(
        counts, partial(_score_block, ref_blocks.n_words, backoff), _SCORES_SCHEMA
    )
    return scores.withColumn(
        "perplexity", F.pow(10, -F.try_divide("log10_score", "n_words"))
    )


def _blocks(docs: DataFrame, counted: bool) -> WordBlocks:
    doc_id = F.col("doc_id").cast("long")
    return WordBlocks.of(docs.select(doc_id, F.lit(counted).alias("counted"), "text"))


def _is_counted(block: Block) -> bool:
    return block.documents.field("counted")[0].as_py()


def _count_ngrams(n: int, block: Block) -> tuple[np.ndarray, np.ndarray]:
    ngrams = block.words.ngram_hashes(n)[block.words.places() >= n - 1]
    keys, counts = np.unique(ngrams, return_counts=True)
    return keys, counts * _is_counted(block)


def _leave_one_out_counts(
    ngrams: np.ndarray, doc_indices: np.ndarray, totals: Totals, counted: bool
) -> np.ndarray:
    """Return the corpus count of each n-gram in a block, excluding its own document."""
    _, ngram_idx, block_counts = np.unique(
        ngrams, return_inverse=True, return_counts=True
    )
    _, pair_idx, doc_counts = np.unique(
        doc_indices << 32 | ngram_idx, return_inverse=True, return_counts=True
    )
    return (
        totals.complete(block_counts * counted)[ngram_idx]
        - doc_counts[pair_idx] * counted
    )


def _score_block(
    n_counted: int, backoff: float, block: Block, totals: list[Totals]
) -> dict[str, np.ndarray | pa.Array]:
    words, counted = block.words, _is_counted(block)
    doc_indices = words.owners()
    positions = words.places()
    context_counts = (n_counted - words.lengths * counted)[doc_indices]
    ratios = 1 / (context_counts + 1)
    n_backoffs = np.zeros(len(doc_indices), np.int64)
    unseen = np.ones(len(doc_indices), bool)

    for n, count_table in enumerate(totals, start=1):
        has_context = positions >= n - 1
        counts = np.zeros(len(doc_indices), np.int64)
        counts[has_context] = _leave_one_out_counts(
            words.ngram_hashes(n)[has_context],
            doc_indices[has_context],
            count_table,
            counted,
        )
        seen = counts > 0
        np.divide(counts, context_counts, out=ratios, where=seen)
        n_backoffs += has_context & ~seen
        unseen &= ~seen
        context_counts = np.roll(counts, 1)

    sum_by_document = partial(np.bincount, doc_indices, minlength=len(words.lengths))
    return {
        "doc_id": block.documents.field("doc_id"),
        "n_words": words.lengths,
        "n_unseen": sum_by_document(unseen),
        "n_backoffs": sum_by_document(n_backoffs),
        "log10_score": sum_by_document(
            np.log10(ratios) + n_backoffs * math.log10(backoff)
        ),
    }
