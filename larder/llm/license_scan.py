"""License notice detection: MinHash LSH finds candidate templates, exact containment verifies them.

Texts and templates are normalised to lowercase words, and a shingle is a word bigram. A notice is
a tiny part of its document, so signatures are computed over short sliding windows of shingles and
looked up in an index of all template windows.

A window over an exact copy of the shortest allowed template (three words) has a Jaccard similarity
of 2/4 with it, and a window with three of a longer template's four shingles has 3/5. The number of
bands is chosen so that a single window with similarity 1/2 is retrieved with the target recall.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from larder.errors import ConfigError
from larder.llm.arrays import lengths_to_offsets, lengths_to_parent_indices, ranges
from larder.llm.frames import use_small_batches
from larder.llm.license_templates import TEMPLATES, Template
from larder.llm.words import Words

WINDOW, STRIDE = 4, 2
WINDOW_SIMILARITY = 0.5
ROWS_PER_BAND = 2
# The index is broadcast, and takes about 400 bytes per template word.
MAX_TEMPLATE_WORDS = 200_000

_MATCHES_TYPE = """array<struct<
    license: string, category: string, start: int, end: int, containment: double
>>"""
_WINDOWS_PER_BATCH = 1 << 14
_PREFILTER_BITS = 18

# One LSH band: its hash multipliers, sorted template window keys, and each key's template index.
Band = tuple[np.ndarray, np.ndarray, np.ndarray]


class Match(NamedTuple):
    license: str
    category: str
    start: int
    end: int
    containment: float


def min_bands_for_recall(recall: float) -> int:
    """Return the minimum number of bands to achieve `recall` for windows at `WINDOW_SIMILARITY`."""
    return math.ceil(
        math.log1p(-recall) / math.log1p(-(WINDOW_SIMILARITY**ROWS_PER_BAND))
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Add or replace `licenses`, the notices found in the full `text`, ordered by position.

    A template matches when a span of at most 1.5 times its length contains at least
    `min_containment` of its distinct shingles. Overlapping matches are resolved by highest
    containment, then longest span, then name. Each match has `license`, `category`, `containment`,
    and `start` and `end` word offsets, where a word is a run of letters and digits.

    Null or empty text has no matches. Rows are processed independently without a shuffle, and all
    rows and other columns are preserved.
    """
    if not (0 < min_containment <= 1 and 0 < recall < 1):
        raise ConfigError("the containment must be in (0, 1] and the recall in (0, 1)")
    words = _normalise_and_split(
        pa.array([template.text for template in templates], pa.string())
    )
    if not templates or words.lengths.min() < 3 or len(words.ids) > MAX_TEMPLATE_WORDS:
        raise ConfigError(
            f"templates need 3 words each, and 1 to {MAX_TEMPLATE_WORDS} in all"
        )
    use_small_batches(docs.sparkSession)
    index = docs.sparkSession.sparkContext.broadcast(
        _build_lsh_index(words, min_bands_for_recall(recall))
    )
    labels = [(template.license, template.category) for template in templates]
    result_type = to_arrow_type(DataType.fromDDL(_MATCHES_TYPE))

    def scan_batch(texts: pa.Array) -> pa.Array:
        shingles, bands = index.value
        batch = _Shingled.of(_normalise_and_split(texts))
        matches_by_doc: list[list[Match]] = [[] for _ in range(len(texts))]
        template_ids, hits = _find_candidates(batch, bands)
        for template_id in np.unique(template_ids):
            template_hits = np.unique(hits[template_ids == template_id])
            for doc_index, *match in _verify_candidates(
                batch, template_hits, shingles[template_id], min_containment
            ):
                matches_by_doc[doc_index].append(Match(*labels[template_id], *match))
        return pa.array(
            [_drop_overlapping_matches(matches) for matches in matches_by_doc],
            result_type,
        )

    return docs.withColumn("licenses", F.arrow_udf(scan_batch, _MATCHES_TYPE)("text"))


def _normalise_and_split(texts: pa.Array) -> Words:
    return Words.split(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pN ]+", " ")
    )


class _Shingled(NamedTuple):
    """Flattened 64-bit shingle hashes for a batch of texts, with per-text offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: Words) -> "_Shingled":
        counts = np.maximum(words.lengths - 1, 0)
        return cls(
            words.ngram_hashes(2)[words.places() > 0], lengths_to_offsets(counts)
        )

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def windows(self, stride: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the window start offsets and a matrix with one column of shingles per window.

        Short windows are padded by repeating their last shingle.
        """
        counts = np.diff(self.offsets)
        n_windows = (np.maximum(counts - WINDOW, 0) + stride - 1) // stride + (
            counts > 0
        )
        doc_indices = lengths_to_parent_indices(n_windows)
        starts = self.offsets[doc_indices] + ranges(0, n_windows) * stride
        positions = np.minimum(
            starts + np.arange(WINDOW)[:, None], self.offsets[doc_indices + 1] - 1
        )
        return starts, (self.hashes >> 32).astype(np.uint32)[positions]


def _band_keys(windows: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Compute each window's MinHash key for one band. An odd multiplier permutes the hashes."""
    return sum(
        (windows * multiplier).min(axis=0) * multiplier for multiplier in multipliers
    )


def _build_lsh_index(words: Words, n_bands: int) -> tuple[list[np.ndarray], list[Band]]:
    """Return each template's shingles and the LSH bands of all template windows at stride 1."""
    templates, bands = _Shingled.of(words), []
    starts, windows = templates.windows(stride=1)
    random_ints = np.random.default_rng(0).integers(
        2**32, size=(n_bands, ROWS_PER_BAND), dtype=np.uint32
    )
    for multipliers in random_ints | 1:
        keys = _band_keys(windows, multipliers)
        order = np.argsort(keys)
        bands.append((multipliers, keys[order], templates.owners(starts)[order]))
    return np.split(templates.hashes, templates.offsets[1:-1]), bands


def _find_candidates(
    batch: _Shingled, bands: list[Band]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the template index and the text window's start offset for each band collision."""
    starts, windows = batch.windows(STRIDE)
    chunks = np.array_split(windows, len(starts) // _WINDOWS_PER_BATCH + 1, axis=1)
    candidate_ids, hits = [], []
    for multipliers, template_keys, template_ids in bands:
        keys = np.concatenate([_band_keys(chunk, multipliers) for chunk in chunks])
        # Nearly all windows match nothing, so prefilter on leading bits to skip the binary search.
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[template_keys >> 32 - _PREFILTER_BITS] = True
        probe_indices = np.flatnonzero(prefilter.take(keys >> 32 - _PREFILTER_BITS))
        match_starts = np.searchsorted(template_keys, keys[probe_indices], "left")
        counts = (
            np.searchsorted(template_keys, keys[probe_indices], "right") - match_starts
        )
        candidate_ids.append(template_ids[ranges(match_starts, counts)])
        hits.append(np.repeat(starts[probe_indices], counts))
    return np.concatenate(candidate_ids), np.concatenate(hits)


def _verify_candidates(
    batch: _Shingled, hits: np.ndarray, template: np.ndarray, min_containment: float
) -> Iterator[tuple[int, int, int, float]]:
    """Yield the document index, word range and containment of the best span around each hit.

    Spans below `min_containment` are skipped.
    """
    template_shingles = np.unique(template)
    max_span = math.ceil(1.5 * len(template))
    doc_indices = batch.owners(hits)
    starts = np.maximum(hits - max_span + 1, batch.offsets[doc_indices])
    ends = np.minimum(hits + WINDOW + max_span - 1, batch.offsets[doc_indices + 1])
    disjoint_starts = np.maximum(starts, np.append(0, ends[:-1]))
    search_positions = ranges(disjoint_starts, ends - disjoint_starts)
    shared = search_positions[
        pc.is_in(batch.hashes[search_positions], pa.array(template_shingles)).to_numpy(
            False
        )
    ]

    lows = np.searchsorted(shared, starts)
    highs = np.searchsorted(shared, ends)
    can_match = (highs - lows) / len(template_shingles) >= min_containment
    for doc_index, low, high in set(
        zip(doc_indices[can_match], lows[can_match], highs[can_match])
    ):
        positions = (shared[low:high] - batch.offsets[doc_index]).tolist()
        count, start, end = _find_best_span(
            positions, batch.hashes[shared[low:high]].tolist(), max_span
        )
        if count / len(template_shingles) >= min_containment:
            yield doc_index, start, end + 2, count / len(template_shingles)


def _find_best_span(
    positions: list[int], shingles: list[int], max_span: int
) -> tuple[int, int, int]:
    """Find the span of at most `max_span` positions with the most distinct shingles.

    Returns its distinct shingle count and its first and last positions.
    """
    window_counts: Counter[int] = Counter()
    best, left = (0, 0, 0), 0
    for position, shingle in zip(positions, shingles):
        window_counts[shingle] += 1
        while (
            position - positions[left] >= max_span or window_counts[shingles[left]] > 1
        ):
            window_counts[shingles[left]] -= 1
            if not window_counts[shingles[left]]:
                del window_counts[shingles[left]]
            left += 1
        if len(window_counts) > best[0]:
            best = (len(window_counts), positions[left], position)
    return best


def _drop_overlapping_matches(matches: list[Match]) -> list[Match]:
    selected: list[Match] = []
    for match in sorted(
        set(matches), key=lambda m: (-m.containment, m.start - m.end, m)
    ):
        insert_index = bisect_left(selected, match.end, key=lambda m: m.start)
        if not insert_index or selected[insert_index - 1].end <= match.start:
            selected.insert(insert_index, match)
    return selected
