"""Near-duplicate detection for embeddings, using collision counting on sorted random projections.

Two unit vectors at distance d differ on a Gaussian projection by N(0, d^2), so close ones usually
fall within a narrow window centred on either (Huang et al., VLDB 2015). Pairs that collide on
enough projections are verified exactly.

A window always contains a fixed fraction of all vectors, so counting over a whole table would take
quadratic time. Vectors are therefore hashed into LSH buckets (cells) of a few hundred by the signs
of additional projections, in several independent hash tables (layouts), and collisions are counted
within cells. The collision threshold and the number of layouts are both calibrated from the target
recall.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.errors import ConfigError
from larder.llm.arrays import to_list_array, list_lengths
from larder.llm.components import (
    LINKS_SCHEMA,
    component_id,
    label_classes,
    summarise_links,
)
from larder.llm.frames import (
    replicate_to_tiles,
    row_key,
    salt_large_groups,
    stage,
    staged,
    use_small_batches,
)

N_PROJECTIONS = 24
# Window half-width, as a multiple of the distance between vectors at the threshold.
WINDOW = 1.5
# Number of layouts per shuffle. Each needs as much disk space as the distinct vectors.
LAYOUTS_PER_PASS = 4

_MAX_VALUES_PER_BATCH = 1 << 20
_MAX_SIGN_BITS = 40


@dataclass(frozen=True)
class Calibration:
    """LSH parameters that achieve the target recall for a pair at exactly `min_cosine`."""

    min_cosine: float
    half_width: float
    min_collisions: int
    sign_bits: int
    n_layouts: int
    seed: int

    @classmethod
    def of(
        cls, min_cosine: float, recall: float, n_cells: float, seed: int = 0
    ) -> Self:
        """Calibrate, giving bucketing and collision counting half the false-negative budget each."""
        max_miss_rate = (1 - recall) / 2
        p = math.erf(WINDOW / math.sqrt(2))
        m = N_PROJECTIONS
        cdf = np.cumsum(
            [math.comb(m, k) * p**k * (1 - p) ** (m - k) for k in range(m + 1)]
        )
        min_collisions = int(np.searchsorted(cdf, max_miss_rate, "right"))

        bits = min(math.ceil(math.log2(max(n_cells, 1))), _MAX_SIGN_BITS)
        p_same_cell = (1 - math.acos(min_cosine) / math.pi) ** bits
        n_layouts = (
            math.ceil(math.log(max_miss_rate) / math.log1p(-p_same_cell)) if bits else 1
        )
        half_width = WINDOW * math.sqrt(2 - 2 * min_cosine)
        return cls(min_cosine, half_width, min_collisions, bits, n_layouts, seed)

    def projections(self, dimension: int) -> np.ndarray:
        return np.random.default_rng([self.seed, 0]).normal(
            size=(dimension, N_PROJECTIONS)
        )

    def hyperplanes(self, dimension: int) -> np.ndarray:
        shape = (self.n_layouts, dimension, self.sign_bits)
        return np.random.default_rng([self.seed, 1]).normal(size=shape)


@staged
def embedding_groups(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.999,
    cell_size: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Group rows whose `embedding` values have a cosine similarity of at least `min_cosine`.

    Similarity is computed in double precision, and no pair below the threshold is linked. A pair
    exactly at the threshold is found with probability `recall`, and closer pairs with higher
    probability. Oversized cells are split into tiles without losing any pairs.

    Returns one row per input row, with `vec_id`, `n_links` (the number of other rows directly
    linked), `component_id` (the smallest id in the connected component) and `kept` (whether that
    is the row's own id).

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked,
    nor are vectors of different dimensions. Rows that share an id are compared by their own
    vectors, and duplicate rows link to each other. Null ids sort last. Other columns are ignored,
    and empty input yields empty output.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ConfigError("the cosine and the recall must lie between 0 and 1")
    use_small_batches(vectors.sparkSession)
    settings = Calibration.of(min_cosine, recall, vectors.count() / cell_size, seed)
    keyed = vectors.select(
        F.col("vec_id").cast("long"),
        row_key("vec_id", "embedding").alias("key"),
        F.struct(*(F.xxhash64(F.lit(n), "embedding") for n in range(2))).alias(
            "digest"
        ),
        _is_valid_vector(F.col("embedding")).alias("usable"),
        "embedding",
    )
    valid = keyed.filter("usable")
    distinct = valid.groupBy("digest").agg(
        F.min("key").alias("node"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("vector"),
    )
    cell_keys_udf = F.arrow_udf(
        lambda batch: _compute_cell_keys(settings, batch), "array<long>"
    )
    classes = stage(distinct.withColumn("cells", cell_keys_udf("vector")))

    pass_starts = range(0, settings.n_layouts, LAYOUTS_PER_PASS)
    link_dfs = [
        stage(_link_layouts(classes, start, settings, 2 * cell_size))
        for start in pass_starts
    ]
    class_counts = classes.select(
        "digest", "node", (F.col("copies") - 1).alias("n_links")
    )
    labels = label_classes(class_counts, reduce(DataFrame.unionByName, link_dfs)).drop(
        "node"
    )

    invalid = keyed.filter("NOT usable").withColumns(
        {"n_links": F.lit(0), "root": F.col("key")}
    )
    labelled = valid.join(labels, "digest").unionByName(invalid)
    groups = labelled.select("vec_id", "n_links", component_id("vec_id"))
    return groups.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def count_collisions(
    queries: np.ndarray, points: np.ndarray, half_width: float
) -> np.ndarray:
    """Count the projections (columns) on which each point falls within each query's window."""
    counts = np.zeros((len(queries), len(points)), np.uint8)
    rank_type = np.min_scalar_type(len(points))
    ranks = np.empty(len(points), rank_type)
    for centres, values in zip(queries.T, points.T):
        order = np.argsort(values)
        ranks[order] = np.arange(len(points))
        start = np.searchsorted(values[order], centres - half_width, "left").astype(
            rank_type
        )
        end = np.searchsorted(values[order], centres + half_width, "right").astype(
            rank_type
        )
        # Unsigned subtraction wraps around, so ranks below the window also fail the comparison.
        counts += (ranks - start[:, None] < (end - start)[:, None]).view(np.uint8)
    return counts


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.coalesce(is_finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _link_layouts(
    classes: DataFrame, first_layout: int, settings: Calibration, part_size: int
) -> DataFrame:
    layout = F.posexplode("cells").alias("layout", "cell")
    bucketed = classes.select("node", "copies", "vector", "cells", layout)
    bucketed = bucketed.filter(
        F.col("layout").between(first_layout, first_layout + LAYOUTS_PER_PASS - 1)
    )
    salted = salt_large_groups(
        bucketed, ["layout", "cell"], F.lit(1 / part_size), F.col("node")
    )

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, settings)

    return (
        replicate_to_tiles(salted)
        .groupBy("layout", "cell", "low", "high")
        .applyInArrow(link_tile, LINKS_SCHEMA)
    )


def _as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack vectors as rows, scaling each by a power of two, which is exact and avoids overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _compute_cell_keys(settings: Calibration, vectors: pa.Array) -> pa.Array:
    """Compute each vector's cell key in every layout: its dimension followed by its sign bits."""
    dimensions = list_lengths(vectors)
    cells = np.empty((len(vectors), settings.n_layouts), np.int64)
    for dimension in np.unique(dimensions):
        mask = dimensions == dimension
        signs = _as_matrix(vectors.filter(mask)) @ settings.hyperplanes(dimension) > 0
        cells[mask] = (
            dimension << _MAX_SIGN_BITS | (signs @ 2 ** np.arange(settings.sign_bits)).T
        )
    return to_list_array(
        cells.ravel(), np.arange(len(vectors) + 1) * settings.n_layouts
    )


def _link_tile(tile: pa.Table, settings: Calibration) -> pa.Table:
    layout, low, high = (tile[name][0].as_py() for name in ("layout", "low", "high"))
    matrix = _as_matrix(tile["vector"].combine_chunks())
    norms = np.linalg.norm(matrix, axis=1)
    projected = matrix @ settings.projections(matrix.shape[1]) / norms[:, None]

    queries, points = (
        np.flatnonzero(tile["part"].to_numpy() == part) for part in (low, high)
    )
    counts = count_collisions(
        projected[queries], projected[points], settings.half_width
    )
    left, right = np.nonzero(counts >= settings.min_collisions)
    is_unique_pair = (left < right) | (low < high)
    left = queries[left[is_unique_pair]]
    right = points[right[is_unique_pair]]

    # Collision counts are the same in every layout, so skip pairs already seen in an earlier one.
    cells = tile["cells"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    for earlier_cells in cells.T[:layout]:
        is_new_pair = earlier_cells[left] != earlier_cells[right]
        left = left[is_new_pair]
        right = right[is_new_pair]

    is_match = np.empty(len(left), bool)
    batch_size = max(1, _MAX_VALUES_PER_BATCH // matrix.shape[1])
    for start in range(0, len(left), batch_size):
        a = left[start : start + batch_size]
        b = right[start : start + batch_size]
        cosines = np.vecdot(matrix[a], matrix[b]) / (norms[a] * norms[b])
        is_match[start : start + batch_size] = cosines >= settings.min_cosine
    return summarise_links(
        tile["node"], tile["copies"].to_numpy(), left[is_match], right[is_match]
    )
