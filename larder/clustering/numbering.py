"""Assign stable cluster labels that do not depend on random initialisation."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.config import MAX_CLUSTERS, PREDICTION
from larder.functions.sql_text import int_array
from larder.operators.small import collect_at_most
from larder.sources.scratch import store

# Page size for fetching overlaps, largest first. It does not affect the result.
OVERLAPS_PER_PAGE = 20_000


def renumbered(mapping: Mapping[int, int]) -> Column:
    """Return the prediction column relabelled using `mapping`."""
    old_labels = F.expr(int_array(mapping.keys()))
    new_labels = F.expr(int_array(mapping.values()))
    return F.map_from_arrays(old_labels, new_labels)[F.col(PREDICTION)]


def label_mapping_by_centre(df: DataFrame, features: Sequence[str]) -> dict[int, int]:
    """Map labels to 0-based ranks by ascending means in feature order, then by old label.

    Means are rounded to ten decimal places so that equal means tie regardless of summation
    order, and the next feature breaks the tie.
    """
    means_df = df.groupBy(PREDICTION).agg(
        *(F.round(F.avg(feature), 10) for feature in features)
    )
    ranked = sorted(
        (mean, old)
        for old, *mean in collect_at_most(means_df, MAX_CLUSTERS, "clusters")
    )
    return {old: new for new, (_, old) in enumerate(ranked)}


def count_cluster_overlaps(
    published: DataFrame,
    batch: DataFrame,
    key: str,
    how: str = "full",
    missing: int | None = None,
) -> DataFrame:
    """Count products per (`old_prediction`, `new_prediction`), filling nulls with `missing`."""
    old_df = published.select(key, F.col(PREDICTION).alias("old_prediction"))
    new_df = batch.select(key, F.col(PREDICTION).alias("new_prediction"))
    pairs_df = old_df.join(new_df, key, how).drop(key)
    if missing is not None:
        pairs_df = pairs_df.fillna(missing)
    return pairs_df.groupBy(*pairs_df.columns).agg(F.count("*").alias("n_products"))


def label_mapping_by_overlap(
    published: DataFrame, batch: DataFrame, key: str
) -> dict[int, int]:
    """Map the batch's cluster labels to published labels by product overlap.

    Clusters are matched one-to-one, largest overlap first; ties go to the lowest new label, then
    the lowest old label. Unmatched clusters get new labels above the highest published label.
    """
    overlaps_df = store(
        count_cluster_overlaps(published, batch, key).toDF("old", "new", "size")
    )
    max_old_labels = dict(
        collect_at_most(
            overlaps_df.groupBy("new").max("old"), MAX_CLUSTERS + 1, "clusters"
        )
    )
    mapping = _match_clusters_greedily(overlaps_df.dropna())
    next_label = (
        max((old for old in max_old_labels.values() if old is not None), default=-1) + 1
    )
    unmatched = sorted(max_old_labels.keys() - mapping.keys() - {None})
    return mapping | {new: label for label, new in enumerate(unmatched, next_label)}


def _match_clusters_greedily(overlaps_df: DataFrame) -> dict[int, int]:
    """Match clusters page by page. Excluding matched clusters prunes most remaining overlaps."""
    mapping: dict[int, int] = {}
    used_labels: set[int] = set()
    while True:
        unmatched_df = overlaps_df.filter(
            ~F.col("new").isin(*mapping) & ~F.col("old").isin(*used_labels)
        )
        page = unmatched_df.orderBy(F.desc("size"), "new", "old").take(
            OVERLAPS_PER_PAGE
        )
        for old, new, _ in page:
            if new not in mapping and old not in used_labels:
                mapping[new] = old
                used_labels.add(old)
        if len(page) < OVERLAPS_PER_PAGE:
            return mapping
