"""Connected components of near duplicates, computed without materialising all their pairs.

Similarity joins operate on *equivalence classes*: sets of rows that the join treats as identical.
Each class is a graph node, identified by the smallest `row_key` among its rows.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import ArrowColumn
from larder.llm.frames import MAX_RANK, stage

NODE_TYPE = "struct<rank: long, content: long>"
LINKS_SCHEMA = f"node {NODE_TYPE}, other {NODE_TYPE}, n_links long"


def summarise_links(
    nodes: ArrowColumn, class_sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Aggregate one task's (`left`, `right`) pairs into one `LINKS_SCHEMA` row per linked node.

    Nodes in the same local component get the same `other` node, and `n_links` counts the rows
    that these pairs link to the node. `class_sizes` is the number of rows in each node's class.
    """
    labels = np.arange(len(nodes))
    while not np.array_equal(a := labels[left], b := labels[right]):
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    counts = np.bincount(left, class_sizes[right], len(nodes))
    counts = (counts + np.bincount(right, class_sizes[left], len(nodes))).astype(
        np.int64
    )
    linked = np.flatnonzero(counts)
    local_roots = nodes.take(labels[linked])
    return pa.table(
        {"node": nodes.take(linked), "other": local_roots, "n_links": counts[linked]}
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to `root`, the smallest node in its connected component.

    `edges` has columns `node` and `other`. Each iteration points every node at its smallest
    neighbour, moves its other edges to that parent and shortcuts to the grandparent, until only
    star graphs remain (Liu and Tarjan, SOSA 2019). The iteration count is logarithmic in component
    size. Iterations use partial aggregates and joins of staged tables, which Spark splits on
    skewed keys, and never collect a node's adjacency list.
    """
    edges = edges.select(*_orient_edge(F.col("node"), F.col("other"))).filter(
        "node != other"
    )
    while True:
        parents = stage(edges.groupBy("node").agg(F.min("other").alias("root")))
        other_parents = parents.select(
            F.col("node").alias("other"), F.col("root").alias("above")
        )
        is_parent_edge = F.col("other") == F.col("root")
        source = F.when(is_parent_edge, F.col("node")).otherwise(F.col("root"))
        edges = stage(
            edges.join(parents, "node")
            .join(other_parents, "other", "left")
            .groupBy(*_orient_edge(source, F.coalesce("above", "other")))
            .agg(F.bool_or(~is_parent_edge | F.isnotnull("above")).alias("moved"))
        )
        if edges.filter("moved").isEmpty():
            return parents
        edges = edges.filter("node != other").drop("moved")


def _orient_edge(a: Column, b: Column) -> tuple[Column, Column]:
    return F.greatest(a, b).alias("node"), F.least(a, b).alias("other")


def label_classes(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Label each class with its component `root` and add its cross-class links to `n_links`.

    `classes` has columns `node` and `n_links`. `links` is a staged table with `LINKS_SCHEMA`.
    """
    counts = links.groupBy("node").agg(F.sum("n_links").alias("n_outside"))
    joined = classes.join(counts, "node", "left").join(
        find_component_roots(links), "node", "left"
    )
    n_links = F.col("n_links") + F.coalesce("n_outside", F.lit(0))
    labelled = joined.withColumns(
        {"root": F.coalesce("root", "node"), "n_links": n_links}
    )
    return labelled.drop("n_outside")


def component_id(id_column: str) -> Column:
    """Return the id of the `root` row, or null if no row in the component has an id."""
    return F.coalesce(F.nullif("root.rank", F.lit(MAX_RANK)), id_column).alias(
        "component_id"
    )
