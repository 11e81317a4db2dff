"""Incrementally maintained cluster sizes for edited products.

The state store holds each product's latest edit and its cluster. Each micro-batch emits only the
size deltas caused by its edits and applies them to the stored sizes, so cost scales with the batch
size rather than the number of products.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from larder.clustering.model import ClusterModel
from larder.clustering.scoring import assign_clusters
from larder.config import PREDICTION
from larder.operators.edits import filter_valid_edits
from larder.operators.small import create_local_dataframe
from larder.plans.warehouse import Warehouse
from larder.sources.versions import VersionedDocument
from larder.streaming.runner import read_feed_stream, get_model_scoped_name, start

JOB_NAME = "cluster_sizes"

_STATE_SCHEMA = f"edited_at long, update_id long, {PREDICTION} int"
_SIZE_DELTA_SCHEMA = f"{PREDICTION} long, change long"


def track_cluster_sizes(warehouse: Warehouse, model: ClusterModel) -> StreamingQuery:
    """Count each edited product exactly once, in the cluster of its latest valid edit."""
    output = _get_output_document(warehouse, model)
    if not output.current().number:
        output.replace({"batch_id": -1, "sizes": [0] * len(model.centres)})

    def apply_deltas(batch_df: DataFrame, batch_id: int) -> None:
        # Consume replayed batches too, because Spark only commits state once a batch is read.
        deltas = dict(batch_df.groupBy(PREDICTION).sum("change").collect())
        previous = output.read()
        if batch_id > previous["batch_id"]:
            sizes = [
                size + deltas.get(cluster, 0)
                for cluster, size in enumerate(previous["sizes"])
            ]
            output.replace({"batch_id": batch_id, "sizes": sizes})

    scored = assign_clusters(
        filter_valid_edits(read_feed_stream(warehouse), warehouse.spec), model
    )
    writer = _compute_size_deltas(scored, warehouse.spec.key).writeStream.foreachBatch(
        apply_deltas
    )
    return start(warehouse, get_model_scoped_name(JOB_NAME, model), writer)


def cluster_sizes(warehouse: Warehouse, model: ClusterModel) -> DataFrame:
    """Return the current `n_products` per cluster. Raises if this model was never tracked."""
    rows = enumerate(_get_output_document(warehouse, model).read()["sizes"])
    return create_local_dataframe(
        warehouse.spark, rows, f"{PREDICTION} int, n_products bigint"
    )


def _get_output_document(
    warehouse: Warehouse, model: ClusterModel
) -> VersionedDocument:
    return VersionedDocument(
        warehouse.spark, warehouse.path_of(get_model_scoped_name(JOB_NAME, model))
    )


def _compute_size_deltas(scored: DataFrame, key: str) -> DataFrame:
    """Emit a `change` of 1 for each cluster a product enters and -1 for each one it leaves."""

    def deduplicate_batches(pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Keep each batch's latest edit per key before the shuffle, to avoid skew from hot keys."""
        for pdf in pdfs:
            yield pdf.sort_values(["edited_at", "update_id"]).drop_duplicates(
                key, keep="last"
            )

    delta_cache: dict[tuple[int, int], pd.DataFrame] = {}

    def get_delta_pdf(cluster: int, delta: int) -> pd.DataFrame:
        """Return a one-row delta, cached per task because pandas DataFrames are slow to build."""
        if (cluster, delta) not in delta_cache:
            delta_cache[cluster, delta] = pd.DataFrame(
                [(cluster, delta)], columns=[PREDICTION, "change"]
            )
        return delta_cache[cluster, delta]

    def update_state(
        _: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest = max(tuple(edit.tolist()) for pdf in pdfs for _, edit in pdf.to_numpy())
        if not state.exists or latest > state.get:
            if state.exists:
                yield get_delta_pdf(state.get[-1], -1)
            state.update(latest)
            yield get_delta_pdf(latest[-1], 1)

    epoch_seconds = "CAST(edited_at - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(20, 6))"
    edited_at = F.expr(f"bigint({epoch_seconds} * 1000000)").alias("edited_at")
    edits = scored.select(key, edited_at, "update_id", PREDICTION)
    # Spark converts each column to pandas separately for every product, which dominates the job's
    # cost. One array column converts several times faster than three integer columns.
    edit = F.array("edited_at", "update_id", PREDICTION).alias("edit")
    by_product = (
        edits.mapInPandas(deduplicate_batches, edits.schema)
        .select(key, edit)
        .groupBy(key)
    )
    timeout = GroupStateTimeout.NoTimeout
    return by_product.applyInPandasWithState(
        update_state, _SIZE_DELTA_SCHEMA, _STATE_SCHEMA, "append", timeout
    )
