"""Streaming updates to cluster centres, with exponential decay of older edits.

Each centre is the weighted mean of its saved position and the valid edits assigned to it on
arrival. Weights decay hourly based on the feed's `received_at` timestamps, so the decay rate
is independent of batch size and processing time.
"""

import math
from dataclasses import dataclass, replace
from typing import Any, Self

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.clustering.model import ClusterModel
from larder.clustering.online import update_centres, aggregate_by_centre
from larder.config import PREDICTION
from larder.functions.sql_text import double_fields
from larder.operators.edits import deduplicate_edits, filter_valid_edits
from larder.operators.small import create_local_dataframe
from larder.plans.warehouse import Warehouse
from larder.sources.versions import VersionedDocument
from larder.streaming.runner import read_feed_stream, get_model_scoped_name, start


@dataclass(frozen=True, eq=False)
class AdaptedModel:
    """Model state after `batch_id`, with centre weights decayed to `hour` (Unix epoch hours)."""

    model: ClusterModel
    weights: np.ndarray
    hour: int | None = None
    n_updates: int = 0
    batch_id: int = -1

    def after(self, edits: DataFrame, batch_id: int, half_life_days: float) -> Self:
        """Return the new state after applying a micro-batch of edits."""
        if not (
            cluster_stats := _compute_decayed_sums(
                edits, self.model, half_life_days
            ).collect()
        ):
            return replace(self, batch_id=batch_id)
        previous_hour = (
            min(row["first_hour"] for row in cluster_stats)
            if self.hour is None
            else self.hour
        )
        current_hour = max(previous_hour, *(row["last_hour"] for row in cluster_stats))

        batch_weights = np.zeros_like(self.weights)
        batch_sums = np.zeros_like(self.model.centres)
        for row in cluster_stats:
            decay_factor = _compute_decay_factor(
                current_hour - row["last_hour"], half_life_days
            )
            batch_weights[row[PREDICTION]] = decay_factor * row["weight"]
            batch_sums[row[PREDICTION]] = decay_factor * np.array(row["sums"])
        decayed_weights = (
            _compute_decay_factor(current_hour - previous_hour, half_life_days)
            * self.weights
        )
        n_updates = self.n_updates + sum(row["n_edits"] for row in cluster_stats)
        model = update_centres(self.model, decayed_weights, batch_weights, batch_sums)
        return type(self)(
            model, decayed_weights + batch_weights, current_hour, n_updates, batch_id
        )

    @classmethod
    def from_dict(cls, document: dict[str, Any]) -> Self:
        weights = np.array(document["weights"], float)
        return cls(ClusterModel.from_dict(document), weights, **document["progress"])

    def to_dict(self) -> dict[str, Any]:
        """Serialise the model, centre weights and stream progress."""
        progress = {
            "hour": self.hour,
            "n_updates": self.n_updates,
            "batch_id": self.batch_id,
        }
        return self.model.to_dict() | {
            "weights": self.weights.tolist(),
            "progress": progress,
        }


def _compute_decay_factor[T: (float, Column)](hours: T, half_life_days: float) -> T:
    return 0.5 ** (hours / (24 * half_life_days))


def _compute_decayed_sums(
    edits: DataFrame, model: ClusterModel, half_life_days: float
) -> DataFrame:
    """Aggregate edits by nearest centre, with `weight` and `sums` decayed to its `last_hour`."""
    epoch_hour = F.unix_date(F.col("received_at").cast("date")) * 24 + F.hour(
        "received_at"
    )
    age_hours = F.max("hour").over(Window.partitionBy(PREDICTION)) - F.col("hour")
    hourly_stats = aggregate_by_centre(edits, model, epoch_hour.alias("hour"))

    def sum_with_decay(column: str) -> Column:
        return F.sum(F.col("fading") * F.col(column))

    return (
        hourly_stats.withColumn(
            "fading", _compute_decay_factor(age_hours, half_life_days)
        )
        .groupBy(PREDICTION)
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.sum("n_rows").alias("n_edits"),
            sum_with_decay("n_rows").alias("weight"),
            F.array(*map(sum_with_decay, model.scaler.scaled_columns)).alias("sums"),
        )
    )


def _get_state_document(
    warehouse: Warehouse, base_model: ClusterModel
) -> VersionedDocument:
    return VersionedDocument(
        warehouse.spark,
        warehouse.path_of(get_model_scoped_name("adapted_model", base_model)),
    )


def _load_adapted_model(warehouse: Warehouse, base_model: ClusterModel) -> AdaptedModel:
    state_document = _get_state_document(warehouse, base_model)
    if state_document.current().number:
        return AdaptedModel.from_dict(state_document.read())
    prior_weights = np.full(
        len(base_model.centres), warehouse.config.stream.prior_weight, float
    )
    return AdaptedModel(base_model, prior_weights)


def absorb_batch(
    warehouse: Warehouse, base_model: ClusterModel, edits: DataFrame, batch_id: int
) -> None:
    """Update and save the centres for one micro-batch, unless it has already been applied."""
    state = _load_adapted_model(warehouse, base_model)
    # Consume replayed batches too, or Spark will not record their ids in the deduplication state.
    updated_state = state.after(edits, batch_id, warehouse.config.stream.half_life_days)
    if batch_id > state.batch_id:
        _get_state_document(warehouse, base_model).replace(updated_state.to_dict())


def adapt_centres(warehouse: Warehouse, base_model: ClusterModel) -> StreamingQuery:
    """Start a streaming query that saves an updated copy of `base_model` after each micro-batch.

    State is scoped to the base model, so retraining restarts the adaptation.
    """
    spec = warehouse.spec
    edits = deduplicate_edits(
        filter_valid_edits(read_feed_stream(warehouse), spec),
        "received_at",
        *spec.columns,
    )
    writer = edits.writeStream.foreachBatch(
        lambda df, batch_id: absorb_batch(warehouse, base_model, df, batch_id)
    )
    return start(warehouse, get_model_scoped_name("adapt_centres", base_model), writer)


def get_adapted_centres(warehouse: Warehouse, base_model: ClusterModel) -> DataFrame:
    """Return the current standardised centres with their `weight` and `shift` from `base_model`."""
    state = _load_adapted_model(warehouse, base_model)
    rows = (
        (
            i,
            *centre,
            state.weights[i],
            math.dist(centre, base_centre),
            state.n_updates,
            state.batch_id + 1,
        )
        for i, (centre, base_centre) in enumerate(
            zip(state.model.centres, base_model.centres, strict=True)
        )
    )
    schema = (
        f"cluster_no int, {double_fields(base_model.scaler.scaled_columns)}, "
        "weight double, shift double, n_updates bigint, n_batches bigint"
    )
    return create_local_dataframe(warehouse.spark, rows, schema)
