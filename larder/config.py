"""Configuration shared by all jobs: product schema, training settings and storage paths."""

import json
import math
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any, Self

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from larder.errors import ConfigError

PREDICTION = "prediction"

# Every task holds the model's centres in memory, so the cluster count is capped library-wide.
MAX_CLUSTERS = 2_000

# Standard row limit for a trial load or training sample.
MAX_TRIAL_ROWS = 100_000

# Sample size per cluster that keeps the Euclidean silhouette's standard error below 0.01.
SILHOUETTE_LANDMARKS = 4_000

DEFAULT_RECORD_ID = "row_id"


@dataclass(frozen=True)
class Feature:
    """A model feature: its column, its name in nutrient arrays and its inclusive valid range."""

    column: str
    nutrient: str
    low: float
    high: float

    def __post_init__(self) -> None:
        if not (self.column.isidentifier() and self.column.isascii()):
            raise ConfigError(
                f"feature column {self.column!r} is not a plain identifier"
            )
        if not -math.inf < self.low < self.high < math.inf:
            raise ConfigError(
                f"feature {self.column!r} needs a finite range with low < high"
            )


# The default features in vector order, with their valid ranges per 100 g (kcal or grams).
NUTRITION_FEATURES = (
    Feature("energy_kcal", "energy-kcal", 0.0, 1000.0),
    Feature("fat", "fat", 0.0, 100.0),
    Feature("carbohydrates", "carbohydrates", 0.0, 100.0),
    Feature("proteins", "proteins", 0.0, 100.0),
    Feature("sugars", "sugars", 0.0, 100.0),
)


@dataclass(frozen=True)
class ProductSpec:
    """Product features and their source column names in the export.

    `record_id` is the column that uniquely orders export records, or None for an unordered
    export. An export that lacks the default column is treated as unordered.
    """

    features: tuple[Feature, ...] = NUTRITION_FEATURES
    key: str = "code"
    record_id: str | None = DEFAULT_RECORD_ID
    entries: str = "nutriments"
    name_field: str = "name"
    amount_field: str = "100g"

    def __post_init__(self) -> None:
        if not self.features:
            raise ConfigError("at least one feature is needed")
        for names in ([self.key, PREDICTION, *self.columns], self.nutrients):
            if len(set(names)) < len(names):
                raise ConfigError(f"names must differ from each other: {names}")

    def ordered_by(self, record_id: str | None) -> Self:
        """Return a copy with the given record ID column (None for unordered records)."""
        return replace(self, record_id=record_id)

    def fitted_to(self, columns: Collection[str]) -> Self:
        """Return the spec, with `record_id` unset if it is the default and not in `columns`."""
        lacks_default_id = (
            self.record_id == DEFAULT_RECORD_ID and self.record_id not in columns
        )
        return self.ordered_by(None) if lacks_default_id else self

    def required_record_id(self) -> str:
        """Return the record ID column, raising `ConfigError` if it is not set."""
        if self.record_id is None:
            raise ConfigError("this job needs an export with a products.record_id")
        return self.record_id

    @property
    def columns(self) -> list[str]:
        return [feature.column for feature in self.features]

    @property
    def nutrients(self) -> list[str]:
        return [feature.nutrient for feature in self.features]

    @property
    def ranges(self) -> dict[str, tuple[float, float]]:
        return {
            feature.column: (feature.low, feature.high) for feature in self.features
        }

    @property
    def raw_schema(self) -> StructType:
        features = [StructField(column, DoubleType()) for column in self.columns]
        return StructType([StructField(self.key, StringType()), *features])

    @property
    def result_schema(self) -> StructType:
        return self.raw_schema.add(PREDICTION, IntegerType())


@dataclass(frozen=True)
class FitSettings:
    """K-means training settings. `start_trials` is the number of random initialisations per fit."""

    min_k: int = 2
    max_k: int = 8
    seed: int = 42
    max_iter: int = 50
    tolerance: float = 1e-4
    start_trials: int = 10

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if name != "tolerance" and not isinstance(value, int):
                raise ConfigError(f"{name} must be a whole number, not {value!r}")
        if not 2 <= self.min_k <= self.max_k <= MAX_CLUSTERS:
            raise ConfigError(
                f"cluster counts need 2 <= min_k <= max_k <= {MAX_CLUSTERS}"
            )
        if self.max_iter < 1 or self.start_trials < 1:
            raise ConfigError("max_iter and start_trials must be at least 1")
        if self.tolerance < 0 or self.seed < 0:
            raise ConfigError("tolerance and seed must not be negative")

    @property
    def cluster_counts(self) -> range:
        return range(self.min_k, self.max_k + 1)


@dataclass(frozen=True)
class StreamSettings:
    """Streaming settings for consuming the feed.

    Without a trigger `interval` (such as "1 minute"), a stream processes available data and stops.
    `half_life_days` and `prior_weight` control how quickly adaptive centres discount older data.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    half_life_days: float = 3.0
    prior_weight: float = 100.0

    def __post_init__(self) -> None:
        if self.half_life_days <= 0 or self.prior_weight < 0:
            raise ConfigError(
                "half_life_days must be positive and prior_weight not negative"
            )


@dataclass(frozen=True)
class Paths:
    """Paths on any Hadoop file system. Unset outputs default to a directory under `root`."""

    root: str
    export: str | None = None
    feed: str | None = None
    raw_table: str | None = None
    model_input: str | None = None
    model: str | None = None
    metrics: str | None = None
    predictions: str | None = None
    result_table: str | None = None

    def __post_init__(self) -> None:
        if not self.root:
            raise ConfigError("paths.root must name a folder")

    def of(self, name: str) -> str:
        """Return the configured path of a table or output, defaulting to `<root>/<name>`."""
        return vars(self).get(name) or f"{self.root.rstrip('/')}/{name}"


@dataclass(frozen=True)
class Config:
    """Top-level configuration for a run.

    A cap of None means no row limit. `spark` holds settings for the SparkSession created by
    the CLI.
    """

    paths: Paths
    products: ProductSpec = ProductSpec()
    fit: FitSettings = FitSettings()
    stream: StreamSettings = StreamSettings()
    ingest_cap: int | None = None
    sample_cap: int | None = None
    silhouette_landmarks: int = SILHOUETTE_LANDMARKS
    spark: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not (
            isinstance(self.silhouette_landmarks, int)
            and self.silhouette_landmarks >= 100
        ):
            raise ConfigError(
                "silhouette_landmarks must be a whole number of at least 100"
            )
        for cap in (self.ingest_cap, self.sample_cap):
            if cap is not None and not (isinstance(cap, int) and cap > 0):
                raise ConfigError(
                    f"a row cap must be a positive whole number or null, not {cap!r}"
                )

    @classmethod
    def from_dict(cls, raw_config: Mapping[str, Any]) -> Self:
        """Build a configuration from parsed JSON. Unknown settings raise `ConfigError`."""
        try:
            settings = dict(raw_config)
            products = dict(settings.pop("products", {}))
            if "features" in products:
                products["features"] = tuple(
                    Feature(**item) for item in products["features"]
                )
            return cls(
                paths=Paths(**settings.pop("paths", {})),
                products=ProductSpec(**products),
                fit=FitSettings(**settings.pop("fit", {})),
                stream=StreamSettings(**settings.pop("stream", {})),
                **settings,
            )
        except (TypeError, ValueError) as error:
            raise ConfigError(f"invalid configuration: {error}") from error


def load_config(path: str) -> Config:
    """Read a JSON configuration file."""
    try:
        raw_config = json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, json.JSONDecodeError) as error:
        raise ConfigError(f"cannot read the configuration {path}: {error}") from error
    return Config.from_dict(raw_config)
