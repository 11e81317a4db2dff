"""Trained model representation: feature order, scaling parameters and cluster centres."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Self

import numpy as np
from pyspark.sql import Row

from larder.errors import ModelError


@dataclass(frozen=True, eq=False)
class Scaler:
    """Each feature's mean and sample standard deviation, in vector order."""

    features: tuple[str, ...]
    mean: np.ndarray
    std: np.ndarray

    def __post_init__(self) -> None:
        if not len(self.features) == len(self.mean) == len(self.std):
            raise ModelError("scaling needs one mean and one deviation per feature")
        valid_mask = np.isfinite(self.mean) & np.isfinite(self.std) & (self.std >= 0)
        if invalid := [
            name for name, is_valid in zip(self.features, valid_mask) if not is_valid
        ]:
            raise ModelError(
                f"cannot scale {invalid}: a value is null, NaN or infinite"
            )

    @classmethod
    def from_rows(cls, rows: Sequence[Row], features: Sequence[str]) -> Self:
        """Build a scaler from rows of `feature`, `mean` and `std`. Every feature needs a row."""
        by_name = {row["feature"]: row for row in rows}
        if missing := [name for name in features if name not in by_name]:
            raise ModelError(f"the scaling does not cover the features {missing}")
        mean, std = np.array(
            [(by_name[f]["mean"], by_name[f]["std"]) for f in features], float
        ).T
        return cls(tuple(features), mean, std)

    @property
    def scaled_columns(self) -> list[str]:
        return [f"z_{feature}" for feature in self.features]


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """Standardised cluster centres, one row per cluster label, and the associated scaler."""

    scaler: Scaler
    centres: np.ndarray

    def __post_init__(self) -> None:
        if self.centres.shape[1:] != (len(self.features),) or not len(self.centres):
            raise ModelError(
                "a model needs at least one centre, with one value per feature"
            )
        if not np.isfinite(self.centres).all():
            raise ModelError("a model's centres must be finite")

    @property
    def features(self) -> tuple[str, ...]:
        return self.scaler.features

    @property
    def unscaled_centres(self) -> np.ndarray:
        """The centres in the original feature units."""
        return self.centres * self.scaler.std + self.scaler.mean

    @classmethod
    def from_dict(cls, data: Mapping[str, Any]) -> Self:
        mean, std, centres = (
            np.array(data[k], float) for k in ("mean", "std", "centres")
        )
        return cls(Scaler(tuple(data["features"]), mean, std), centres)

    def to_dict(self) -> dict[str, Any]:
        """Return the model as a JSON-serialisable dict that round-trips without precision loss."""
        return {
            "features": list(self.features),
            "mean": self.scaler.mean.tolist(),
            "std": self.scaler.std.tolist(),
            "centres": self.centres.tolist(),
        }
