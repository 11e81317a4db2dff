"""Larder: turn nested product exports into clean feature tables and cluster them on Spark."""

from larder.config import Config, Feature, FitSettings, Paths, ProductSpec, load_config
from larder.plans.warehouse import Warehouse
from larder.plans.workflow import run_stages

__version__ = "0.1.0"

__all__ = [
    "Config",
    "Feature",
    "FitSettings",
    "Paths",
    "ProductSpec",
    "Warehouse",
    "load_config",
    "run_stages",
]
