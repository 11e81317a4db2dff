"""Readers for the tables that queries expect in `data_dir`, each stored as `NAME.parquet`.

product_dump      the nested catalogue export
partner_dump      an export with string amounts and no ordering column
product_updates   the product update feed
product_raw       a snapshot of the keyed raw table after previous loads
prediction_batch  a training run's predictions, not yet published
product_clusters  a snapshot of the keyed result table after previous runs
saved_scaler      a saved model's `feature`, `mean` and `std`
saved_centres     that model's standardised centroids by `cluster_no`
"""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from larder.clustering.model import ClusterModel, Scaler
from larder.config import Config, ProductSpec
from larder.operators.quality import filter_ranges
from larder.plans.warehouse import Warehouse
from larder.sources.model_tables import read_model, read_scaler
from larder.sources.nested import scan_feed, scan_nested_parquet
from larder.sources.scratch import new_scratch_path

SPEC = ProductSpec()
PARTNER_SPEC = SPEC.ordered_by(None)


def get_table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, name))


def export(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_nested_parquet(spark, get_table_path(data_dir, "product_dump"), SPEC)


def read_partner_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_nested_parquet(
        spark, get_table_path(data_dir, "partner_dump"), PARTNER_SPEC
    )


def catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "product_dump")


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_feed(spark, get_table_path(data_dir, "product_updates"), SPEC)


def read_raw_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SPEC.raw_schema).parquet(
        get_table_path(data_dir, "product_raw")
    )


def valid_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_ranges(read_raw_products(spark, data_dir), SPEC.ranges)


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SPEC.result_schema).parquet(
        get_table_path(data_dir, "prediction_batch")
    )


def published(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(SPEC.result_schema).parquet(
        get_table_path(data_dir, "product_clusters")
    )


def saved_scaler(spark: SparkSession, data_dir: str) -> Scaler:
    return read_scaler(spark, get_table_path(data_dir, "saved_scaler"), SPEC.columns)


def load_saved_model(spark: SparkSession, data_dir: str) -> ClusterModel:
    return read_model(
        spark, get_table_path(data_dir, "saved_centres"), saved_scaler(spark, data_dir)
    )


def create_temp_warehouse(
    spark: SparkSession,
    data_dir: str,
    settings: dict[str, Any] | None = None,
    **input_tables: str,
) -> Warehouse:
    """Create a temporary warehouse with the given settings.

    `input_tables` maps path config keys to table names in `data_dir`. Tables passed as
    `raw_table` or `result_table` seed the warehouse's keyed tables. The others (`export`, `feed`,
    `predictions`) are read in place.
    """
    paths = {key: get_table_path(data_dir, name) for key, name in input_tables.items()}
    seed_paths = {
        key: paths.pop(key) for key in ("raw_table", "result_table") if key in paths
    }
    config_dict = {
        "paths": {"root": new_scratch_path(spark), **paths},
        **(settings or {}),
    }
    warehouse = Warehouse(spark, Config.from_dict(config_dict))
    for key, path in seed_paths.items():
        getattr(warehouse, key).adopt(path, unique_keys=True)
    return warehouse
