"""Import models from and export models to other tools."""

from pyspark.ml import PipelineModel

from larder.clustering.model import ClusterModel
from larder.clustering.spark_ml import from_spark_ml
from larder.plans.warehouse import Warehouse
from larder.sources.model_output import ModelOutput
from larder.sources.model_tables import read_model, read_scaler


def import_model_tables(
    warehouse: Warehouse, scaler_path: str, centres_path: str
) -> dict[str, int]:
    """Import Parquet tables of scaler parameters and cluster centres as the warehouse's model."""
    scaler = read_scaler(warehouse.spark, scaler_path, warehouse.spec.columns)
    return _save_model(warehouse, read_model(warehouse.spark, centres_path, scaler))


def import_spark_ml(warehouse: Warehouse, path: str) -> dict[str, int]:
    """Import a saved Spark ML pipeline as the warehouse's model."""
    return _save_model(warehouse, from_spark_ml(PipelineModel.load(path)))


def export_spark_ml(warehouse: Warehouse, model: ClusterModel) -> dict[str, str]:
    """Export a model snapshot that later training will not overwrite, and return its path."""
    output = ModelOutput(warehouse.spark, warehouse.path_of("spark_ml_model"))
    output.replace(model)
    return {"path": output.data_path()}


def _save_model(warehouse: Warehouse, model: ClusterModel) -> dict[str, int]:
    warehouse.save_model(model)
    return {"clusters": len(model.centres)}
