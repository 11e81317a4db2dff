"""Access to all datasets and model artifacts defined by a configuration."""

from pyspark.sql import DataFrame, SparkSession

from larder.clustering.model import ClusterModel
from larder.config import Config
from larder.errors import ConfigError, MissingDataError, ModelError
from larder.operators.quality import filter_ranges
from larder.sources.files import HadoopPath
from larder.sources.keyed_table import KeyedTable
from larder.sources.model_output import ModelOutput
from larder.sources.nested import scan_feed, scan_nested_parquet
from larder.sources.outputs import JsonOutput, ParquetOutput
from larder.sources.versions import CommitMetadata


class Warehouse:
    """Handles to the configured inputs, tables and outputs. Construction performs no writes."""

    def __init__(self, spark: SparkSession, config: Config) -> None:
        self.spark = spark
        self.config = config
        self.spec = spec = config.products
        self.path_of = resolve_path = config.paths.of
        self.raw_table = KeyedTable(
            spark, resolve_path("raw_table"), spec.raw_schema, spec.key
        )
        self.model_input = ParquetOutput(spark, resolve_path("model_input"))
        self.model = ModelOutput(spark, resolve_path("model"))
        self.metrics = JsonOutput(spark, resolve_path("metrics"))
        self.predictions = ParquetOutput(spark, resolve_path("predictions"))
        self.result_table = KeyedTable(
            spark, resolve_path("result_table"), spec.result_schema, spec.key
        )

    def input_path(self, name: str) -> str:
        """Return the export or feed path, raising if it is not configured or does not exist."""
        if not (path := getattr(self.config.paths, name)):
            raise ConfigError(f"this job needs the setting paths.{name}")
        if not HadoopPath(self.spark, path).exists():
            raise MissingDataError(f"there is no {name} at {path}")
        return path

    def report(self, name: str) -> ParquetOutput:
        return ParquetOutput(self.spark, self.path_of(f"reports/{name}"))

    def quarantine(self, name: str) -> ParquetOutput:
        return ParquetOutput(self.spark, self.path_of(f"quarantine/{name}"))

    def export(self) -> DataFrame:
        """Read the export's keys and nutrient arrays."""
        return scan_nested_parquet(self.spark, self.input_path("export"), self.spec)

    def catalogue(self) -> DataFrame:
        """Read all columns of the export, including names, brands and categories."""
        return self.spark.read.parquet(self.input_path("export"))

    def feed(self) -> DataFrame:
        return scan_feed(self.spark, self.input_path("feed"), self.spec)

    def valid_products(self) -> DataFrame:
        return filter_ranges(self.raw_table.read(), self.spec.ranges)

    def save_model(
        self, model: ClusterModel, metadata: CommitMetadata | None = None
    ) -> None:
        self.model.replace(self._checked(model), metadata)

    def load_model(self) -> ClusterModel:
        return self._checked(self.model.read())

    def _checked(self, model: ClusterModel) -> ClusterModel:
        if set(model.features) != set(self.spec.columns):
            raise ModelError(
                f"the model uses {model.features}, not {self.spec.columns}"
            )
        return model
