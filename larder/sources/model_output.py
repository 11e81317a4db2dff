"""Model persistence as a Spark ML pipeline that any Spark application can load and apply."""

import json

from pyspark.ml import PipelineModel

from larder.clustering.model import ClusterModel
from larder.clustering.spark_ml import from_spark_ml, to_spark_ml
from larder.sources.files import HadoopPath
from larder.sources.outputs import Output
from larder.sources.versions import CommitMetadata

# JSON copy of the model parameters in the pipeline directory, readable without a Spark job.
MODEL_JSON_FILE = "model.json"


class ModelOutput(Output):
    """A saved model whose feature order, scaling and centres are always replaced together."""

    def replace(
        self, model: ClusterModel, metadata: CommitMetadata | None = None
    ) -> None:
        with self.replacing(metadata) as path:
            to_spark_ml(self.spark, model).save(path)
            (HadoopPath(self.spark, path) / MODEL_JSON_FILE).create_text(
                json.dumps(model.to_dict())
            )

    def read(self) -> ClusterModel:
        """Load the current model from JSON, falling back to a native Spark ML pipeline."""
        json_path = HadoopPath(self.spark, self.data_path()) / MODEL_JSON_FILE
        if json_path.exists():
            return ClusterModel.from_dict(json.loads(json_path.read_text()))
        return from_spark_ml(PipelineModel.load(self.target))
