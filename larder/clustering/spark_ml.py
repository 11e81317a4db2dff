"""Convert models to and from a Spark ML pipeline of assembler, scaler and k-means stages."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.feature import StandardScalerModel, VectorAssembler
from pyspark.sql import SparkSession

from larder.clustering.model import ClusterModel, Scaler
from larder.errors import ModelError

_STAGE_TYPES = [VectorAssembler, StandardScalerModel, KMeansModel]


def from_spark_ml(pipeline: PipelineModel) -> ClusterModel:
    """Convert a Spark ML pipeline fitted on centred and scaled features to a `ClusterModel`."""
    if [type(stage) for stage in pipeline.stages] != _STAGE_TYPES:
        raise ModelError(
            f"expected the stages {[stage.__name__ for stage in _STAGE_TYPES]}"
        )
    assembler, ml_scaler, kmeans = pipeline.stages
    if not (ml_scaler.getWithMean() and ml_scaler.getWithStd()):
        raise ModelError("the pipeline must both centre and scale its features")
    if kmeans.getDistanceMeasure() != "euclidean":
        raise ModelError("the pipeline must use Euclidean distance")
    scaler = Scaler(
        tuple(assembler.getInputCols()),
        ml_scaler.mean.toArray(),
        ml_scaler.std.toArray(),
    )
    return ClusterModel(scaler, np.array(kmeans.clusterCenters()))


def to_spark_ml(spark: SparkSession, model: ClusterModel) -> PipelineModel:
    """Convert the model to a pipeline that any Spark application can load without this library."""
    # PySpark has no constructors for fitted stages, so build them in the JVM.
    jvm = spark._jvm.org.apache.spark

    def to_jvm_vector(values: np.ndarray) -> object:
        return jvm.mllib.linalg.Vectors.parse(str(values.tolist()))

    centres = spark.sparkContext._gateway.new_array(
        jvm.mllib.linalg.Vector, len(model.centres)
    )
    for cluster_id, centre in enumerate(model.centres):
        centres[cluster_id] = to_jvm_vector(centre)
    std = to_jvm_vector(model.scaler.std).asML()
    mean = to_jvm_vector(model.scaler.mean).asML()

    assembler = VectorAssembler(
        inputCols=list(model.features), outputCol="raw_features"
    )
    scaler = StandardScalerModel(
        jvm.ml.feature.StandardScalerModel("scaler", std, mean)
    )
    scaler.setInputCol("raw_features").setOutputCol("scaled_features").set(
        scaler.withMean, True
    )
    mllib_model = jvm.mllib.clustering.KMeansModel(centres)
    kmeans = KMeansModel(jvm.ml.clustering.KMeansModel("kmeans", mllib_model))
    kmeans.setFeaturesCol("scaled_features").set(kmeans.k, max(len(model.centres), 2))
    return PipelineModel([assembler, scaler, kmeans])
