"""Queries for feature scaling, model training and model selection."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.clustering import scaling
from larder.clustering.kmeans import fit_kmeans, fit_restarts
from larder.clustering.scoring import assign_clusters
from larder.clustering.selection import (
    select_best_k,
    select_lowest_cost,
    sweep_k,
    sweep_metrics,
)
from larder.clustering.stability import split_half_stability
from larder.clustering.variants import cluster_vectors, split_largest
from larder.config import PREDICTION, MAX_TRIAL_ROWS, FitSettings
from larder.plans.prepare import prepare
from larder.plans.promote import promote_if_better
from larder.plans.train import refine, train_and_score_all
from larder.plans.warehouse import Warehouse
from larder.plans.workflow import run_stages
from larder.queries import inputs
from larder.queries import sql_parts as sql
from larder.queries.inputs import SPEC, create_temp_warehouse
from larder.reports.models import build_centre_table, daily_centres, build_scaler_table

CHOSEN_K = 4
RESTARTS = 5
EMBEDDING_WIDTH = 64

# The four nutrients on front-of-pack labels, in grams per 100 g.
LABEL_FEATURES = [
    {"column": "fat", "nutrient": "fat", "low": 0, "high": 100},
    {"column": "saturated_fat", "nutrient": "saturated-fat", "low": 0, "high": 100},
    {"column": "sugars", "nutrient": "sugars", "low": 0, "high": 100},
    {"column": "salt", "nutrient": "salt", "low": 0, "high": 100},
]


def fit_feature_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and sample standard deviation of each feature over the valid products."""
    scaler, n_rows = scaling.fit_scaler(
        inputs.valid_products(spark, data_dir), SPEC.columns
    )
    return build_scaler_table(spark, scaler, n_rows)


FIT_FEATURE_SCALER_SQL = f"""
    SELECT feature, count(*) AS n_rows, avg(value) AS mean, coalesce(stddev_samp(value), 0) AS std
    FROM {sql.long(sql.VALID_PRODUCTS)} GROUP BY feature"""


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standardized features (z-scores) of each valid product."""
    products = inputs.valid_products(spark, data_dir)
    return scaling.fit_and_standardize(products, SPEC.columns).drop(*SPEC.columns)


STANDARDIZE_FEATURES_SQL = f"""
    SELECT code, {sql.render_per_feature("z_{f}")} FROM {sql.standardise(sql.VALID_PRODUCTS)}"""


def fit_kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means with k=4 and return the centres in original units, with their sizes and costs."""
    products = inputs.valid_products(spark, data_dir)
    fit = fit_kmeans(products, SPEC.columns, CHOSEN_K, FitSettings(), SPEC.key)
    return build_centre_table(spark, [fit]).select(
        "cluster_no", *SPEC.columns, "n_products", "cost"
    )


def sweep_cluster_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model for each k, write the metrics and return the centres with the best k flagged."""
    warehouse = create_temp_warehouse(spark, data_dir)
    products = inputs.valid_products(spark, data_dir)
    fits = sweep_k(products, SPEC.columns, warehouse.config.fit, SPEC.key)
    warehouse.metrics.replace(sweep_metrics(fits))
    return build_centre_table(spark, fits, select_best_k(fits)).select(
        "k",
        "cluster_no",
        *SPEC.columns,
        "n_products",
        "silhouette",
        "iterations",
        "is_best",
    )


def best_of_restarts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k=4 models from five seeds and return their centres, flagging the lowest-cost model."""
    products = inputs.valid_products(spark, data_dir)
    fits = fit_restarts(
        products, SPEC.columns, CHOSEN_K, RESTARTS, FitSettings(), SPEC.key
    )
    return build_centre_table(spark, fits, select_lowest_cost(fits)).select(
        "seed", "cluster_no", *SPEC.columns, "n_products", "total_cost", "is_best"
    )


def cluster_count_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each k, measure the agreement between models trained on two halves of the products."""
    products = inputs.valid_products(spark, data_dir)
    return split_half_stability(products, SPEC.key, SPEC.columns, FitSettings())


def train_cluster_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all valid stored products and return the saved predictions."""
    warehouse = create_temp_warehouse(spark, data_dir, raw_table="product_raw")
    run_stages(warehouse, first="prepare", last="train")
    return warehouse.predictions.read()


def train_on_sample_score_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a capped sample, score all valid products and return the saved predictions."""
    settings = {"sample_cap": MAX_TRIAL_ROWS}
    warehouse = create_temp_warehouse(
        spark, data_dir, settings, raw_table="product_raw"
    )
    prepare(warehouse)
    train_and_score_all(warehouse)
    return warehouse.predictions.read()


def cluster_products_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest, prepare, train and publish on the export and return the new result table."""
    warehouse = create_temp_warehouse(spark, data_dir, export="product_dump")
    run_stages(warehouse)
    return warehouse.result_table.read()


def cluster_on_configured_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the export's products on custom features: fat, saturated fat, sugars and salt."""
    settings = {"products": {"features": LABEL_FEATURES}}
    warehouse = create_temp_warehouse(spark, data_dir, settings, export="product_dump")
    run_stages(warehouse, last="train")
    return warehouse.predictions.read()


def resume_retrain_and_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after training, resume it to publish and return the result table."""
    tables = {"raw_table": "product_raw", "result_table": "product_clusters"}
    initial_warehouse = create_temp_warehouse(spark, data_dir, **tables)
    run_stages(initial_warehouse, first="prepare", last="train", resume=True)
    resumed_warehouse = Warehouse(spark, initial_warehouse.config)
    run_stages(resumed_warehouse, first="prepare", resume=True)
    return resumed_warehouse.result_table.read()


def retrain_for_outside_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an earlier run by retraining, then read the configured paths with plain Spark."""
    warehouse = create_temp_warehouse(spark, data_dir, raw_table="product_raw")
    inputs.predictions(spark, data_dir).write.parquet(warehouse.path_of("predictions"))
    warehouse.save_model(inputs.load_saved_model(spark, data_dir))
    run_stages(warehouse, first="prepare", last="train")

    metrics = spark.read.json(warehouse.path_of("metrics"), multiLine=True)
    best = metrics.orderBy(F.desc("silhouette"), "k").first()
    model = PipelineModel.load(warehouse.path_of("model"))
    model.stages[-1].setPredictionCol("model_prediction")
    predictions = spark.read.parquet(warehouse.path_of("predictions"))
    scored = model.transform(predictions).select(
        *predictions.columns, "model_prediction"
    )
    return scored.withColumns(
        {"k": F.lit(best["k"]), "silhouette": F.lit(best["silhouette"])}
    )


def promote_model_if_better(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote a new model if better and return the saved, new and published predictions."""
    warehouse = create_temp_warehouse(spark, data_dir, raw_table="product_raw")
    warehouse.save_model(inputs.load_saved_model(spark, data_dir))
    comparison = promote_if_better(warehouse)
    published = assign_clusters(
        warehouse.result_table.read(), comparison.saved, "saved_prediction"
    )
    return assign_clusters(published, comparison.new.model, "new_prediction").select(
        *(SPEC.key, "saved_prediction", "new_prediction", PREDICTION),
        F.lit(comparison.saved_silhouette).cast("double").alias("saved_silhouette"),
        F.lit(comparison.new.silhouette).alias("new_silhouette"),
        F.lit(comparison.promoted).alias("promoted"),
    )


def refine_saved_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain from the saved centres on current products, save the model and return its centres."""
    warehouse = create_temp_warehouse(spark, data_dir, raw_table="product_raw")
    fit = refine(warehouse, inputs.load_saved_model(spark, data_dir))
    return build_centre_table(spark, [fit]).select(
        "cluster_no",
        *fit.model.scaler.scaled_columns,
        "n_products",
        "cost",
        "iterations",
    )


def update_centres_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the saved centres with each day's edits and return them per day."""
    return daily_centres(
        inputs.feed(spark, data_dir), inputs.load_saved_model(spark, data_dir), SPEC
    )


def split_largest_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a run's predictions with the largest cluster split into subclusters."""
    predictions = inputs.predictions(spark, data_dir)
    subclustered = split_largest(predictions, SPEC.key, SPEC.columns, FitSettings())
    return subclustered.select(SPEC.key, PREDICTION, "subcluster")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the complete embedding vectors using the same k sweep and model selection."""
    embeddings = inputs.table(spark, data_dir, "embeddings")
    return cluster_vectors(
        embeddings, "vec_id", "embedding", EMBEDDING_WIDTH, FitSettings()
    )
