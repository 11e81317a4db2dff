"""Cluster profiles and separation metrics for a training run."""

from pyspark.sql import DataFrame, SparkSession

from larder.clustering.plain_silhouette import plain_silhouettes
from larder.clustering.silhouette import row_silhouettes, silhouette_score
from larder.config import PREDICTION, FitSettings
from larder.queries import inputs
from larder.queries import sql_parts as sql
from larder.queries.inputs import SPEC
from larder.reports import clusters


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's size and summary statistics for every nutrient feature."""
    return clusters.profiles(inputs.predictions(spark, data_dir), SPEC.columns)


CLUSTER_PROFILES_SQL = f"""
    SELECT prediction, feature, count(*) AS n_products,
           count(*) / (SELECT count(*) FROM prediction_batch) AS share, avg(value) AS mean,
           coalesce(stddev_samp(value), 0) AS std, min(value) AS min_value, max(value) AS max_value
    FROM {sql.long("prediction_batch")} GROUP BY prediction, feature"""


def approx_cluster_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quantiles, including the median, per cluster and feature."""
    return clusters.quantiles(inputs.predictions(spark, data_dir), SPEC.columns)


def variance_explained_by_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of each feature's variance explained by the clustering."""
    return clusters.compute_variance_explained(
        inputs.predictions(spark, data_dir), SPEC.columns
    )


VARIANCE_EXPLAINED_BY_CLUSTERS_SQL = f"""
    SELECT feature, sum((value - overall) ** 2) AS total_ss, sum((value - own) ** 2) AS within_ss,
           if(min(value) < max(value), 1 - within_ss / total_ss, NULL) AS explained
    FROM (SELECT feature, value, avg(value) OVER (PARTITION BY feature) AS overall,
                 avg(value) OVER (PARTITION BY feature, prediction) AS own
          FROM {sql.long("prediction_batch")})
    GROUP BY feature"""


def cluster_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare within-cluster spread with the distance between centroids for each cluster pair."""
    return clusters.separation(inputs.predictions(spark, data_dir), SPEC.columns)


CLUSTER_SEPARATION_SQL = f"""
    WITH centres AS (SELECT prediction, avg(distance) AS spread, {sql.render_per_feature("avg(z_{f}) AS {f}")}
                     FROM {sql.BATCH_WITH_DISTANCE} GROUP BY prediction)
    SELECT a.prediction AS cluster_a, b.prediction AS cluster_b,
           a.spread AS spread_a, b.spread AS spread_b,
           sqrt({sql.render_per_feature("(a.{f} - b.{f}) ** 2", " + ")}) AS centre_distance,
           (a.spread + b.spread) / nullif(centre_distance, 0) AS overlap_ratio
    FROM centres a JOIN centres b ON a.prediction < b.prediction"""


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1% of each cluster farthest from its centroid, as likely data entry errors."""
    return clusters.outliers(
        inputs.predictions(spark, data_dir), SPEC.key, SPEC.columns
    )


CLUSTER_OUTLIERS_SQL = f"""
    SELECT code, {sql.FEATURES}, prediction, distance FROM {sql.BATCH_WITH_DISTANCE}
    QUALIFY row_number() OVER (PARTITION BY prediction ORDER BY round(distance, 12) DESC, code)
            <= ceil(count(*) OVER (PARTITION BY prediction) / 100)"""


def product_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's silhouette and nearest other cluster, to find ambiguous assignments."""
    silhouettes_df = row_silhouettes(inputs.predictions(spark, data_dir), SPEC.columns)
    return silhouettes_df.select(SPEC.key, PREDICTION, "runner_up", "silhouette")


PRODUCT_SILHOUETTES_SQL = f"""
    WITH scaled AS {sql.standardise("prediction_batch")},
    centres AS (SELECT prediction AS cluster, count(*) AS n, {sql.render_per_feature("avg(z_{f}) AS mean_{f}")},
                       {sql.render_per_feature("var_pop(z_{f})", " + ")} AS scatter
                FROM scaled GROUP BY prediction),
    gaps AS (SELECT *, scatter + {sql.render_per_feature("(z_{f} - mean_{f}) ** 2", " + ")} AS gap
             FROM scaled, centres)
    SELECT code, prediction, runner_up, if(a <> b, (b - a) / greatest(a, b), 0) AS silhouette
    FROM (SELECT code, prediction,
                 min(gap * n / nullif(n - 1, 0)) FILTER (cluster = prediction) AS a,
                 min(gap) FILTER (cluster <> prediction) AS b,
                 first(cluster ORDER BY gap, cluster) FILTER (cluster <> prediction) AS runner_up
          FROM gaps GROUP BY code, prediction)"""


def silhouette_of_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean silhouette score of the predictions, using squared Euclidean distance."""
    return silhouette_score(inputs.predictions(spark, data_dir), SPEC.columns)


SILHOUETTE_OF_PREDICTIONS_SQL = f"""
    SELECT count(*) AS n_products, count(DISTINCT prediction)::INT AS n_clusters,
           avg(silhouette) AS silhouette
    FROM ({PRODUCT_SILHOUETTES_SQL})"""


def estimate_plain_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cluster's standard Euclidean silhouette score.

    Scores are typically lower than the squared Euclidean ones used in training.
    """
    predictions_df = inputs.predictions(spark, data_dir)
    return plain_silhouettes(predictions_df, SPEC.key, SPEC.columns, FitSettings().seed)


def cluster_map_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project products' scaled features onto the first two principal components, for plotting."""
    return clusters.compute_pca_coordinates(
        inputs.predictions(spark, data_dir), SPEC.key, SPEC.columns
    )
