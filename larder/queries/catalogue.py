"""Queries that join cluster assignments with product metadata from the catalogue."""

from pyspark.sql import DataFrame, SparkSession

from larder.config import FitSettings
from larder.queries import inputs
from larder.queries import sql_parts as sql
from larder.queries.inputs import SPEC
from larder.reports import catalogue


def label_dump_with_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join export records to their published clusters on code, for catalogue consumers."""
    catalogue_df = inputs.catalogue(spark, data_dir).select(
        "row_id", "code", "product_name"
    )
    return catalogue.label_records(
        catalogue_df, inputs.published(spark, data_dir), SPEC
    )


LABEL_DUMP_WITH_CLUSTERS_SQL = """
    SELECT row_id, d.code, product_name, c.code IS NOT NULL AS is_published, prediction
    FROM product_dump d LEFT JOIN product_clusters c ON c.code = d.code"""


def cluster_exemplars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten products closest to the centroid in each cluster, with their names."""
    predictions_df = inputs.predictions(spark, data_dir)
    catalogue_df = inputs.catalogue(spark, data_dir)
    return catalogue.exemplars(predictions_df, catalogue_df, SPEC)


CLUSTER_EXEMPLARS_SQL = f"""
    SELECT prediction,
           row_number() OVER (PARTITION BY prediction ORDER BY round(distance, 12), code)::INT
           AS place, code, product_name, distance
    FROM {sql.BATCH_WITH_DISTANCE} LEFT JOIN {sql.select_first_non_empty("product_name")} USING (code)
    QUALIFY place <= 10"""


def cluster_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's five most frequent categories, to help name the cluster."""
    predictions_df = inputs.predictions(spark, data_dir)
    catalogue_df = inputs.catalogue(spark, data_dir)
    return catalogue.top_categories(predictions_df, catalogue_df, SPEC)


CLUSTER_TOP_CATEGORIES_SQL = f"""
    SELECT prediction,
           row_number() OVER (PARTITION BY prediction ORDER BY n DESC, category)::INT AS place,
           category, n AS n_products, n / sum(n) OVER (PARTITION BY prediction) AS share,
           share * sum(n) OVER () / sum(n) OVER (PARTITION BY category) AS lift
    FROM (SELECT prediction, category, count(*) AS n
          FROM prediction_batch JOIN {sql.select_first_non_empty("category")} USING (code) GROUP BY ALL)
    QUALIFY place <= 5"""


def cluster_within_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's valid products into two clusters, fitting one model per category."""
    products_df = inputs.valid_products(spark, data_dir)
    catalogue_df = inputs.catalogue(spark, data_dir)
    return catalogue.category_clusters(products_df, catalogue_df, SPEC, FitSettings())


def category_cluster_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid and size of each category's nutritionally light and rich clusters."""
    products_df = inputs.valid_products(spark, data_dir)
    catalogue_df = inputs.catalogue(spark, data_dir)
    return catalogue.category_centres(products_df, catalogue_df, SPEC, FitSettings())


def cluster_mix_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of each brand's products across the published clusters."""
    catalogue_df = inputs.catalogue(spark, data_dir)
    published_df = inputs.published(spark, data_dir)
    return catalogue.brand_mix(catalogue_df, published_df, SPEC)


CLUSTER_MIX_BY_BRAND_SQL = """
    SELECT brand, prediction, count(DISTINCT code) AS n_products,
           n_products / sum(n_products) OVER (PARTITION BY brand) AS share
    FROM product_dump JOIN product_clusters USING (code)
    WHERE brand <> '' AND prediction IS NOT NULL GROUP BY brand, prediction"""


def approx_cluster_reach_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct product and brand counts per country and published cluster."""
    catalogue_df = inputs.catalogue(spark, data_dir)
    published_df = inputs.published(spark, data_dir)
    return catalogue.country_reach(catalogue_df, published_df, SPEC)
