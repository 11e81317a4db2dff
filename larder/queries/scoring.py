"""Queries that score products with an existing model."""

from pyspark.sql import DataFrame, SparkSession

from larder.clustering.kmeans import fit_kmeans
from larder.clustering.scoring import assign_clusters, assigned_centre
from larder.config import PREDICTION
from larder.plans.score import score, score_export
from larder.queries import inputs
from larder.queries import sql_parts as sql
from larder.queries.inputs import SPEC, create_temp_warehouse
from larder.queries.training import CHOSEN_K
from larder.reports.models import (
    build_cluster_history,
    impute_products,
    incomplete_products,
)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all valid raw products with the saved model and return the written predictions."""
    warehouse = create_temp_warehouse(spark, data_dir, raw_table="product_raw")
    score(warehouse, inputs.load_saved_model(spark, data_dir))
    return warehouse.predictions.read()


SCORE_WITH_SAVED_MODEL_SQL = f"FROM {sql.score_rows(sql.VALID_PRODUCTS)}"


def score_dump_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the export's valid products with the saved model and return a new result table."""
    warehouse = create_temp_warehouse(spark, data_dir, export="product_dump")
    score_export(warehouse, inputs.load_saved_model(spark, data_dir))
    return warehouse.result_table.read()


SCORE_DUMP_WITH_SAVED_MODEL_SQL = f"""
    WITH valid AS (FROM {sql.EXPORTED_PRODUCTS} WHERE {sql.ALL_IN_RANGE})
    SELECT * EXCLUDE (distance) FROM {sql.score_rows("valid")}"""


def score_incomplete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign clusters to products missing one or two features, using the available features."""
    products_df = inputs.read_raw_products(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    scored_df = incomplete_products(products_df, model, SPEC)
    return scored_df.select(SPEC.key, "n_missing", PREDICTION, "distance")


INCOMPLETE_PRODUCTS_SQL = f"""(
    SELECT code, {sql.FEATURES}, count(*) FILTER (value IS NULL OR isnan(value))::INT AS n_missing
    FROM {sql.long("product_raw")} GROUP BY ALL
    HAVING n_missing IN (1, 2) AND n_missing + count(*) FILTER ({sql.IN_RANGE}) = 5)"""

SCORE_INCOMPLETE_PRODUCTS_SQL = f"""
    SELECT code, n_missing, prediction, distance FROM {sql.score_rows(INCOMPLETE_PRODUCTS_SQL)}"""


def impute_missing_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products missing one or two features, imputed from their assigned cluster centre."""
    products_df = inputs.read_raw_products(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    return impute_products(products_df, model, SPEC).drop("distance")


UNSCALED_CENTRE_SQL = (
    "(SELECT c.{f} * std + mean FROM saved_scaler WHERE feature = '{f}')"
)

IMPUTE_MISSING_FEATURES_SQL = f"""
    SELECT code, {sql.render_per_feature("if(NOT isnan(p.{f}), p.{f}, " + UNSCALED_CENTRE_SQL + ") AS {f}")},
           n_missing, prediction
    FROM {sql.score_rows(INCOMPLETE_PRODUCTS_SQL)} p JOIN saved_centres c ON cluster_no = prediction"""


def reload_model_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a model, then use it to score products from another table."""
    warehouse = create_temp_warehouse(spark, data_dir)
    products_df = inputs.valid_products(spark, data_dir)
    fit = fit_kmeans(
        products_df, SPEC.columns, CHOSEN_K, warehouse.config.fit, SPEC.key
    )
    warehouse.save_model(fit.model)

    model = warehouse.load_model()
    centre_cols = (
        col.alias(f"centre_{feature}")
        for feature, col in assigned_centre(model).items()
    )
    scored_df = assign_clusters(inputs.predictions(spark, data_dir), model)
    return scored_df.select(SPEC.key, PREDICTION, *centre_cols, "distance")


def product_cluster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edited product's cluster history (SCD Type 2) under the saved model."""
    return build_cluster_history(
        inputs.feed(spark, data_dir), inputs.load_saved_model(spark, data_dir), SPEC
    )


PRODUCT_CLUSTER_HISTORY_SQL = f"""
    WITH marked AS (
        SELECT *, prediction IS DISTINCT FROM lag(prediction) OVER in_time AS is_move
        FROM {sql.score_rows(sql.VALID_EDITS, "update_id")}
        WINDOW in_time AS (PARTITION BY code ORDER BY edited_at, update_id)),
    numbered AS (
        SELECT *, count(*) FILTER (is_move) OVER (PARTITION BY code ORDER BY edited_at, update_id)
                  AS period_no
        FROM marked)
    SELECT code, period_no, prediction, count(*) AS n_updates, min(edited_at) AS valid_from,
           lead(min(edited_at)) OVER (PARTITION BY code ORDER BY period_no) AS valid_to
    FROM numbered GROUP BY code, period_no, prediction"""
