"""Queries that maintain the result table and compare it with a new run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.clustering.numbering import label_mapping_by_centre, renumbered
from larder.config import PREDICTION
from larder.operators.sampling import limit_rows
from larder.plans.publish import publish
from larder.plans.score import RESYNC_REPORT, resync
from larder.queries import inputs
from larder.queries import sql_parts as sql
from larder.queries.inputs import SPEC, create_temp_warehouse
from larder.reports import runs

_PUBLISH_INPUTS = {
    "predictions": "prediction_batch",
    "result_table": "product_clusters",
}


def publish_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a run's predictions into the result table and return the table."""
    warehouse = create_temp_warehouse(spark, data_dir, **_PUBLISH_INPUTS)
    publish(warehouse)
    return warehouse.result_table.read()


PUBLISH_PREDICTIONS_SQL = f"FROM {sql.upsert('product_clusters', 'prediction_batch')}"


def publish_with_aligned_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a run with cluster labels aligned to existing ones and return the result table."""
    warehouse = create_temp_warehouse(spark, data_dir, **_PUBLISH_INPUTS)
    publish(warehouse, align_numbers=True)
    return warehouse.result_table.read()


def resync_published_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the result table with the raw table and saved model, and return the applied changes."""
    tables = {"raw_table": "product_raw", "result_table": "product_clusters"}
    warehouse = create_temp_warehouse(spark, data_dir, **tables)
    resync(warehouse, inputs.load_saved_model(spark, data_dir))
    return warehouse.report(RESYNC_REPORT).read()


RESYNC_PUBLISHED_CLUSTERS_SQL = f"""
    SELECT coalesce(t.code, s.code) AS code,
           if(s.code IS NULL, 'insert', if(t.code IS NULL, 'delete', 'update')) AS change_type,
           {sql.render_per_feature("t.{f}")}, t.prediction
    FROM {sql.score_rows(sql.VALID_PRODUCTS)} t FULL JOIN product_clusters s ON s.code = t.code
    WHERE ({sql.render_per_feature("s.{f} = t.{f}", " AND ")} AND s.prediction = t.prediction) IS NOT TRUE"""


def preview_published_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten published rows by code, as a spot check after publishing."""
    return limit_rows(inputs.published(spark, data_dir), 10, SPEC.key)


PREVIEW_PUBLISHED_CLUSTERS_SQL = "FROM product_clusters ORDER BY code LIMIT 10"


def renumber_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel clusters in ascending centre order and return each product's old and new label."""
    batch_df = inputs.predictions(spark, data_dir)
    new_label = renumbered(label_mapping_by_centre(batch_df, SPEC.columns))
    return batch_df.select(
        SPEC.key, F.col(PREDICTION).alias("old_prediction"), new_label.alias(PREDICTION)
    )


RENUMBER_CLUSTERS_SQL = f"""
    SELECT code, prediction AS old_prediction, number::INT - 1 AS prediction
    FROM prediction_batch JOIN (
        SELECT prediction,
               row_number() OVER (ORDER BY {sql.render_per_feature("round(avg({f}), 9)")}, prediction) AS number
        FROM prediction_batch GROUP BY prediction) USING (prediction)"""


def cluster_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products moving from each published cluster to each cluster of the new run."""
    published_df = inputs.published(spark, data_dir)
    batch_df = inputs.predictions(spark, data_dir)
    return runs.transitions(published_df, batch_df, SPEC.key)


CLUSTER_TRANSITIONS_SQL = """
    SELECT coalesce(s.prediction, -1) AS old_prediction,
           coalesce(b.prediction, -1) AS new_prediction, count(*) AS n_products
    FROM product_clusters s FULL JOIN prediction_batch b USING (code) GROUP BY ALL"""


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the new and published clusterings using the label-invariant adjusted Rand index."""
    published_df = inputs.published(spark, data_dir)
    batch_df = inputs.predictions(spark, data_dir)
    return runs.agreement(published_df, batch_df, SPEC.key)


RUN_AGREEMENT_SQL = """
    WITH mates AS (
        SELECT s.prediction = b.prediction AS is_same,
               count(*) OVER (PARTITION BY s.prediction, b.prediction) - 1 AS in_both,
               count(*) OVER (PARTITION BY s.prediction) - 1 AS in_old,
               count(*) OVER (PARTITION BY b.prediction) - 1 AS in_new
        FROM product_clusters s JOIN prediction_batch b USING (code) WHERE s.prediction IS NOT NULL)
    SELECT n_shared, n_same_number, (found - chance) / nullif(most - chance, 0) AS adjusted_rand
    FROM (SELECT count(*) AS n_shared, count(*) FILTER (is_same) AS n_same_number,
                 sum(in_both) AS found, sum(in_old + in_new) / 2 AS most,
                 sum(in_old) * sum(in_new) / nullif(count(*) * (count(*) - 1), 0) AS chance
          FROM mates)"""


def stale_published_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that would keep a stale prediction after publishing, with the reason."""
    published_df = inputs.published(spark, data_dir)
    batch_df = inputs.predictions(spark, data_dir)
    return runs.stale_rows(
        published_df, batch_df, inputs.read_raw_products(spark, data_dir), SPEC
    )


STALE_PUBLISHED_ROWS_SQL = f"""
    SELECT s.code, s.prediction,
           CASE WHEN s.code NOT IN (SELECT code FROM product_raw) THEN 'gone'
                WHEN v.code IS NULL THEN 'invalid'
                WHEN {sql.render_per_feature("s.{f} = v.{f}", " AND ")} THEN 'not_scored'
                ELSE 'changed' END AS reason
    FROM product_clusters s LEFT JOIN {sql.VALID_PRODUCTS} v ON v.code = s.code
    WHERE s.code NOT IN (SELECT code FROM prediction_batch)"""
