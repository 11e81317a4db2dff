"""Queries that run each pipeline step in isolation so its output can be inspected."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.clustering import kmeans, scaling, scoring, selection, silhouette
from larder.config import PREDICTION, MAX_TRIAL_ROWS, FitSettings
from larder.operators import quality, reshape, sampling
from larder.plans.exchange import export_spark_ml
from larder.queries import inputs
from larder.queries import sql_parts as sql
from larder.queries.inputs import PARTNER_SPEC, SPEC, create_temp_warehouse
from larder.queries.loading import INGEST_TEXT_VALUES_SQL
from larder.reports.models import build_centre_table, build_scaler_table


def scan_nested_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export as ingestion does, returning each record's ID, code and nutrient count."""
    n_entries = F.array_size(SPEC.entries).alias("n_entries")
    return inputs.export(spark, data_dir).select(SPEC.record_id, SPEC.key, n_entries)


SCAN_NESTED_PARQUET_SQL = (
    "SELECT row_id, code, len(nutriments)::INT AS n_entries FROM product_dump"
)


def scan_stage_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a run's predictions as the publish job does."""
    return create_temp_warehouse(
        spark, data_dir, predictions="prediction_batch"
    ).predictions.read()


SCAN_STAGE_PARQUET_SQL = "FROM prediction_batch"


def overwrite_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the complete products, then overwrite that output with only its in-range rows."""
    output = create_temp_warehouse(spark, data_dir).model_input
    output.replace(
        quality.drop_incomplete(inputs.read_raw_products(spark, data_dir), SPEC.columns)
    )
    output.replace(quality.filter_ranges(output.read(), SPEC.ranges))
    return output.read()


OVERWRITE_PARQUET_SQL = f"FROM {sql.VALID_PRODUCTS}"


def scan_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full result table, validating its schema and key uniqueness."""
    table = create_temp_warehouse(spark, data_dir).result_table
    table.adopt(inputs.get_table_path(data_dir, "product_clusters"))
    return table.read()


SCAN_KEYED_TABLE_SQL = "FROM product_clusters"


def upsert_keyed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the partner's products into the raw table and compact it into a single part."""
    table = create_temp_warehouse(spark, data_dir, raw_table="product_raw").raw_table
    table.upsert(
        reshape.merge_records(inputs.read_partner_export(spark, data_dir), PARTNER_SPEC)
    )
    table.compact()
    return table.read()


UPSERT_KEYED_TABLE_SQL = (
    f"FROM {sql.upsert('product_raw', f'({INGEST_TEXT_VALUES_SQL})')}"
)


def _run_k_sweep(products_df: DataFrame) -> list[kmeans.FitResult]:
    return selection.sweep_k(products_df, SPEC.columns, FitSettings(), SPEC.key)


def write_metrics_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep k over the last run's products, write the metrics to JSON and read them back."""
    output = create_temp_warehouse(spark, data_dir).metrics
    fits = _run_k_sweep(inputs.predictions(spark, data_dir))
    output.replace(selection.sweep_metrics(fits))
    schema = "k int, silhouette double, iterations int"
    return spark.read.json(output.data_path(), schema, multiLine=True)


def filter_valid_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export records whose code is neither null nor blank."""
    records_df = inputs.export(spark, data_dir).select(SPEC.record_id, SPEC.key)
    return quality.filter_valid_key(records_df, SPEC.key)


FILTER_VALID_KEY_SQL = (
    f"SELECT row_id, code FROM product_dump WHERE {sql.HAS_VALID_CODE}"
)


def explode_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each export record to one row per country; records with none keep one row."""
    return reshape.explode_entries(
        inputs.catalogue(spark, data_dir), "countries", ["row_id"]
    )


EXPLODE_ENTRIES_SQL = """
    SELECT row_id, entry_pos, entry FROM product_dump LEFT JOIN (
        SELECT row_id, (generate_subscripts(countries, 1) - 1)::INT AS entry_pos,
               unnest(countries) AS entry
        FROM product_dump) USING (row_id)"""


def project_struct_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each nutrient entry's name and printed unit into top-level columns."""
    entries_df = reshape.explode_entries(
        inputs.catalogue(spark, data_dir), SPEC.entries, ["row_id"]
    )
    aliases = {"name": "nutrient_name", "unit": "printed_unit"}
    return reshape.project_struct_fields(entries_df, "entry", aliases)


PROJECT_STRUCT_FIELDS_SQL = """
    SELECT row_id, entry_pos, entry.name AS nutrient_name, entry.unit AS printed_unit
    FROM product_dump LEFT JOIN (
        SELECT row_id, (generate_subscripts(nutriments, 1) - 1)::INT AS entry_pos,
               unnest(nutriments) AS entry
        FROM product_dump) USING (row_id)"""


def cast_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the partner export's non-null nutrient values to double, keeping the raw text."""
    entries_df = reshape.measurements(
        inputs.read_partner_export(spark, data_dir), PARTNER_SPEC
    )
    text_df = entries_df.dropna(subset="nutrient_value").withColumn(
        "raw_text", F.col("nutrient_value")
    )
    return reshape.cast_to_double(text_df, ["nutrient_value"])


CAST_TO_DOUBLE_SQL = f"""
    SELECT code, pos AS entry_pos, name AS nutrient_name, {sql.TEXT_AS_NUMBER} AS nutrient_value,
           value AS raw_text
    FROM {sql.entries("partner_dump")} WHERE {sql.HAS_VALID_CODE} AND value IS NOT NULL"""


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's measurements whose nutrient name exactly matches a feature's."""
    feature_entries_df = reshape.extract_feature_measurements(
        inputs.export(spark, data_dir), SPEC
    )
    return reshape.cast_to_double(feature_entries_df, ["nutrient_value"])


FILTER_IN_LIST_SQL = f"""
    SELECT row_id, code, pos AS entry_pos, name AS nutrient_name, value::DOUBLE AS nutrient_value
    FROM {sql.select_feature_entries("product_dump")}"""


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suffix the raw products' feature columns with `_100g` to show that values are per 100 g."""
    aliases = {column: f"{column}_100g" for column in SPEC.columns}
    return reshape.rename_columns(inputs.read_raw_products(spark, data_dir), aliases)


RENAME_COLUMNS_SQL = (
    f"SELECT code, {sql.render_per_feature('{f} AS {f}_100g')} FROM product_raw"
)


def filter_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported products whose features are all in range."""
    products_df = reshape.merge_records(inputs.export(spark, data_dir), SPEC)
    return quality.filter_ranges(products_df, SPEC.ranges)


FILTER_RANGES_SQL = f"FROM {sql.EXPORTED_PRODUCTS} WHERE {sql.ALL_IN_RANGE}"


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop published rows with a missing feature or prediction."""
    return quality.drop_incomplete(
        inputs.published(spark, data_dir), [*SPEC.columns, PREDICTION]
    )


DROP_INCOMPLETE_SQL = (
    f"FROM product_clusters WHERE {sql.COMPLETE} AND prediction IS NOT NULL"
)


def pivot_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot measurements from long to wide format, producing the same products as ingestion."""
    entries_df = reshape.measurements(inputs.export(spark, data_dir), SPEC)
    long_df = reshape.cast_to_double(entries_df, ["nutrient_value"])
    wide_df = reshape.pivot_first(
        long_df,
        SPEC.key,
        "nutrient_name",
        "nutrient_value",
        SPEC.nutrients,
        ["row_id", "entry_pos"],
    )
    return reshape.rename_columns(wide_df, dict(zip(SPEC.nutrients, SPEC.columns)))


PIVOT_FIRST_SQL = f"FROM {sql.EXPORTED_PRODUCTS}"


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by code, keeping the most recently received edit."""
    edits_df = inputs.feed(spark, data_dir).drop(SPEC.entries)
    return quality.dedup_by_key(
        edits_df, [SPEC.key], greatest=["received_at", "update_id"]
    )


DEDUP_BY_KEY_SQL = """
    SELECT code, update_id, modified_at, received_at FROM product_updates
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY received_at DESC, update_id DESC) = 1"""


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products at the raw, valid, predicted and published stages."""
    return quality.count_rows(
        {
            "raw": inputs.read_raw_products(spark, data_dir),
            "valid": inputs.valid_products(spark, data_dir),
            "predicted": inputs.predictions(spark, data_dir),
            "published": inputs.published(spark, data_dir),
        }
    )


COUNT_ROWS_SQL = f"""
    SELECT 'raw' AS stage, count(*) AS n_rows FROM product_raw
    UNION ALL SELECT 'valid', count(*) FROM {sql.VALID_PRODUCTS}
    UNION ALL SELECT 'predicted', count(*) FROM prediction_batch
    UNION ALL SELECT 'published', count(*) FROM product_clusters"""


def limit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first `MAX_TRIAL_ROWS` raw products by code."""
    return sampling.limit_rows(
        inputs.read_raw_products(spark, data_dir), MAX_TRIAL_ROWS, SPEC.key
    )


LIMIT_ROWS_SQL = f"FROM product_raw ORDER BY code LIMIT {MAX_TRIAL_ROWS}"


def sample_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 10% sample of the export records."""
    records_df = inputs.export(spark, data_dir).select(SPEC.record_id, SPEC.key)
    return sampling.sample_bernoulli(
        records_df, 0.1, FitSettings().seed, [SPEC.record_id]
    )


def sample_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to `MAX_TRIAL_ROWS` raw products, including invalid ones."""
    products_df = inputs.read_raw_products(spark, data_dir)
    return sampling.sample_capped(
        products_df, MAX_TRIAL_ROWS, FitSettings().seed, SPEC.key
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each valid product's feature vector and explode it to one row per `position`."""
    vectors_df = scaling.assemble_features(
        inputs.valid_products(spark, data_dir), SPEC.columns
    )
    return vectors_df.select(SPEC.key, F.posexplode("point").alias("position", "value"))


ASSEMBLE_FEATURES_SQL = f"""
    SELECT code, unnest([0, 1, 2, 3, 4]) AS "position", unnest([{sql.FEATURES}]) AS value
    FROM {sql.VALID_PRODUCTS}"""


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the last run's scaler statistics by refitting on its predictions."""
    scaler, n_rows = scaling.fit_scaler(
        inputs.predictions(spark, data_dir), SPEC.columns
    )
    return build_scaler_table(spark, scaler, n_rows)


FIT_SCALER_SQL = f"""
    SELECT feature, count(*) AS n_rows, avg(value) AS mean, coalesce(stddev_samp(value), 0) AS std
    FROM {sql.long("prediction_batch")} GROUP BY feature"""


def fit_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a new k-means model with the saved model's k and return its standardised centres."""
    k = len(inputs.load_saved_model(spark, data_dir).centres)
    products_df = inputs.valid_products(spark, data_dir)
    fit = kmeans.fit_kmeans(products_df, SPEC.columns, k, FitSettings(), SPEC.key)
    scaled_cols = fit.model.scaler.scaled_columns
    return build_centre_table(spark, [fit]).select(
        "cluster_no", *scaled_cols, "n_products", "cost"
    )


def _rescore_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    products_df = inputs.predictions(spark, data_dir).withColumnRenamed(
        PREDICTION, "old_prediction"
    )
    return scoring.assign_clusters(
        products_df, inputs.load_saved_model(spark, data_dir)
    )


RESCORED_SQL = sql.score_rows(
    "(SELECT * RENAME (prediction AS old_prediction) FROM prediction_batch)"
)


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the last run's products with the saved model, keeping the old prediction."""
    return _rescore_predictions(spark, data_dir).drop(*SPEC.columns)


ASSIGN_CLUSTERS_SQL = (
    f"SELECT code, old_prediction, prediction, distance FROM {RESCORED_SQL}"
)


def project_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the last run's products with the saved model and project to the published schema."""
    return scoring.project_predictions(
        _rescore_predictions(spark, data_dir), SPEC.key, SPEC.columns
    )


PROJECT_PREDICTIONS_SQL = f"SELECT code, {sql.FEATURES}, prediction FROM {RESCORED_SQL}"


def silhouette_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's silhouette score on the current valid products."""
    products_df = inputs.valid_products(spark, data_dir)
    model = inputs.load_saved_model(spark, data_dir)
    return silhouette.silhouette_score(
        scoring.assign_clusters(products_df, model), SPEC.columns
    )


def sweep_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the silhouette score for each k, plus the total cost for the elbow method."""
    fits = _run_k_sweep(inputs.valid_products(spark, data_dir))
    first_centres_df = build_centre_table(spark, fits).filter(F.col("cluster_no") == 0)
    return first_centres_df.select("k", "silhouette", "iterations", "total_cost")


def select_best_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres of the best model in the k sweep, in original feature units."""
    fits = _run_k_sweep(inputs.valid_products(spark, data_dir))
    centres_df = build_centre_table(spark, [selection.select_best_k(fits)])
    return centres_df.select(
        "k", "silhouette", "cluster_no", *SPEC.columns, "n_products"
    )


def export_spark_ml_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the saved model as a Spark ML pipeline and score the valid products with it."""
    model = inputs.load_saved_model(spark, data_dir)
    path = export_spark_ml(create_temp_warehouse(spark, data_dir), model)["path"]
    scored_df = PipelineModel.load(path).transform(
        inputs.valid_products(spark, data_dir)
    )
    return scoring.project_predictions(scored_df, SPEC.key, SPEC.columns)


EXPORT_SPARK_ML_MODEL_SQL = (
    f"SELECT * EXCLUDE (distance) FROM {sql.score_rows(sql.VALID_PRODUCTS)}"
)
