"""Queries that ingest exports into the raw table and prepare the model input."""

from pyspark.sql import DataFrame, SparkSession

from larder.config import MAX_TRIAL_ROWS, FitSettings
from larder.operators import reshape
from larder.operators.quality import drop_incomplete
from larder.operators.sampling import sample_bernoulli
from larder.plans.ingest import ingest, ingest_deliveries, ingest_records
from larder.plans.prepare import prepare
from larder.queries import inputs
from larder.queries import sql_parts as sql
from larder.queries.inputs import SPEC, create_temp_warehouse
from larder.reports.catalogue import latest_records

EVENT_TYPES = ("click", "error", "purchase", "signup", "view")


def ingest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the exported products into the raw table and return the table."""
    warehouse = create_temp_warehouse(
        spark, data_dir, export="product_dump", raw_table="product_raw"
    )
    ingest(warehouse)
    return warehouse.raw_table.read()


INGEST_PRODUCTS_SQL = f"FROM {sql.upsert('product_raw', sql.EXPORTED_PRODUCTS)}"


def ingest_capped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the products with the lowest codes into a new raw table, up to the trial row limit."""
    settings = {"ingest_cap": MAX_TRIAL_ROWS}
    warehouse = create_temp_warehouse(spark, data_dir, settings, export="product_dump")
    ingest(warehouse)
    return warehouse.raw_table.read()


INGEST_CAPPED_SQL = f"FROM {sql.EXPORTED_PRODUCTS} ORDER BY code LIMIT {MAX_TRIAL_ROWS}"


def ingest_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the partner export, whose nutrient values are strings, into a new raw table."""
    settings = {"products": {"record_id": None}}
    warehouse = create_temp_warehouse(spark, data_dir, settings, export="partner_dump")
    ingest(warehouse)
    return warehouse.raw_table.read()


INGEST_TEXT_VALUES_SQL = f"""
    SELECT code, {sql.first_value_aggs("pos, value NULLS LAST")}
    FROM (SELECT * REPLACE ({sql.TEXT_AS_NUMBER} AS value)
          FROM {sql.select_feature_entries("partner_dump")})
    GROUP BY code"""


def ingest_daily_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each daily batch of edits in order and return the raw table."""
    warehouse = create_temp_warehouse(
        spark, data_dir, feed="product_updates", raw_table="product_raw"
    )
    ingest_deliveries(warehouse)
    return warehouse.raw_table.read()


LAST_DELIVERIES_SQL = f"""(
    SELECT code, {sql.first_value_aggs("update_id, pos")}
    FROM {sql.select_feature_entries("product_updates")} GROUP BY code, received_at::DATE
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY received_at::DATE DESC) = 1)"""

INGEST_DAILY_DELIVERIES_SQL = f"FROM {sql.upsert('product_raw', LAST_DELIVERIES_SQL)}"


def prepare_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the model input: one row per code with complete, in-range features."""
    warehouse = create_temp_warehouse(spark, data_dir)
    warehouse.raw_table.adopt(inputs.get_table_path(data_dir, "product_raw"))
    prepare(warehouse)
    return warehouse.model_input.read()


PREPARE_MODEL_INPUT_SQL = f"FROM {sql.VALID_PRODUCTS}"


def bare_export_to_model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model input from only codes and nutrient arrays, then read it as plain Parquet."""
    warehouse = create_temp_warehouse(spark, data_dir)
    ingest_records(
        warehouse, inputs.export(spark, data_dir).select(SPEC.key, SPEC.entries)
    )
    prepare(warehouse)
    return spark.read.parquet(warehouse.path_of("model_input"))


BARE_EXPORT_TO_MODEL_INPUT_SQL = f"""
    FROM (SELECT code, {sql.first_value_aggs("pos, value NULLS LAST")}
          FROM {sql.select_feature_entries("product_dump")} GROUP BY code)
    WHERE {sql.ALL_IN_RANGE}"""


def prepare_capped_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the model input, taking a seeded sample if it exceeds the row cap."""
    settings = {"sample_cap": MAX_TRIAL_ROWS}
    warehouse = create_temp_warehouse(
        spark, data_dir, settings, raw_table="product_raw"
    )
    prepare(warehouse)
    return warehouse.model_input.read()


def drop_incomplete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw products with missing features, without checking value ranges."""
    return drop_incomplete(inputs.read_raw_products(spark, data_dir), SPEC.columns)


DROP_INCOMPLETE_PRODUCTS_SQL = f"FROM product_raw WHERE {sql.COMPLETE}"


def sample_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a seeded 10% sample of the raw products, including invalid ones."""
    products_df = inputs.read_raw_products(spark, data_dir)
    return sample_bernoulli(products_df, 0.1, FitSettings().seed, [SPEC.key])


def explode_nutrient_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the export to one row per measurement; records with none keep one row of nulls."""
    entries_df = reshape.measurements(inputs.export(spark, data_dir), SPEC)
    return reshape.cast_to_double(entries_df, ["nutrient_value"])


EXPLODE_NUTRIENT_ENTRIES_SQL = f"""
    SELECT row_id, code, pos AS entry_pos, name AS nutrient_name, value::DOUBLE AS nutrient_value
    FROM product_dump LEFT JOIN {sql.entries("product_dump")} USING (row_id, code)
    WHERE {sql.HAS_VALID_CODE}"""


def dedup_dump_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently modified export record and the record count for each code."""
    columns = "code", "row_id", "product_name", "brand", "category", "last_modified"
    return latest_records(inputs.catalogue(spark, data_dir).select(*columns), SPEC)


DEDUP_DUMP_BY_CODE_SQL = f"""
    SELECT code, row_id, product_name, brand, category, last_modified,
           count(*) OVER (PARTITION BY code) AS n_records
    FROM product_dump WHERE {sql.HAS_VALID_CODE}
    QUALIFY row_number() OVER (PARTITION BY code ORDER BY last_modified DESC NULLS LAST, row_id) = 1
"""


def pivot_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the event log to one row per user, with the first value of each event type."""
    events_df = inputs.table(spark, data_dir, "events").dropna(subset="user_id")
    order_by = "ts", "event_id", "value"
    wide_df = reshape.pivot_first(
        events_df, "user_id", "event_type", "value", EVENT_TYPES, order_by
    )
    return reshape.rename_columns(
        wide_df, {name: f"{name}_value" for name in EVENT_TYPES}
    )


FIRST_EVENT_VALUES_SQL = ", ".join(
    f"first(value ORDER BY ts, event_id, value) FILTER (event_type = '{name}') AS {name}_value"
    for name in EVENT_TYPES
)

PIVOT_EVENT_VALUES_SQL = f"""
    SELECT user_id, {FIRST_EVENT_VALUES_SQL}
    FROM events WHERE user_id IS NOT NULL AND event_type IN {EVENT_TYPES} GROUP BY user_id"""
