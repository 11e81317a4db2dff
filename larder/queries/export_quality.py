"""Data quality checks for an export, before or after ingestion."""

from pyspark.sql import DataFrame, SparkSession

from larder.operators.changes import preview_upsert
from larder.operators.reshape import merge_records
from larder.plans.quarantine import IGNORED_RECORDS, quarantine_records
from larder.queries import inputs
from larder.queries import sql_parts as sql
from larder.queries.inputs import PARTNER_SPEC, SPEC, create_temp_warehouse
from larder.reports import export


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count after each stage from the export to the model input."""
    return export.compute_funnel_counts(inputs.export(spark, data_dir), SPEC)


STAGE_ROW_COUNTS_SQL = f"""
    WITH products AS {sql.EXPORTED_PRODUCTS}
    SELECT 'source' AS stage, count(*) AS n_rows FROM product_dump
    UNION ALL SELECT 'keyed', count(*) FROM product_dump WHERE {sql.HAS_VALID_CODE}
    UNION ALL SELECT 'measurements', count(*) FROM {sql.select_feature_entries("product_dump")}
    UNION ALL SELECT 'products', count(*) FROM products
    UNION ALL SELECT 'complete', count(*) FROM products WHERE {sql.COMPLETE}
    UNION ALL SELECT 'valid', count(*) FROM products WHERE {sql.ALL_IN_RANGE}"""


def quarantine_dump_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the export records ignored during ingestion, with their reasons."""
    warehouse = create_temp_warehouse(spark, data_dir, export="product_dump")
    quarantine_records(warehouse)
    return warehouse.quarantine(IGNORED_RECORDS).read()


QUARANTINE_DUMP_RECORDS_SQL = f"""
    WITH wanted AS {sql.select_feature_entries("product_dump")}
    SELECT row_id, code,
           CASE WHEN NOT {sql.HAS_VALID_CODE} THEN 'no_code'
                WHEN coalesce(len(nutriments), 0) = 0 THEN 'no_entries'
                WHEN row_id NOT IN (SELECT row_id FROM wanted) THEN 'no_wanted_entry'
                ELSE 'superseded' END AS reason
    FROM product_dump WHERE row_id NOT IN (SELECT min(row_id) FROM wanted GROUP BY code, name)"""


def nutrient_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness per nutrient name in the export, which also reveals misspellings."""
    return export.name_coverage(inputs.export(spark, data_dir), SPEC)


NUTRIENT_NAME_COVERAGE_SQL = f"""
    SELECT name AS nutrient_name, count(*) AS n_entries, count(DISTINCT code) AS n_products,
           count(DISTINCT code) FILTER (isfinite(value)) AS n_products_filled,
           name IN {sql.NUTRIENT_NAMES} AS is_wanted
    FROM {sql.entries("product_dump")} WHERE {sql.HAS_VALID_CODE} AND name IS NOT NULL GROUP BY name"""


def misspelt_nutrient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match misspelt nutrient names and count the products missing a feature due to each."""
    return export.misspelt_names(inputs.export(spark, data_dir), SPEC)


MISSPELT_NUTRIENT_NAMES_SQL = rf"""
    WITH named AS (SELECT DISTINCT code, name FROM {sql.entries("product_dump")}
                   WHERE {sql.HAS_VALID_CODE})
    SELECT e.name AS nutrient_name, wanted_name, count(*) AS n_products,
           count(*) - count(correct.code) AS n_products_lacking
    FROM named e
    JOIN unnest({list(sql.NUTRIENT_NAMES)}) AS wanted(wanted_name)
      ON levenshtein(regexp_replace(lower(e.name), '[^\pL\pN]', '', 'g'),
                     replace(wanted_name, '-', '')) <= 1
    LEFT JOIN named correct ON correct.code = e.code AND correct.name = wanted_name
    WHERE e.name <> wanted_name GROUP BY ALL"""


def conflicting_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products with conflicting values for a nutrient, and the value ingestion keeps."""
    return export.conflicts(inputs.export(spark, data_dir), SPEC)


CONFLICTING_MEASUREMENTS_SQL = f"""
    SELECT code, name AS nutrient_name, count(*) AS n_entries, count(DISTINCT finite) AS n_values,
           min(finite) AS min_value, max(finite) AS max_value,
           first(value::DOUBLE ORDER BY row_id, pos) AS first_value
    FROM (SELECT *, if(isfinite(value), value::DOUBLE, NULL) AS finite
          FROM {sql.select_feature_entries("product_dump")})
    GROUP BY code, name HAVING n_values > 1"""


def unparsed_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each unparseable string in the partner export that would be loaded as null."""
    return export.unparsed_amounts(
        inputs.read_partner_export(spark, data_dir), PARTNER_SPEC
    )


UNPARSED_VALUE_REPORT_SQL = f"""
    SELECT name AS nutrient_name, value AS raw_text, count(*) AS n_entries,
           count(DISTINCT code) AS n_products
    FROM {sql.select_feature_entries("partner_dump")}
    WHERE value IS NOT NULL AND {sql.TEXT_AS_NUMBER} IS NULL GROUP BY name, value"""


def ingest_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion, reporting inserts, updates and values that nulls would overwrite."""
    products_df = merge_records(inputs.export(spark, data_dir), SPEC)
    return preview_upsert(
        inputs.read_raw_products(spark, data_dir), products_df, SPEC.key
    )


INGEST_CHANGE_REPORT_SQL = f"""
    SELECT code, if(is_new, 'inserted', if(n_changed > 0, 'updated', 'unchanged')) AS outcome,
           if(is_new, 0, n_changed) AS n_changed, n_erased
    FROM (SELECT p.code, s.code IS NULL AS is_new,
                 {sql.render_per_feature("(s.{f} IS DISTINCT FROM p.{f})::INT", " + ")} AS n_changed,
                 {sql.render_per_feature("(s.{f} IS NOT NULL AND p.{f} IS NULL)::INT", " + ")} AS n_erased
          FROM {sql.EXPORTED_PRODUCTS} p LEFT JOIN product_raw s ON s.code = p.code)"""
