"""Data quality checks for raw products and their feature values."""

from pyspark.sql import DataFrame, SparkSession

from larder.plans.quarantine import INVALID_VALUES, quarantine_values
from larder.queries import inputs
from larder.queries import sql_parts as sql
from larder.queries.inputs import SPEC, create_temp_warehouse
from larder.reports import catalogue, codes, features, plausibility


def quarantine_invalid_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every value that excludes a product from the model input."""
    warehouse = create_temp_warehouse(spark, data_dir, raw_table="product_raw")
    quarantine_values(warehouse)
    return warehouse.quarantine(INVALID_VALUES).read()


QUARANTINE_INVALID_PRODUCTS_SQL = f"""
    SELECT code, feature,
           CASE WHEN value IS NULL THEN 'missing' WHEN isnan(value) THEN 'nan'
                WHEN value < 0 THEN 'below' ELSE 'above' END AS reason,
           if(isnan(value), NULL, value) AS bad_value
    FROM {sql.long("product_raw")} WHERE ({sql.IN_RANGE}) IS NOT TRUE"""


def feature_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feature's missing and out-of-range values, and products failing only on it."""
    return features.compute_quality_profile(
        inputs.read_raw_products(spark, data_dir), SPEC
    )


FEATURE_QUALITY_PROFILE_SQL = f"""
    SELECT feature,
           count(*) FILTER (reason = 'missing') AS n_null,
           count(*) FILTER (reason = 'nan') AS n_nan,
           count(*) FILTER (reason = 'below') AS n_below,
           count(*) FILTER (reason = 'above') AS n_above,
           (SELECT count(*) FROM product_raw) - count(reason) AS n_in_range,
           count(*) FILTER (n_faults = 1) AS n_sole_cause
    FROM unnest({list(sql.FEATURE_NAMES)}) AS names(feature)
    LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY code) AS n_faults
               FROM ({QUARANTINE_INVALID_PRODUCTS_SQL})) USING (feature)
    GROUP BY feature"""


def feature_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid products in 20 equal-width bins across each feature's allowed range."""
    return features.histograms(inputs.read_raw_products(spark, data_dir), SPEC)


FEATURE_HISTOGRAMS_SQL = f"""
    SELECT b.feature, bin_no::INT AS bin_no, (bin_no * width)::DOUBLE AS lower_edge,
           count(value) AS n_products
    FROM (SELECT *, if(feature = 'energy_kcal', 50, 5) AS width
          FROM unnest({list(sql.FEATURE_NAMES)}) AS names(feature), range(20) AS bins(bin_no)) b
    LEFT JOIN {sql.long(sql.VALID_PRODUCTS)} v
      ON v.feature = b.feature AND value >= bin_no * width
     AND value < if(bin_no = 19, 'inf'::DOUBLE, (bin_no + 1) * width)
    GROUP BY b.feature, bin_no, width"""


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations, which the equally weighted distance metric ignores."""
    return features.correlations(inputs.valid_products(spark, data_dir), SPEC.columns)


FEATURE_CORRELATIONS_SQL = " UNION ALL ".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_rows,
               if(min({a}) < max({a}) AND min({b}) < max({b}), corr({a}, {b}), NULL) AS correlation
        FROM {sql.VALID_PRODUCTS}"""
    for index, a in enumerate(sql.FEATURE_NAMES)
    for b in sql.FEATURE_NAMES[index + 1 :]
)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift between the last run's training data and the current valid products."""
    baseline_df = inputs.predictions(spark, data_dir)
    current_df = inputs.valid_products(spark, data_dir)
    return features.drift(baseline_df, current_df, SPEC.columns)


FEATURE_DRIFT_SQL = f"""
    SELECT feature, avg(old) AS mean_old, avg(new) AS mean_new,
           coalesce(stddev_samp(old), 0) AS std_old, coalesce(stddev_samp(new), 0) AS std_new,
           max(gap) AS max_cdf_gap
    FROM (SELECT *, abs(count(old) OVER up_to / count(old) OVER whole
                        - count(new) OVER up_to / count(new) OVER whole) AS gap
          FROM (SELECT feature, value, value AS old, NULL AS new FROM {sql.long("prediction_batch")}
                UNION ALL SELECT feature, value, NULL, value FROM {sql.long(sql.VALID_PRODUCTS)})
          WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY value))
    GROUP BY feature HAVING count(old) > 0 AND count(new) > 0"""


def code_spelling_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate products whose codes differ only by padding."""
    return codes.find_code_collisions(
        inputs.read_raw_products(spark, data_dir), SPEC.key
    )


CODE_SPELLING_COLLISIONS_SQL = """
    SELECT code, ltrim(trim(code, ' '), '0') AS plain_code,
           count(*) OVER (PARTITION BY plain_code) AS n_spellings
    FROM product_raw QUALIFY n_spellings > 1"""


def invalid_barcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the codes that fail barcode validation (likely typos), with the failure reason."""
    return codes.invalid_barcodes(inputs.read_raw_products(spark, data_dir), SPEC.key)


INVALID_BARCODES_SQL = """
    SELECT code,
           CASE WHEN NOT regexp_full_match(code, '[0-9]+') THEN 'not_digits'
                WHEN regexp_full_match(code, '0+') THEN 'placeholder'
                WHEN length(code) NOT IN (8, 12, 13, 14) THEN 'wrong_length'
                WHEN list_sum([code[-place]::INT * if(place % 2 = 0, 3, 1)
                               FOR place IN generate_series(1, length(code))]) % 10 <> 0
                THEN 'wrong_check_digit' END AS reason
    FROM product_raw WHERE reason IS NOT NULL"""


def implausible_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that pass the range checks but fail cross-field consistency checks."""
    return plausibility.find_implausible_products(
        inputs.valid_products(spark, data_dir), SPEC.key
    )


IMPLAUSIBLE_PRODUCTS_SQL = f"""
    WITH valid AS (SELECT *, fat + carbohydrates + proteins AS grams,
                          9 * fat + 4 * carbohydrates + 4 * proteins AS implied
                   FROM {sql.VALID_PRODUCTS})
    SELECT code, 'sugars_exceed_carbohydrates' AS rule, sugars AS stated, carbohydrates AS expected
    FROM valid WHERE sugars > carbohydrates + 1
    UNION ALL SELECT code, 'more_than_100_grams', grams, 100 FROM valid WHERE grams > 101
    UNION ALL SELECT code, if(abs(energy_kcal / 4.184 - implied) <= 0.2 * implied,
                              'energy_in_kilojoules', 'energy_mismatch'), energy_kcal, implied
    FROM valid WHERE abs(energy_kcal - implied) > 25 + 0.2 * implied"""


def suggest_unit_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rejected products that one conversion from kJ or mg would make valid and consistent."""
    return plausibility.unit_corrections(
        inputs.read_raw_products(spark, data_dir), SPEC
    )


SUGGEST_UNIT_CORRECTIONS_SQL = f"""
    WITH tried AS (SELECT *, if(feature = 'energy_kcal', 'kJ', 'mg') AS likely_unit,
                          value / if(feature = 'energy_kcal', 4.184, 1000) AS corrected_value
                   FROM {sql.long("product_raw")} WHERE NOT ({sql.IN_RANGE}))
    SELECT code, feature, value AS stored_value, likely_unit, corrected_value
    FROM (SELECT * REPLACE ({sql.render_per_feature("if(feature = '{f}', corrected_value, {f}) AS {f}")})
          FROM tried), (SELECT 9 * fat + 4 * carbohydrates + 4 * proteins AS implied)
    WHERE {sql.ALL_IN_RANGE} AND abs(energy_kcal - implied) <= 25 + 0.2 * implied
      AND value > if(likely_unit = 'kJ', 1050, 1000)
      AND sugars <= carbohydrates + 1 AND fat + carbohydrates + proteins <= 101"""


def validation_losses_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products excluded from the model input, by category and reason."""
    products_df = inputs.read_raw_products(spark, data_dir)
    catalogue_df = inputs.catalogue(spark, data_dir)
    return catalogue.category_losses(products_df, catalogue_df, SPEC)


VALIDATION_LOSSES_BY_CATEGORY_SQL = f"""
    SELECT category, count(*) AS n_products, count(*) FILTER (NOT ({sql.COMPLETE})) AS n_incomplete,
           n_products - n_incomplete - count(*) FILTER ({sql.ALL_IN_RANGE}) AS n_out_of_range,
           1 - (n_incomplete + n_out_of_range) / n_products AS valid_share
    FROM product_raw LEFT JOIN {sql.select_first_non_empty("category")} USING (code) GROUP BY category"""
