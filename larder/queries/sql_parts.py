"""SQL fragments and subqueries shared by the query modules."""

FEATURE_NAMES = ("energy_kcal", "fat", "carbohydrates", "proteins", "sugars")
NUTRIENT_NAMES = ("energy-kcal", "fat", "carbohydrates", "proteins", "sugars")


def render_per_feature(template: str, separator: str = ", ") -> str:
    """Render the template per feature, with `{f}` as its column and `{n}` as its nutrient name."""
    return separator.join(
        template.format(f=f, n=n) for f, n in zip(FEATURE_NAMES, NUTRIENT_NAMES)
    )


FEATURES = render_per_feature("{f}")
HAS_VALID_CODE = "coalesce(trim(code, ' ') <> '', false)"
IN_RANGE = "value BETWEEN 0 AND if(feature = 'energy_kcal', 1000, 100)"
ALL_IN_RANGE = render_per_feature(
    "{f} BETWEEN 0 AND if('{f}' = 'energy_kcal', 1000, 100)", " AND "
)
COMPLETE = render_per_feature("{f} IS NOT NULL AND NOT isnan({f})", " AND ")
VALID_PRODUCTS = f"(SELECT * FROM product_raw WHERE {ALL_IN_RANGE})"
TEXT_AS_NUMBER = r"""try_cast(nullif(regexp_extract(value,
    '(?i)^[\s\v]*([+-]?(?:\d+\.?\d*|\.\d+)(?:e[+-]?\d+)?|nan|[+-]?inf(?:inity)?)[\s\v]*$', 1), '')
    AS DOUBLE)"""


def entries(source: str) -> str:
    """Build a subquery that explodes `nutriments` into `name`, `value` and zero-based `pos`."""
    return f"""(
        SELECT * EXCLUDE (entry, nutriments), entry.name AS name, entry."100g" AS value
        FROM (SELECT *, unnest(nutriments) AS entry,
                     (generate_subscripts(nutriments, 1) - 1)::INT AS pos FROM {source}))"""


def select_feature_entries(source: str) -> str:
    return f"(SELECT * FROM {entries(source)} WHERE {HAS_VALID_CODE} AND name IN {NUTRIENT_NAMES})"


def first_value_aggs(order_by: str) -> str:
    return render_per_feature(
        "first(value::DOUBLE ORDER BY " + order_by + ") FILTER (name = '{n}') AS {f}"
    )


def long(source: str) -> str:
    """Build a subquery that unpivots features into `feature` and `value`, keeping all columns."""
    template = "SELECT *, '{f}' AS feature, {f} AS value FROM wide"
    return (
        f"(WITH wide AS (FROM {source}) {render_per_feature(template, ' UNION ALL ')})"
    )


def upsert(target: str, source: str) -> str:
    return f"""(WITH batch AS (FROM {source})
        SELECT * FROM batch UNION ALL SELECT * FROM {target} ANTI JOIN batch USING (code))"""


def score_rows(source: str, key: str = "code") -> str:
    """Build a subquery adding saved-model `prediction` and `distance`, skipping missing features."""
    scaler_aggs = render_per_feature(
        "max(mean) FILTER (feature = '{f}') AS mean_{f},"
        " max(std) FILTER (feature = '{f}') AS std_{f}"
    )
    squared_distance = render_per_feature(
        "if(NOT isnan(r.{f}), (if(std_{f} = 0, 0, (r.{f} - mean_{f}) / std_{f}) - c.{f}) ** 2, 0)",
        " + ",
    )
    return f"""(
        SELECT r.*, c.cluster_no::INT AS prediction, sqrt({squared_distance}) AS distance
        FROM {source} r, (SELECT {scaler_aggs} FROM saved_scaler), saved_centres c
        QUALIFY row_number() OVER (PARTITION BY r.{key} ORDER BY distance, c.cluster_no) = 1)"""


def select_first_non_empty(column: str) -> str:
    return f"""(SELECT code, first({column} ORDER BY row_id) AS {column}
        FROM product_dump WHERE {column} <> '' GROUP BY code)"""


def standardise(source: str) -> str:
    """Build a subquery adding a `z_` column per feature with its z-score within `source`."""
    z_scores = render_per_feature(
        "if(min({f}) OVER () = max({f}) OVER (), 0,"
        " ({f} - avg({f}) OVER ()) / stddev_samp({f}) OVER ()) AS z_{f}"
    )
    return f"(SELECT *, {z_scores} FROM {source})"


EXPORTED_PRODUCTS = f"""(
    SELECT code, {first_value_aggs("row_id, pos")}
    FROM {select_feature_entries("product_dump")} GROUP BY code)"""

EDITS = f"""(
    SELECT update_id, code, {FEATURES}, received_at,
           coalesce(modified_at, received_at) AS edited_at,
           CASE WHEN NOT {HAS_VALID_CODE} THEN 'no_code'
                WHEN n_wanted IS NULL THEN 'no_nutrients'
                WHEN NOT ({COMPLETE}) THEN 'incomplete'
                WHEN NOT ({ALL_IN_RANGE}) THEN 'out_of_range'
                ELSE 'valid' END AS outcome
    FROM (SELECT DISTINCT update_id, code, modified_at, received_at FROM product_updates)
    LEFT JOIN (SELECT update_id, count(*) AS n_wanted, {first_value_aggs("pos")}
               FROM {entries("product_updates")}
               WHERE name IN {NUTRIENT_NAMES} GROUP BY update_id) USING (update_id))"""

VALID_EDITS = f"(SELECT * FROM {EDITS} WHERE outcome = 'valid')"
IS_LATEST_EDIT = (
    "row_number() OVER (PARTITION BY code ORDER BY edited_at DESC, update_id DESC) = 1"
)

BATCH_WITH_DISTANCE = f"""(
    SELECT *, sqrt({render_per_feature("(z_{f} - avg(z_{f}) OVER own) ** 2", " + ")}) AS distance
    FROM {standardise("prediction_batch")} WINDOW own AS (PARTITION BY prediction))"""
