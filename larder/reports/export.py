"""Export profiling, including the data that ingestion would silently drop or deduplicate."""

import re
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from larder.config import ProductSpec
from larder.functions.entries import entry_amounts, entry_names, first_entry_positions
from larder.functions.values import (
    count_true,
    in_ranges,
    is_finite,
    is_missing,
    is_valid_key,
    parse_amount,
)
from larder.operators.joins import lookup_join, materialize_for_size_estimate
from larder.operators.quality import add_pushdown_barrier, filter_valid_key
from larder.operators.reshape import (
    cast_to_double,
    build_first_value_aggs,
    measurements,
    extract_feature_measurements,
    with_feature_columns,
)
from larder.operators.small import fits_broadcast

# The maximum number of names a `tinyint` can encode, and the entries sampled to choose them.
MAX_ENCODED_NAMES = 127
NAME_SAMPLE_SIZE = 20_000

# Adds compact columns to records and returns an expression that rebuilds a nutrient list from them.
RecordProjection = Callable[[DataFrame, ProductSpec], tuple[DataFrame, Column]]


def compute_funnel_counts(records: DataFrame, spec: ProductSpec) -> DataFrame:
    """Count the rows remaining at each `stage` from export to model input, in a single scan."""
    configured_names = F.filter(
        entry_names(spec), lambda name: name.isin(spec.nutrients)
    )
    by_key = (
        with_feature_columns(records, spec)
        .withColumn("n_wanted", F.array_size(configured_names))
        .groupBy(spec.key)
        .agg(
            F.count("*").alias("n_records"),
            F.sum("n_wanted").alias("n_wanted"),
            *build_first_value_aggs(spec),
        )
    )
    has_valid_key = is_valid_key(spec.key)
    is_product = has_valid_key & (F.col("n_wanted") > 0)
    counts = by_key.agg(
        F.sum("n_records").alias("source"),
        F.sum(F.when(has_valid_key, F.col("n_records"))).alias("keyed"),
        F.sum(F.when(has_valid_key, F.col("n_wanted"))).alias("measurements"),
        F.count_if(is_product).alias("products"),
        F.count_if(is_product & ~is_missing(*spec.columns)).alias("complete"),
        F.count_if(is_product & in_ranges(spec.ranges)).alias("valid"),
    )
    return counts.fillna(0).unpivot([], None, "stage", "n_rows")


def ignored_records(records: DataFrame, spec: ProductSpec) -> DataFrame:
    """Return the records that ingestion ignores, each with the first `reason` that applies.

    A record is `superseded` if earlier records with the same code already contain all of its
    configured nutrients. This check only looks up the few codes with multiple records.
    """
    record_id = F.col(spec.fitted_to(records.columns).required_record_id())
    flags = records.select(
        record_id,
        spec.key,
        F.array_size(entry_names(spec)).alias("n_entries"),
        *(
            (pos > 0).alias(f"has_{feature}")
            for feature, pos in first_entry_positions(spec).items()
        ),
    )
    has_feature = {feature: F.col(f"has_{feature}") for feature in spec.columns}
    first_ids = (
        F.min(F.when(has_feature[f], record_id)).alias(f"first_{f}")
        for f in spec.columns
    )
    per_code = filter_valid_key(flags, spec.key).groupBy(spec.key)
    duplicate_codes = per_code.agg(F.count("*").alias("n_records"), *first_ids).filter(
        "n_records > 1"
    )

    is_first = (
        has_feature[f] & (F.coalesce(f"first_{f}", record_id) == record_id)
        for f in spec.columns
    )
    reason = (
        F.when(~is_valid_key(spec.key), "no_code")
        .when(F.coalesce("n_entries", F.lit(0)) == 0, "no_entries")
        .when(count_true(has_feature.values()) == 0, "no_wanted_entry")
        .when(count_true(is_first) == 0, "superseded")
    )
    return (
        lookup_join(
            flags,
            materialize_for_size_estimate(duplicate_codes),
            spec.key,
            spread_by=spec.record_id,
        )
        .select(record_id, spec.key, reason.alias("reason"))
        .dropna(subset="reason")
    )


def _has_duplicate_names(spec: ProductSpec) -> Column:
    names = entry_names(spec)
    return F.array_size(F.array_distinct(names)) < F.array_size(names)


def _flag_duplicate_candidates(
    records: DataFrame, spec: ProductSpec, projection: RecordProjection
) -> DataFrame:
    """Return records with a valid key, setting `may_repeat` if the code may have duplicate names.

    Duplicates require multiple records or a repeated name within one list. Few codes have either,
    and only their entries need to be compared. If those codes are too many to broadcast, the join
    shuffles every record, so the compact `projection` columns are shuffled instead of the full list.
    """
    keyed = filter_valid_key(records, spec.key)
    may_repeat = (F.count("*") > 1) | F.bool_or(_has_duplicate_names(spec))
    per_code = keyed.groupBy(spec.key).agg(may_repeat.alias("may_repeat"))
    codes = materialize_for_size_estimate(per_code.filter("may_repeat"))
    entries = F.col(spec.entries)
    if not fits_broadcast(codes):
        keyed, entries = projection(keyed, spec)
    record_id = spec.fitted_to(records.columns).record_id
    flagged = lookup_join(
        keyed, codes, spec.key, record_id or spec.entries, merge_tasks=False
    )
    return flagged.withColumn(spec.entries, entries)


def _zip_entries(spec: ProductSpec, names: Column, amounts: Column) -> Column:
    return F.arrays_zip(names.alias(spec.name_field), amounts.alias(spec.amount_field))


def _project_feature_amounts(
    records: DataFrame, spec: ProductSpec
) -> tuple[DataFrame, Column]:
    """Project records to their configured amounts, in feature order so that names can be omitted.

    This `RecordProjection` keeps the few lists with duplicate names in full.
    """
    positions_col = F.col("_positions")
    amounts = entry_amounts(spec)
    positions = F.array(*first_entry_positions(spec).values()).cast("array<int>")
    full_entries = F.when(
        _has_duplicate_names(spec), _zip_entries(spec, entry_names(spec), amounts)
    )
    feature_amounts = F.array(
        *(F.get(amounts, positions_col[i] - 1) for i in range(len(spec.features)))
    )
    projected = records.withColumns(
        {"_positions": positions, "_whole": full_entries}
    ).withColumns(
        {"_is_named": positions_col.cast("array<boolean>"), "_amounts": feature_amounts}
    )
    names = F.array(
        *(F.when(F.col("_is_named")[i], name) for i, name in enumerate(spec.nutrients))
    )
    return projected, F.coalesce("_whole", _zip_entries(spec, names, F.col("_amounts")))


def _estimate_frequent_names(records: DataFrame, spec: ProductSpec) -> list[str]:
    """Estimate the most frequent names from the configured names and the export's first entries."""
    sample = (
        measurements(records, spec)
        .select("nutrient_name")
        .dropna()
        .take(NAME_SAMPLE_SIZE)
    )
    counts = Counter([*spec.nutrients, *(row["nutrient_name"] for row in sample)])
    return [name for name, _ in counts.most_common(MAX_ENCODED_NAMES)]


def _project_encoded_names(
    records: DataFrame, spec: ProductSpec
) -> tuple[DataFrame, Column]:
    """Dictionary-encode entries, preserving each name and whether its amount is finite.

    This `RecordProjection` encodes an entry with a frequent name and a finite amount as the name's
    ID, and decodes it with the amount 0. Other entries are unchanged, so the choice of names only
    affects performance.
    """
    frequent_names = F.lit(_estimate_frequent_names(records, spec))
    amount_type = records.select(entry_amounts(spec)).schema[0].dataType.elementType

    def encode_entry(entry: Column) -> Column:
        amount = entry[spec.amount_field]
        value = parse_amount(amount) if isinstance(amount_type, StringType) else amount
        name_id = F.array_position(frequent_names, entry[spec.name_field])
        return (
            F.when(is_finite(value.cast("double")), name_id)
            .otherwise(0)
            .cast("tinyint")
        )

    def decode_entry(name_id: Column) -> Column:
        name = F.element_at(frequent_names, name_id)
        amount = F.lit(0).cast(amount_type)
        return F.struct(name.alias(spec.name_field), amount.alias(spec.amount_field))

    name_ids = F.col("_numbers")
    entries = _zip_entries(spec, entry_names(spec), entry_amounts(spec))
    unencoded = F.when(
        F.array_contains(name_ids, 0), F.filter(entries, lambda _, i: name_ids[i] == 0)
    )
    # Once sorted, the ID arrays are similar across most records and compress well.
    projected = records.withColumn(
        "_numbers", F.transform(spec.entries, encode_entry)
    ).withColumns({"_sorted": F.sort_array(name_ids), "_others": unencoded})
    decoded = F.transform(F.array_remove("_sorted", 0), decode_entry)
    return projected, F.concat(decoded, F.coalesce("_others", F.array()))


def name_coverage(records: DataFrame, spec: ProductSpec) -> DataFrame:
    """Count entries, products and products with a finite amount for each nutrient name."""
    flagged = _flag_duplicate_candidates(records, spec, _project_encoded_names)
    entries = measurements(flagged, spec, keep=["may_repeat"])
    # Group possible duplicates by code. Every other entry counts as one distinct product.
    partial_counts = (
        cast_to_double(entries, ["nutrient_value"])
        .filter(F.isnotnull("nutrient_name"))
        .groupBy(
            "nutrient_name",
            F.when(F.col("may_repeat"), F.col(spec.key)).alias("one_code"),
        )
        .agg(
            F.count("*").alias("n_entries"),
            F.count_if(is_finite(F.col("nutrient_value"))).alias("n_filled"),
        )
    )

    def count_products(count: Column) -> Column:
        return F.sum(
            F.when(F.isnull("one_code"), count).otherwise(F.least(count, F.lit(1)))
        )

    return partial_counts.groupBy("nutrient_name").agg(
        F.sum("n_entries").alias("n_entries"),
        count_products(F.col("n_entries")).alias("n_products"),
        count_products(F.col("n_filled")).alias("n_products_filled"),
        F.col("nutrient_name").isin(spec.nutrients).alias("is_wanted"),
    )


def misspelt_names(records: DataFrame, spec: ProductSpec) -> DataFrame:
    """Find names within edit distance 1 of a configured nutrient, ignoring case and punctuation.

    An edit is an insertion, deletion or substitution. Each name is matched to the closest
    configured nutrient. `n_products` counts the products with the misspelling, and
    `n_products_lacking` those with no correctly spelt entry, whose feature is ingested as null.
    """
    name = F.col("nutrient_name")
    normalized = F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "")

    def fuzzy_match(target: str) -> Column:
        distance = F.levenshtein(
            normalized, F.lit(re.sub(r"[\W_]", "", target.lower())), threshold=1
        )
        return F.when(
            distance >= 0,
            F.struct(distance.alias("edits"), F.lit(target).alias("name")),
        )

    unmatched = (
        measurements(records, spec)
        .filter(~name.isin(spec.nutrients))
        .select(spec.key, name)
    )
    best_match = F.array_min(F.array(*map(fuzzy_match, spec.nutrients)))["name"].alias(
        "wanted_name"
    )
    candidates = add_pushdown_barrier(
        unmatched.select(name).distinct().select(name, best_match)
    )
    fuzzy_matches = materialize_for_size_estimate(candidates.dropna())
    misspelt = lookup_join(
        unmatched, fuzzy_matches, "nutrient_name", spec.key, "inner"
    ).distinct()

    has_nutrient = F.array(
        *(F.bool_or(pos > 0) for pos in first_entry_positions(spec).values())
    )
    presence_by_name = F.map_from_arrays(F.lit(spec.nutrients), has_nutrient).alias(
        "is_named"
    )
    return (
        misspelt.join(records.groupBy(spec.key).agg(presence_by_name), spec.key)
        .groupBy(name, "wanted_name")
        .agg(
            F.count("*").alias("n_products"),
            F.count_if(~F.col("is_named")[F.col("wanted_name")]).alias(
                "n_products_lacking"
            ),
        )
    )


def conflicts(records: DataFrame, spec: ProductSpec) -> DataFrame:
    """Find conflicting finite amounts per code and configured nutrient, with range and first value.

    Pre-aggregating by amount also distributes a skewed code across many tasks.
    """
    name = F.col("nutrient_name")
    value = F.col("nutrient_value")
    is_first_in_record = F.col("entry_pos") == F.array_position("names", name) - 1
    record_id = F.col(spec.fitted_to(records.columns).required_record_id())
    first_record = F.min(F.when(is_first_in_record, record_id))
    candidates = _flag_duplicate_candidates(
        records, spec, _project_feature_amounts
    ).filter("may_repeat")
    entries = extract_feature_measurements(
        candidates.withColumn("names", entry_names(spec)), spec, ["names"]
    )
    per_value = (
        cast_to_double(entries, ["nutrient_value"])
        .groupBy(spec.key, name, value)
        .agg(F.count("*").alias("n_entries"), first_record.alias("first_record"))
    )
    finite_value = F.when(is_finite(value), value)
    per_name = per_value.groupBy(spec.key, name).agg(
        F.sum("n_entries").alias("n_entries"),
        F.count(finite_value).alias("n_values"),
        F.min(finite_value).alias("min_value"),
        F.max(finite_value).alias("max_value"),
        F.min_by(value, "first_record").alias("first_value"),
    )
    return per_name.filter(F.col("n_values") > 1)


def unparsed_amounts(records: DataFrame, spec: ProductSpec) -> DataFrame:
    """Count entries and distinct products per configured nutrient and unparseable amount."""
    raw_text = F.col("nutrient_value").cast("string")
    return (
        extract_feature_measurements(records, spec)
        .filter(raw_text.isNotNull() & parse_amount(raw_text).isNull())
        .groupBy("nutrient_name", raw_text.alias("raw_text"))
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct(spec.key).alias("n_products"),
        )
    )
