"""Cluster reports enriched with the catalogue's names, brands, categories and countries.

Codes are not unique in the catalogue, and a placeholder code can cause heavy key skew. The
catalogue is therefore either deduplicated by code before a join, or joined with `lookup_join`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.clustering.grouped import (
    assign_within_groups,
    fit_group_models,
    get_group_centres,
)
from larder.config import MAX_CLUSTERS, PREDICTION, FitSettings, ProductSpec
from larder.functions.values import in_ranges, is_missing
from larder.operators.joins import lookup_join
from larder.operators.ordering import top_n_per_group
from larder.operators.quality import dedup_by_key, filter_valid_key
from larder.operators.reshape import filter_in_list
from larder.operators.small import collect_at_most, create_local_dataframe
from larder.reports.clusters import get_cluster_exemplars
from larder.sources.scratch import store

# HyperLogLog sketches with 2^15 registers have about 0.6% error, and are near exact on small sets.
HLL_LG_CONFIG_K = 15


def latest_records(catalogue: DataFrame, spec: ProductSpec) -> DataFrame:
    """Return the latest record per valid code, with `n_records`. Ties go to the lowest record ID."""
    recency_order = ["last_modified", F.bitwise_not(spec.required_record_id())]
    records = filter_valid_key(catalogue, spec.key)
    return dedup_by_key(
        records, [spec.key], greatest=recency_order, count_as="n_records"
    )


def get_first_non_empty(
    catalogue: DataFrame, spec: ProductSpec, column: str
) -> DataFrame:
    """Return the first non-null, non-empty value of a string column for each code."""
    non_empty = catalogue.filter(F.col(column) != "")
    return non_empty.groupBy(spec.key).agg(
        F.min_by(column, spec.required_record_id()).alias(column)
    )


def label_records(
    catalogue: DataFrame, published: DataFrame, spec: ProductSpec
) -> DataFrame:
    """Add `is_published` and the published prediction to every record, joining on code."""
    labels = published.select(spec.key, F.lit(True).alias("is_published"), PREDICTION)
    labelled = lookup_join(
        catalogue, labels, spec.key, spread_by=spec.required_record_id()
    )
    is_published = F.col("is_published").isNotNull().alias("is_published")
    return labelled.select(*catalogue.columns, is_published, PREDICTION)


def _join_published_clusters(
    catalogue: DataFrame, published: DataFrame, spec: ProductSpec
) -> DataFrame:
    labels = published.select(spec.key, PREDICTION).filter(
        F.col(PREDICTION).isNotNull()
    )
    return lookup_join(
        catalogue, labels, spec.key, spec.required_record_id(), how="inner"
    )


def exemplars(
    predictions: DataFrame, catalogue: DataFrame, spec: ProductSpec, n: int = 10
) -> DataFrame:
    """Return the `n` products nearest each centre, with their first non-empty catalogue name."""
    nearest = get_cluster_exemplars(predictions, spec.key, spec.columns, n)
    nearest = nearest.select(PREDICTION, "place", spec.key, "distance")
    exemplar_rows = collect_at_most(nearest, n * MAX_CLUSTERS, "exemplars")
    records = filter_in_list(
        catalogue, spec.key, [row[spec.key] for row in exemplar_rows]
    )
    return (
        create_local_dataframe(
            predictions.sparkSession, exemplar_rows, nearest.schema.toDDL()
        )
        .join(get_first_non_empty(records, spec, "product_name"), spec.key, "left")
        .select(PREDICTION, "place", spec.key, "product_name", "distance")
    )


def top_categories(
    predictions: DataFrame, catalogue: DataFrame, spec: ProductSpec, n: int = 5
) -> DataFrame:
    """Return each cluster's `n` most frequent categories, with their `share` and `lift`.

    Lift is the category's share within the cluster divided by its share of all categorised products.
    """
    # The row with a null category is the cluster subtotal, so it always ranks first.
    category_counts = (
        predictions.join(get_first_non_empty(catalogue, spec, "category"), spec.key)
        .groupingSets([(PREDICTION, "category"), (PREDICTION,)], PREDICTION, "category")
        .agg(F.count("*").alias("n_products"))
        .withColumn(
            "n_overall", F.sum("n_products").over(Window.partitionBy("category"))
        )
    )
    ranked = top_n_per_group(
        category_counts, PREDICTION, [F.desc("n_products"), "category"], n + 1
    )
    share, overall_share = (
        F.col(count_col) / F.max(count_col).over(Window.partitionBy(PREDICTION))
        for count_col in ("n_products", "n_overall")
    )
    return ranked.select(
        PREDICTION,
        (F.col("place") - 1).alias("place"),
        "category",
        "n_products",
        share.alias("share"),
        (share / overall_share).alias("lift"),
    ).filter(F.col("place") > 0)


def category_losses(
    products: DataFrame, catalogue: DataFrame, spec: ProductSpec
) -> DataFrame:
    """Count stored products and validation failures per category (null if uncategorised).

    A category with a low `valid_share` is underrepresented in the model.
    """
    validation_flags = products.select(
        spec.key,
        is_missing(*spec.columns).alias("is_incomplete"),
        in_ranges(spec.ranges).alias("is_valid"),
    )
    return (
        validation_flags.join(
            get_first_non_empty(catalogue, spec, "category"), spec.key, "left"
        )
        .groupBy("category")
        .agg(
            F.count("*").alias("n_products"),
            F.count_if("is_incomplete").alias("n_incomplete"),
            F.count_if(~F.col("is_incomplete") & ~F.col("is_valid")).alias(
                "n_out_of_range"
            ),
            (F.count_if("is_valid") / F.count("*")).alias("valid_share"),
        )
    )


def _join_categories(
    products: DataFrame, catalogue: DataFrame, spec: ProductSpec
) -> DataFrame:
    return store(
        products.join(get_first_non_empty(catalogue, spec, "category"), spec.key)
    )


def category_clusters(
    products: DataFrame,
    catalogue: DataFrame,
    spec: ProductSpec,
    settings: FitSettings,
    k: int = 2,
) -> DataFrame:
    """Cluster the categorised products, fitting a separate scaler and model per category."""
    categorised = _join_categories(products, catalogue, spec)
    models = fit_group_models(
        categorised, spec.key, "category", spec.columns, k, settings
    )
    labelled = assign_within_groups(
        categorised, models, spec.key, "category", spec.columns
    )
    return labelled.select(spec.key, "category", PREDICTION)


def category_centres(
    products: DataFrame,
    catalogue: DataFrame,
    spec: ProductSpec,
    settings: FitSettings,
    k: int = 2,
) -> DataFrame:
    """Return the centres and sizes needed to interpret the labels from `category_clusters`."""
    categorised = _join_categories(products, catalogue, spec)
    models = fit_group_models(
        categorised, spec.key, "category", spec.columns, k, settings
    )
    return get_group_centres(models, "category", spec.columns)


def brand_mix(
    catalogue: DataFrame, published: DataFrame, spec: ProductSpec
) -> DataFrame:
    """Count distinct products per brand and published cluster, with their share of the brand."""
    brand_total = F.sum("n_products").over(Window.partitionBy("brand"))
    return (
        _join_published_clusters(
            catalogue.filter(F.col("brand") != ""), published, spec
        )
        .groupBy("brand", PREDICTION)
        .agg(F.count_distinct(spec.key).alias("n_products"))
        .withColumn("share", F.col("n_products") / brand_total)
    )


def country_reach(
    catalogue: DataFrame, published: DataFrame, spec: ProductSpec
) -> DataFrame:
    """Estimate the distinct product and brand counts per country and published cluster."""

    def estimate_distinct(hash_col: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(hash_col, HLL_LG_CONFIG_K))

    product_countries = _join_published_clusters(catalogue, published, spec).select(
        F.explode("countries").alias("country"),
        PREDICTION,
        F.xxhash64(spec.key).alias("product"),
        F.when(F.col("brand") != "", F.xxhash64("brand")).alias("brand"),
    )
    return (
        product_countries.filter(F.col("country").isNotNull())
        .groupBy("country", PREDICTION)
        .agg(
            estimate_distinct("product").alias("n_products"),
            estimate_distinct("brand").alias("n_brands"),
        )
    )
