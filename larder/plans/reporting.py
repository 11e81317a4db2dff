"""Registry of reports that run on a warehouse's inputs and tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from larder.clustering import silhouette
from larder.clustering.plain_silhouette import plain_silhouettes
from larder.clustering.stability import split_half_stability
from larder.clustering.variants import split_largest
from larder.operators.changes import preview_upsert
from larder.operators.reshape import merge_records
from larder.plans.warehouse import Warehouse
from larder.reports import catalogue, clusters, codes, export, features, models, runs
from larder.reports.plausibility import find_implausible_products, unit_corrections

REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    # Export
    "funnel": lambda w: export.compute_funnel_counts(w.export(), w.spec),
    "name-coverage": lambda w: export.name_coverage(w.export(), w.spec),
    "misspelt-names": lambda w: export.misspelt_names(w.export(), w.spec),
    "conflicts": lambda w: export.conflicts(w.export(), w.spec),
    "unparsed-amounts": lambda w: export.unparsed_amounts(w.export(), w.spec),
    "latest-records": lambda w: catalogue.latest_records(w.catalogue(), w.spec),
    "ingest-changes": lambda w: preview_upsert(
        w.raw_table.read(), merge_records(w.export(), w.spec), w.spec.key
    ),
    # Raw table
    "code-collisions": lambda w: codes.find_code_collisions(
        w.raw_table.read(), w.spec.key
    ),
    "invalid-barcodes": lambda w: codes.invalid_barcodes(
        w.raw_table.read(), w.spec.key
    ),
    "feature-quality": lambda w: features.compute_quality_profile(
        w.raw_table.read(), w.spec
    ),
    "histograms": lambda w: features.histograms(w.raw_table.read(), w.spec),
    "correlations": lambda w: features.correlations(w.valid_products(), w.spec.columns),
    "implausible": lambda w: find_implausible_products(w.valid_products(), w.spec.key),
    "unit-corrections": lambda w: unit_corrections(w.raw_table.read(), w.spec),
    "category-losses": lambda w: catalogue.category_losses(
        w.raw_table.read(), w.catalogue(), w.spec
    ),
    "stability": lambda w: split_half_stability(
        w.model_input.read(), w.spec.key, w.spec.columns, w.config.fit
    ),
    "category-clusters": lambda w: catalogue.category_clusters(
        w.valid_products(), w.catalogue(), w.spec, w.config.fit
    ),
    "category-centres": lambda w: catalogue.category_centres(
        w.valid_products(), w.catalogue(), w.spec, w.config.fit
    ),
    # Latest run
    "drift": lambda w: features.drift(
        w.predictions.read(), w.valid_products(), w.spec.columns
    ),
    "profiles": lambda w: clusters.profiles(w.predictions.read(), w.spec.columns),
    "quantiles": lambda w: clusters.quantiles(w.predictions.read(), w.spec.columns),
    "variance": lambda w: clusters.compute_variance_explained(
        w.predictions.read(), w.spec.columns
    ),
    "separation": lambda w: clusters.separation(w.predictions.read(), w.spec.columns),
    "outliers": lambda w: clusters.outliers(
        w.predictions.read(), w.spec.key, w.spec.columns
    ),
    "map": lambda w: clusters.compute_pca_coordinates(
        w.predictions.read(), w.spec.key, w.spec.columns
    ),
    "silhouette": lambda w: silhouette.silhouette_score(
        w.predictions.read(), w.spec.columns
    ),
    "product-silhouettes": lambda w: silhouette.row_silhouettes(
        w.predictions.read(), w.spec.columns
    ),
    "plain-silhouettes": lambda w: plain_silhouettes(
        w.predictions.read(),
        w.spec.key,
        w.spec.columns,
        w.config.fit.seed,
        w.config.silhouette_landmarks,
    ),
    "subclusters": lambda w: split_largest(
        w.predictions.read(), w.spec.key, w.spec.columns, w.config.fit
    ),
    "exemplars": lambda w: catalogue.exemplars(
        w.predictions.read(), w.catalogue(), w.spec
    ),
    "top-categories": lambda w: catalogue.top_categories(
        w.predictions.read(), w.catalogue(), w.spec
    ),
    # Saved model
    "imputed": lambda w: models.impute_products(
        w.raw_table.read(), w.load_model(), w.spec
    ),
    "history": lambda w: models.build_cluster_history(w.feed(), w.load_model(), w.spec),
    "daily-centres": lambda w: models.daily_centres(w.feed(), w.load_model(), w.spec),
    # Result table
    "transitions": lambda w: runs.transitions(
        w.result_table.read(), w.predictions.read(), w.spec.key
    ),
    "agreement": lambda w: runs.agreement(
        w.result_table.read(), w.predictions.read(), w.spec.key
    ),
    "stale-rows": lambda w: runs.stale_rows(
        w.result_table.read(), w.predictions.read(), w.raw_table.read(), w.spec
    ),
    "labelled-catalogue": lambda w: catalogue.label_records(
        w.catalogue(), w.result_table.read(), w.spec
    ),
    "brand-mix": lambda w: catalogue.brand_mix(
        w.catalogue(), w.result_table.read(), w.spec
    ),
    "country-reach": lambda w: catalogue.country_reach(
        w.catalogue(), w.result_table.read(), w.spec
    ),
}


def write_report(warehouse: Warehouse, name: str) -> dict[str, int | str]:
    """Overwrite a report's Parquet output and return its row count and path."""
    output = warehouse.report(name)
    return {
        "rows": output.replace(REPORTS[name](warehouse)),
        "path": output.data_path(),
    }
