"""Build the model input from the keyed raw table."""

import logging
from typing import Any

from pyspark.sql import functions as F

from larder.functions.values import in_ranges
from larder.operators.quality import filter_ranges
from larder.operators.sampling import sample_capped
from larder.plans.lineage import fingerprint
from larder.plans.warehouse import Warehouse

log = logging.getLogger(__name__)


def _build_lineage(warehouse: Warehouse) -> dict[str, Any]:
    config = warehouse.config
    parts = warehouse.raw_table.current().parts
    return {
        "prepared": fingerprint(
            parts, warehouse.spec, config.sample_cap, config.fit.seed
        )
    }


def is_prepared(warehouse: Warehouse) -> bool:
    return warehouse.model_input.has_notes(_build_lineage(warehouse))


def prepare(warehouse: Warehouse) -> dict[str, int]:
    """Write the complete, in-range products, randomly sampled if `sample_cap` is set.

    The keyed table deduplicates by code on write, so deduplication happens before validation.
    """
    write_fn = (
        _write_full_model_input
        if warehouse.config.sample_cap is None
        else _write_sampled_model_input
    )
    n_raw, n_prepared = write_fn(warehouse, _build_lineage(warehouse))
    log.info("prepared %d of %d raw products", n_prepared, n_raw)
    return {"raw": n_raw, "prepared": n_prepared}


def _write_full_model_input(
    warehouse: Warehouse, origin: dict[str, Any]
) -> tuple[int, int]:
    products_df = warehouse.raw_table.read()
    valid_df = filter_ranges(products_df, warehouse.spec.ranges)
    # An observed count would block predicate pushdown; a separate count reads no feature columns.
    return products_df.count(), warehouse.model_input.replace(valid_df, origin)


def _write_sampled_model_input(
    warehouse: Warehouse, origin: dict[str, Any]
) -> tuple[int, int]:
    spec = warehouse.spec
    config = warehouse.config
    products_df = warehouse.raw_table.read()
    # Count separately: metrics observed before a shuffle double-count rows when a task is rerun.
    n_raw, n_valid = products_df.agg(
        F.count("*"), F.count_if(in_ranges(spec.ranges))
    ).first()
    valid_df = filter_ranges(products_df, spec.ranges)
    sample_df = sample_capped(
        valid_df, config.sample_cap, config.fit.seed, spec.key, n_rows=n_valid
    )
    return n_raw, warehouse.model_input.replace(sample_df, origin)
