"""Quarantine records and values that other jobs skip, so they can be corrected upstream."""

from larder.plans.warehouse import Warehouse
from larder.reports.export import ignored_records
from larder.reports.features import invalid_values

IGNORED_RECORDS = "ignored_records"
INVALID_VALUES = "invalid_values"


def quarantine_records(warehouse: Warehouse) -> dict[str, int]:
    """Write the export records ignored during ingestion, with a reason for each."""
    ignored_df = ignored_records(warehouse.export(), warehouse.spec)
    return {IGNORED_RECORDS: warehouse.quarantine(IGNORED_RECORDS).replace(ignored_df)}


def quarantine_values(warehouse: Warehouse) -> dict[str, int]:
    """Write the invalid raw table values that exclude products from the model input."""
    invalid_df = invalid_values(warehouse.raw_table.read(), warehouse.spec)
    return {INVALID_VALUES: warehouse.quarantine(INVALID_VALUES).replace(invalid_df)}
