from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import LARGE_DATA_CONF, session_settings


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Simulate large tables with many tasks, many Arrow batches and no broadcast joins."""
    with session_settings(spark, LARGE_DATA_CONF):
        yield
