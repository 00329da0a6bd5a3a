from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import settings


@pytest.fixture
def spark(spark: SparkSession) -> Iterator[SparkSession]:
    """Yield the session with few shuffle partitions and Arrow batches small enough to split groups."""
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 500,
    }
    with settings(spark, overrides):
        yield spark
