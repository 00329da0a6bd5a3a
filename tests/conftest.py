import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.operators.skew import HOT_KEY_SETTING
from tallyhouse.sources.warehouse import Warehouse
from tests.dirty_data import generate_dirty_tables
from tests.support import create_local_session, settings, write_tables


@pytest.fixture(autouse=True)
def no_configured_database(monkeypatch: pytest.MonkeyPatch) -> None:
    """Unset database environment variables so tests never connect to a preconfigured database."""
    for name in [name for name in os.environ if name.startswith("TALLYHOUSE_DB_")]:
        monkeypatch.delenv(name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return create_local_session(tmp_path_factory.mktemp("session"))


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("dirty"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(
        spark, str(tmp_path / "warehouse"), prefix=Warehouse.scratch(spark).prefix
    )


@pytest.fixture
def small_hot_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise the skew-handling code paths."""
    overrides = {
        HOT_KEY_SETTING: 3,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, overrides):
        yield
