"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import odd_data
from viewledger.sources.dataset import default_app_categories
from viewledger.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.comparison")

# Disable the JVM's optimizing (C2) compiler: its overhead isn't worth it for thousands of tiny plans.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("viewledger-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data sets.", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dirs(
    data_root: Path, tmp_path_factory: pytest.TempPathFactory, spark
) -> dict[str, str]:
    return {
        "sample": str(data_root / "sf0.01"),
        "odd": odd_data.write_edge_case_tables(tmp_path_factory.mktemp("odd")),
        "empty": odd_data.write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request: pytest.FixtureRequest, data_dirs: dict[str, str]) -> str:
    """Parametrize a test over the sample data, handwritten edge cases and empty tables."""
    return data_dirs[request.param]


@pytest.fixture(scope="session")
def large_data_dir(data_root: Path) -> str:
    """Return a dataset directory with enough contracts to evaluate a model on held-out data."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def apps(spark: SparkSession) -> DataFrame:
    return default_app_categories(spark)


@pytest.fixture
def warehouse(tmp_path: Path) -> Warehouse:
    return Warehouse(str(tmp_path / "warehouse"))
