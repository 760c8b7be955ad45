import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from arpent.operators.skew import MAX_GROUP_ROWS_SETTING
from arpent.session import build_session
from arpent.sources.warehouse import Warehouse
from tests import awkward


@pytest.fixture(scope="session", autouse=True)
def spark() -> Iterator[SparkSession]:
    session = build_session(
        local_cores=os.cpu_count(),
        settings={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with daylight saving exposes unintended shifts of timezone-naive timestamps.
            "spark.sql.session.timeZone": "Europe/Paris",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(output_dir)
    return str(output_dir)


@pytest.fixture(params=["data_dir", "awkward_dir"])
def any_data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings and restore them after the test."""
    original_values: dict[str, str | None] = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["groups fit a task", "groups are split"])
def any_group_size(
    request: pytest.FixtureRequest, configure: Callable[[str, object], None]
) -> None:
    """Run the test twice: with default settings, then with all but the smallest groups treated as skewed."""
    if request.param == "groups are split":
        configure(MAX_GROUP_ROWS_SETTING, 3)
        configure("spark.sql.adaptive.coalescePartitions.enabled", False)
