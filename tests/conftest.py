import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfcast.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.log.level": "ERROR",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # Fail on implicit cross joins.
        "spark.sql.crossJoin.enabled": "false",
        # Use a zone with a large UTC offset and daylight saving to expose time zone dependencies.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("shelfcast-tests", local_cores=4, settings=settings)
    yield session
    session.stop()


@pytest.fixture
def spark_settings(
    spark: SparkSession,
) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: Mapping[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


def get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Return the path of the smallest dataset with enough products to evaluate a model."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
