import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hoopmart import Feeds, Warehouse, build_session
from hoopmart.plans.daily import load_star
from tests.support import deliveries, hostile


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use an unusual offset: results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def land(spark: SparkSession, tmp_path: Path) -> Callable[..., Feeds]:
    """Return a function that writes feed deliveries to this test's landing directory."""
    return lambda **feeds: Feeds(spark, deliveries.land(tmp_path / "feeds", **feeds))


def _get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    return _get_sample_dir("sf0.1")


@pytest.fixture(scope="session")
def hostile_deliveries() -> dict[str, list[dict]]:
    return hostile.AdversarialSeasonGenerator(seed=1).feeds()


@pytest.fixture(scope="session")
def hostile_folder(
    spark, tmp_path_factory: pytest.TempPathFactory, hostile_deliveries
) -> str:
    return deliveries.land(tmp_path_factory.mktemp("hostile"), **hostile_deliveries)


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory: pytest.TempPathFactory) -> str:
    return deliveries.land(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def hostile_star(
    spark, tmp_path_factory: pytest.TempPathFactory, hostile_folder
) -> Warehouse:
    """Star schema after one uninterrupted daily load of the adversarial season. Do not modify."""
    star_warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("star")))
    load_star(Feeds(spark, hostile_folder), star_warehouse)
    return star_warehouse
