from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from forecourt.session import create_local_session
from forecourt.sources.datasets import TABLES
from forecourt.sources.lake import Lake
from forecourt.storage.warehouse import Warehouse
from tests import awkward
from tests.support import (
    NO_BROADCAST_CONF,
    get_sample_dataset_path,
    settings,
    write_dataset,
)


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--dataset",
        action="append",
        help="awkward, empty or a folder in TEST_DATA_DIR; repeatable",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "dataset" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("dataset", None) or [
            "sf0.01",
            "awkward",
        ]
        metafunc.parametrize("dataset", dataset_names, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    temp_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "tables"),
    }
    session = create_local_session(cores=4, settings=conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dataset(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("awkward"), awkward.tables(), files=3)


@pytest.fixture(scope="session")
def empty_dataset(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_dataset(tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, []))


@pytest.fixture
def dataset(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[str]:
    """Yield a dataset path. ``awkward`` disables broadcast joins to mimic large inputs and uses a non-UTC time zone."""
    if request.param == "awkward":
        with settings(
            spark,
            NO_BROADCAST_CONF | {"spark.sql.session.timeZone": "America/New_York"},
        ):
            yield request.getfixturevalue("awkward_dataset")
    else:
        yield (
            request.getfixturevalue("empty_dataset")
            if request.param == "empty"
            else get_sample_dataset_path(request.param)
        )


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def lake(spark: SparkSession, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))
