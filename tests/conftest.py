from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from factward.workspace import CHECKPOINT_SETTING
from tests.odd_tables import generate_edge_case_tables, write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--folders",
        default="sf0.001,awkward-1,empty",
        help="data for the whole-query tests: subfolders of TEST_DATA_DIR, awkward-SEED or empty",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "folder" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--folders").split(",")
        metafunc.parametrize("folder", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local SparkSession that retries failed tasks once, to mimic task retries on a cluster."""
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Use a large UTC offset to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get(CHECKPOINT_SETTING, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root: Path) -> str:
    """Return the path to a realistic dataset large enough for model evaluation."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def folder(
    request: pytest.FixtureRequest, tmp_path_factory: pytest.TempPathFactory
) -> str:
    dataset_type, _, seed = request.param.partition("-")
    if dataset_type in ("awkward", "empty"):
        return write_tables(
            tmp_path_factory.mktemp(dataset_type),
            generate_edge_case_tables(int(seed)) if seed else {},
        )
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(2)
    )
