from __future__ import annotations

import os
from pathlib import Path

import pytest

from stayledger.session import session_builder
from tests.support.folders import write_folder
from tests.support.rough_house import generate_messy_dataset
from tests.support.settings import INPUT_VARIANTS, NO_BROADCAST, input_of_kind, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("stayledger-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with DST to expose arithmetic that depends on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return write_folder(
        tmp_path_factory.mktemp("rough"), **generate_messy_dataset(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def no_broadcast(spark):
    with settings(spark, NO_BROADCAST):
        yield


@pytest.fixture(params=INPUT_VARIANTS)
def any_dir(request):
    """Yield the input directory for each input variant."""
    with input_of_kind(request) as path:
        yield path


@pytest.fixture
def folder(tmp_path_factory):
    """Return a factory that writes the given rows to a new input directory. Omitted tables are empty."""
    return lambda **tables: write_folder(tmp_path_factory.mktemp("input"), **tables)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
