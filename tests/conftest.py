"""Shared fixtures, including the Spark session and the datasets for end-to-end query tests."""

from __future__ import annotations

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.awkward import awkward_tables
from tests.support import write_dataset
from wakeline.schemas import RAW
from wakeline.session import build_session
from wakeline.sources.folders import Folder
from wakeline.sources.tables import Table

DATASET_BUILDERS = {"awkward": awkward_tables, "empty": dict}


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        action="append",
        help="check the queries on this dataset: awkward, empty, or a folder in TEST_DATA_DIR; may be repeated",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        dataset_names = metafunc.config.getoption("--dataset") or [
            "sf0.001",
            *DATASET_BUILDERS,
        ]
        metafunc.parametrize("data_dir", dataset_names, indirect=True, scope="session")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.driver.memory": "4g",
        # Tests run many small plans once each, so the optimizing JIT compiler would only add overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone far from UTC with a DST transition in March to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def test_data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(request, tmp_path_factory) -> str:
    if request.param in DATASET_BUILDERS:
        return write_dataset(
            tmp_path_factory.mktemp(request.param), **DATASET_BUILDERS[request.param]()
        )
    return str(request.getfixturevalue("test_data") / request.param)


@pytest.fixture
def raw_table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "raw"), RAW)


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Return a context manager that makes a job fail after writing its files but before committing them."""

    def fail_rename(*_):
        raise OSError("machine lost")

    @contextmanager
    def simulate_crash():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="machine lost"
        ):
            patch.setattr(Folder, "rename", fail_rename)
            yield

    return simulate_crash
