"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

import syncline
from syncline.operators import timeline
from syncline.session import build_session
from syncline.settings import SECRET_VARIABLE
from tests.odd_tables import generate_edge_case_tables
from tests.support import SECRET, write_landing_tables


@pytest.fixture(autouse=True)
def secret_in_environment(monkeypatch):
    monkeypatch.setenv(SECRET_VARIABLE, SECRET)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a fractional-hour UTC offset to check that no result depends on the session time zone.
    options = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.executorEnv.PYTHONPATH": str(Path(syncline.__file__).parents[1]),
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_rows():
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def odd_dir(odd_rows, tmp_path_factory):
    return write_landing_tables(tmp_path_factory.mktemp("odd"), **odd_rows)


@pytest.fixture
def input_dir(tmp_path):
    return str(tmp_path / "input")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def eager_slicing(monkeypatch):
    """Detect hot keys by their fraction of rows alone, so small tables exercise the slicing code path."""
    monkeypatch.setattr(timeline, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(timeline, "MIN_HOT_ROWS", 1)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
