"""Shared fixtures for the Spark session and sample data."""

import os
from pathlib import Path

import pytest

from tests.books import write_dump, write_rows
from tests.scramble import corrupt_dump
from tillbook import Ledger, build_session
from tillbook.sources.tables import FEED_RESPONSE

pytest.register_assert_rewrite("tests.support")

# Disable partition coalescing and automatic broadcast joins to mimic execution on large data.
FORCE_SHUFFLE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def pytest_addoption(parser):
    parser.addoption(
        "--dataset",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR that plans are run on",
    )
    parser.addoption(
        "--scramble", type=int, metavar="SEED", help="run on a copy full of odd rows"
    )


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use neither UTC nor the ledger's zone to catch dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # Prevent Python workers from importing from the working directory, as on a cluster.
            "spark.executorEnv.PYTHONSAFEPATH": "1",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder(request, tmp_path_factory) -> str:
    folder = str(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--dataset")
    )
    seed = request.config.getoption("--scramble")
    return (
        folder
        if seed is None
        else corrupt_dump(folder, str(tmp_path_factory.mktemp("odd")), seed)
    )


@pytest.fixture
def spread_out(spark):
    """Force multi-partition shuffles even on small test inputs."""
    for key, value in FORCE_SHUFFLE_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in FORCE_SHUFFLE_CONF:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def make_ledger(spark, tmp_path_factory):
    """Return a factory that builds a read-only ledger from the given rows for each table."""

    def _make_ledger(**tables: list[dict]) -> Ledger:
        return Ledger.open(spark, write_dump(tmp_path_factory.mktemp("dump"), **tables))

    return _make_ledger


@pytest.fixture(scope="session")
def make_feed(spark, tmp_path_factory):
    """Return a factory that writes feed responses to Parquet and reads them as a DataFrame."""

    def _make_feed(*responses: dict):
        path = tmp_path_factory.mktemp("feed") / "responses.parquet"
        write_rows(FEED_RESPONSE, list(responses), path)
        return FEED_RESPONSE.read(spark, str(path))

    return _make_feed
