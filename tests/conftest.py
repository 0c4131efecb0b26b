"""Shared fixtures: the Spark session, the sample datasets, and a synthetic dataset of edge cases."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest

from tallyhouse.jobs import all_jobs
from tallyhouse.session import (
    SEQUENCE_SLICE_ROWS,
    SHORT_HISTORY_ROWS,
    WINDOW_SLICE_ROWS,
    build_session,
)
from tests.messy import generate_messy_tables
from tests.tables import write_books

# Treat a few dozen rows as a hot key, so that small tables exercise the skew handling meant for large ones.
TINY_SLICES = {
    WINDOW_SLICE_ROWS.key: 16,
    SEQUENCE_SLICE_ROWS.key: 16,
    SHORT_HISTORY_ROWS.key: 3,
}


@pytest.fixture(scope="session")
def spark():
    """Create the shared session in a time zone with daylight saving, to expose time zone dependencies."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_slices(configure):
    configure(TINY_SLICES)


@pytest.fixture(scope="session")
def sample():
    """Return a function that maps a scale factor to its sample data directory."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return lambda scale_factor: str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_books(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=7)
    )


@pytest.fixture(params=["sample", "messy"])
def any_books(request, sample, messy) -> str:
    """Parametrize over the small sample dataset with default settings and the messy one with low skew thresholds."""
    if request.param == "sample":
        return sample("sf0.001")
    request.getfixturevalue("tiny_slices")
    return messy


@pytest.fixture(scope="module")
def start_job(spark):
    """Yield a function that submits a job in its own session and returns a future for the result.

    Query planning dominates runtime on small tables, so running jobs concurrently makes the tests much faster.
    """

    def run_job(name: str, data_dir: str, settings: dict) -> pa.Table:
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, str(value))
        return all_jobs()[name](session, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield lambda name, folder, tiny=False: pool.submit(
        run_job, name, folder, TINY_SLICES if tiny else {}
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
