"""Shared fixtures, including a small local Spark session and the test data directories."""

import functools
import os
from pathlib import Path

import pytest

from wardledger.queries import loading
from wardledger.session import create_session
from wardledger.sources.store import Store

# Query planning and startup dominate runtime on tiny tables; these settings reduce that overhead.
LOCAL_SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "200",
    "spark.ui.retainedStages": "500",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "4g",
    "spark.log.level": "OFF",
}


@pytest.fixture(scope="session")
def spark():
    return create_session("wardledger-tests", LOCAL_SETTINGS)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def shared_panels():
    """Memoize `study_panel` so that a panel used by several queries is computed only once."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(loading, "study_panel", functools.cache(loading.study_panel))
        yield


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
