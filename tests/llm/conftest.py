"""Shared fixtures for the corpus tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from batchgauge.session import clone_session


@pytest.fixture(scope="session")
def sample_corpus() -> str:
    """Return the directory of the medium-sized sample corpus."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def unaided(spark) -> SparkSession:
    """Return a session with auto-broadcast and AQE disabled, so small tables get the same join plans as large ones."""
    return clone_session(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    )
