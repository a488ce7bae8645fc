"""Shared pytest fixtures."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from batchgauge.session import build_session
from tests.awkward_plant import generate_edge_case_tables
from tests.builders import collect_sorted_rows, write_input_tables

# Plant timestamps are timezone-naive. Tests deliberately use this zone's DST gap (02:00 to 03:00 on 2022-03-13).
TIME_ZONE = "America/New_York"

# Tune GC for the short-lived objects allocated by many small queries.
JVM_GC_OPTIONS = "-XX:+UseParallelGC -Xmn2g -XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": TIME_ZONE,
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.extraJavaOptions": f"-Duser.timezone={TIME_ZONE} {JVM_GC_OPTIONS}",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_plant() -> str:
    """Return the directory of the medium-sized sample dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_plant(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small input tables that cover edge cases and return their directory."""
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture
def worked(spark, tmp_path):
    """Provide a helper that runs a query on the given input tables.

    The helper returns the selected columns as sorted tuples, with floats rounded to four decimals.
    """

    def run_query(query, columns: str, **tables) -> list[tuple]:
        rows = collect_sorted_rows(
            query(spark, write_input_tables(tmp_path, **tables)), *columns.split()
        )
        return [
            tuple(
                round(value, 4) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_query
