"""Shared fixtures for the Spark session and study datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from cohortlab import joins
from cohortlab.runtime import build_session
from cohortlab.sources import outline
from tests import studies


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Yield a local SparkSession in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Test data is small, so use a small young generation and page size to keep memory usage low.
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn400m -Xms1200m",
            "spark.buffer.pageSize": "2m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_study() -> str:
    """Return the path to a sample study of a few hundred patients under TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_study(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small study of edge-case rows and return its path."""
    return studies.write_study(
        tmp_path_factory.mktemp("odd"), studies.make_edge_case_tables()
    )


@pytest.fixture
def fixed_partitions(spark: SparkSession) -> Iterator[None]:
    """Disable AQE partition coalescing so shuffle partitions stay separate, as they would on large data."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def huge_matrix(monkeypatch: pytest.MonkeyPatch) -> None:
    """Treat matrix headers and returning patients as too large to broadcast, while the catalogue still fits."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(outline, "can_broadcast", lambda max_rows: False)


@pytest.fixture
def nothing_broadcast(monkeypatch: pytest.MonkeyPatch) -> None:
    """Set the broadcast thresholds to zero to exercise the code paths for large lookup tables."""
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
