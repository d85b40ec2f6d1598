"""Shared fixtures: a local Spark session and DuckDB views of the test tables."""

from __future__ import annotations

import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent))
sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession
    ck = tempfile.mkdtemp(prefix="ordermart-tests-")
    session = (SparkSession.builder.master("local[*]")
               .appName("ordermart-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", ck)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(ck)
    yield session


@pytest.fixture(scope="session")
def duck_for():
    """DuckDB connections with the raw tables of a folder registered as views."""
    from frames import duck_views
    conns: dict[str, object] = {}

    def get(folder: str):
        if folder not in conns:
            conns[folder] = duck_views(folder)
        return conns[folder]
    return get
