from __future__ import annotations

import os
from pathlib import Path

import pytest

from rollbook.session import build_session
from tests.messy_data import generate_messy_tables
from tests.support import write_tables

# Test stages are too short to benefit from the JVM's optimising JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST and a large UTC offset exposes unintended timestamp conversions.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            # Fail when generated code is too large to compile instead of using the slow fallback.
            "spark.sql.codegen.fallback": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds the sample district at the sizes sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> Path:
    """Write small tables with many nulls, ties, duplicates and invalid ids."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def configure(spark):
    """Override Spark session configuration for the duration of a test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)
