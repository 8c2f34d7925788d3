from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from ledgerwatch.operators.skew import MIN_HOT_SETTING
from ledgerwatch.session import build_session
from tests.awkward_bank import write_edge_case_bank
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            # This zone has a DST transition within the test data, which must not affect results.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark) -> SparkSession:
    """Return a session that mimics large inputs: no auto-broadcast and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set(MIN_HOT_SETTING, "8")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_edge_case_bank(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
