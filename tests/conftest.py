"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from ledgerloom.operators.categorize import RuleBook
from ledgerloom.session import session_builder
from ledgerloom.sources.rules import built_in_rules
from tests import awkward
from tests.support import write_tables

FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder()
        .master("local[*]")
        .config("spark.driver.memory", "6g")
        # Generated code in tests is too short-lived to benefit from the JVM's optimizing JIT.
        .config("spark.driver.extraJavaOptions", FAST_JIT_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark config values for one test and restore them on teardown."""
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


@pytest.fixture(scope="session")
def samples():
    """Return the directory containing the sample tables in three sizes."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def rules(spark):
    return RuleBook(built_in_rules(spark))
