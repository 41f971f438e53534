"""Shared fixtures: one local Spark session and the test-table folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def make_session() -> SparkSession:
    """A local session for tests; a scratch checkpoint folder only if none is configured."""
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("shoplake-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shoplake-ckpt-"))
    return session


@pytest.fixture(scope="session")
def spark():
    yield make_session()


@pytest.fixture()
def scratch(spark):
    """A fresh folder per test for written tables."""
    path = tempfile.mkdtemp(prefix="shoplake-test-")
    spark.conf.set("shoplake.warehouse.dir", path)
    yield path
    spark.conf.unset("shoplake.warehouse.dir")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
