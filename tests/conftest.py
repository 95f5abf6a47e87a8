"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from cellarbook.session import build_session

TEST_DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8, app="cellarbook-tests")
    scratch = tempfile.mkdtemp(prefix="cellarbook-test-")
    session.sparkContext.setCheckpointDir(scratch)
    session.conf.set("spark.cellarbook.dir", scratch)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_small() -> str:
    return os.path.join(TEST_DATA_DIR, "sf0.001")


@pytest.fixture(scope="session")
def sf_mid() -> str:
    return os.path.join(TEST_DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    return os.path.join(TEST_DATA_DIR, "odd")
