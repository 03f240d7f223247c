"""Spark session and corpus fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.conftest import LARGE_SCALE_SETTINGS, NO_BROADCAST_SETTINGS


@pytest.fixture(scope="session")
def at_scale(spark):
    """Return a session that forces the large-scale code paths on small tables: slicing, salting and no broadcasts."""
    session = spark.newSession()
    for name, value in (LARGE_SCALE_SETTINGS | NO_BROADCAST_SETTINGS).items():
        session.conf.set(name, value)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    return session


@pytest.fixture(params=["spark", "at_scale"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def corpus_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def corpus(corpus_dir):
    """Return the sample corpus rows, keyed by table name."""
    tables = "documents", "benchmark", "labels", "embeddings", "pages"
    return {
        table: pq.read_table(f"{corpus_dir}/{table}.parquet").to_pylist()
        for table in tables
    }
