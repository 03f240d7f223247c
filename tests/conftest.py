"""Shared fixtures: a single Spark application for all tests, and the datasets that every query runs against."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row, SparkSession

from tests.odd_tables import generate_edge_case_tables, with_oversized_groups
from tests.support import write_tables
from tracelake.cli import get_query_functions
from tracelake.plans.cuts import SLICE_ROWS_SETTING
from tracelake.plans.sizes import BROADCAST_BYTES_SETTING, SMALL_INPUT_BYTES_SETTING
from tracelake.session import REQUIRED_SETTINGS, build_session
from tracelake.sources.schemas import COLUMNS
from tracelake.sources.stored import BUCKET_BYTES_SETTING

# Force the large-scale code paths on small tables, and set a time zone that must not affect the results.
LARGE_SCALE_SETTINGS = {
    SMALL_INPUT_BYTES_SETTING: "0",
    SLICE_ROWS_SETTING: "5",
    BUCKET_BYTES_SETTING: "2000",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}
NO_BROADCAST_SETTINGS = {
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@dataclass
class DataSet:
    """A directory of tables. Each query runs at most once, in the background, with `REQUIRED_SETTINGS` unset."""

    application: SparkSession
    folder: str
    pool: ThreadPoolExecutor
    settings: dict[str, str] = field(default_factory=dict)
    started: dict[str, Future] = field(default_factory=dict)

    def start(self, query: str) -> Future:
        if query not in self.started:
            self.started[query] = self.pool.submit(self._run, query)
        return self.started[query]

    def result(self, query: str) -> list[Row]:
        return self.start(query).result()

    @cached_property
    def spark(self) -> SparkSession:
        return self._new_session()

    @cached_property
    def tables(self) -> dict[str, list[dict]]:
        return {
            table: pq.read_table(f"{self.folder}/{table}.parquet").to_pylist()
            for table in COLUMNS
        }

    @cached_property
    def duckdb(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for table in COLUMNS:
            connection.read_parquet(f"{self.folder}/{table}.parquet").create_view(table)
        return connection

    def _run(self, query: str) -> list[Row]:
        session = self._new_session()
        for name in REQUIRED_SETTINGS:
            session.conf.unset(name)
        return get_query_functions()[query](session, self.folder).collect()

    def _new_session(self) -> SparkSession:
        session = self.application.newSession()
        for name, value in self.settings.items():
            session.conf.set(name, value)
        return session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "2",
        "spark.default.parallelism": "2",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_sets(request, spark, tmp_path_factory):
    """Yield the datasets by name, eagerly submitting the queries that the selected tests are parametrised with."""
    edge_case_tables = write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables()
    )
    skewed_tables = write_tables(
        tmp_path_factory.mktemp("endless"),
        **with_oversized_groups(generate_edge_case_tables()),
    )
    empty_tables = write_tables(
        tmp_path_factory.mktemp("empty"), **dict.fromkeys(COLUMNS, [])
    )
    with ThreadPoolExecutor(os.cpu_count()) as pool:
        datasets_by_name = {
            "sample": DataSet(
                spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.01")), pool
            ),
            "odd": DataSet(
                spark,
                edge_case_tables.location,
                pool,
                LARGE_SCALE_SETTINGS | NO_BROADCAST_SETTINGS,
            ),
            "endless": DataSet(
                spark, skewed_tables.location, pool, LARGE_SCALE_SETTINGS
            ),
            "empty": DataSet(spark, empty_tables.location, pool),
        }
        for item in request.session.items:
            parameters = item.callspec.params if hasattr(item, "callspec") else {}
            if {"data", "query"} <= parameters.keys():
                datasets_by_name[parameters["data"]].start(parameters["query"])
        yield datasets_by_name
        pool.shutdown(cancel_futures=True)


@pytest.fixture(params=["sample", "odd", "empty"])
def data(request, data_sets):
    return data_sets[request.param]


@pytest.fixture
def sample(data_sets):
    return data_sets["sample"]


@pytest.fixture
def odd(data_sets):
    return data_sets["odd"]
