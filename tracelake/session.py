"""SparkSession setup, shared scratch storage and lineage truncation that tolerates executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tracelake.sources.files import resolve_hadoop_path

T = TypeVar("T")

# Strict JSON parsing must keep the last value of a duplicate key; by default, Spark rejects such input.
REQUIRED_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}
DEFAULT_SETTINGS = REQUIRED_SETTINGS | {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
CONCURRENT_ACTIONS = 8

_settings_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("tracelake").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply `REQUIRED_SETTINGS` to a session created outside `build_session` and return it."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def validate_session_settings(spark: SparkSession) -> None:
    """Raise if the session lacks `REQUIRED_SETTINGS`, since results would be silently wrong without them."""
    if any(
        spark.conf.get(name, None) != value for name, value in REQUIRED_SETTINGS.items()
    ):
        raise RuntimeError(
            "reading JSON needs a session from build_session, or one passed to prepare_session"
        )


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tracelake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder to avoid recomputing reused results or repeating external calls."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate lineage like `checkpoint`, but via Parquet, to get column pruning and accurate size statistics.

    Iterative jobs need this: a checkpoint retains its plan's size estimate, which repeated joins square until query
    planning stalls.
    """
    return _write_and_read_parquet(rows, new_temp_path(rows.sparkSession, "rows"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield a Parquet-backed copy of `rows`, as in `materialize`, and delete its files on exit."""
    with scratch_folder(rows.sparkSession, "rows") as folder:
        yield _write_and_read_parquet(rows, folder)


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a path from `new_temp_path` and delete it recursively on exit."""
    temp_path = new_temp_path(spark, label)
    try:
        yield temp_path
    finally:
        fs, hadoop_path = resolve_hadoop_path(spark, temp_path)
        fs.delete(hadoop_path, True)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, e.g. while a streaming query copies them at startup."""
    with _settings_lock:
        original_settings = {name: spark.conf.get(name, None) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _write_and_read_parquet(rows: DataFrame, output_path: str) -> DataFrame:
    rows.write.parquet(output_path, mode="errorifexists")
    return rows.sparkSession.read.schema(rows.schema).parquet(output_path)
