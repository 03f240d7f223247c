"""Base classes for streaming jobs with idempotent micro-batches and a target directory for tables and checkpoints."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tracelake.plans.slices import Slices
from tracelake.session import materialized, run_concurrently, using_settings
from tracelake.sources.stored import UpsertTable

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
HDFS_STATE_STORE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
}
# State without a watermark outgrows the heap, so default to RocksDB unless the session configures a provider.
ROCKSDB_STATE_STORE_SETTINGS = {
    STATE_STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A streaming job that updates tables under `target` and resumes from its checkpoint there on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, target: str):
        self.spark, self.target = spark, target

    def start(
        self,
        stream_df: DataFrame,
        settings: dict[str, str] | None = None,
        **trigger: Any,
    ) -> StreamingQuery:
        """Start the streaming query. `trigger` is passed to Spark; the default processes available data and stops.

        `settings` are Spark settings for this query only. The number of state partitions is fixed on the first start.
        """
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.process)
        )
        writer = writer.option("checkpointLocation", f"{self.target}/checkpoint")
        state_settings = (
            {}
            if stream_df.sparkSession.conf.get(STATE_STORE_SETTING, None)
            else ROCKSDB_STATE_STORE_SETTINGS
        )
        with using_settings(stream_df.sparkSession, state_settings | (settings or {})):
            return writer.trigger(**(trigger or {"availableNow": True})).start()

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch` and can use Spark's state store."""
        return stream_df

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the changes from one micro-batch. Must be idempotent so that the batch can be retried."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""


class OrderedStreamJob(StreamJob):
    """A job that applies each key's rows exactly once in `seq` order, regardless of their order within a batch.

    A row at or below the last applied `seq` for its key is a duplicate or a late arrival; it is dropped and counted.
    State is stored in tables, and micro-batches use the same sliced operators as batch jobs. A stateful Python
    function would instead receive all new rows of a hot key in one task.
    """

    def __init__(self, spark: SparkSession, target: str, key: str):
        super().__init__(spark, target)
        self.key = key
        schema = f"{key} string, last_seq bigint, dropped bigint"
        self.progress = UpsertTable(spark, f"{target}/progress", schema, [key])

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        slices = Slices.sample(batch_df, [self.key], ["seq"])
        prior_progress = self.progress.read_keys(batch_df, before=batch_id)
        with_progress = slices.attach(slices.distinct(batch_df), prior_progress)
        is_new = col("last_seq").isNull() | (col("seq") > col("last_seq"))
        with materialized(
            with_progress.filter(is_new).select(*batch_df.columns)
        ) as new_rows:
            progress = self._advance(prior_progress, batch_df, new_rows)
            run_concurrently(
                self.spark,
                [
                    lambda: self.apply(new_rows, batch_id),
                    lambda: self.progress.write(progress, batch_id),
                ],
            )

    @abstractmethod
    def apply(self, new_rows: DataFrame, batch_id: int) -> None:
        """Apply `new_rows`, which are deduplicated and come after the last applied `seq` for their key."""

    def dropped_rows(self) -> int:
        """Return the number of duplicate or out-of-order rows dropped so far."""
        return self.progress.read().agg(zeroifnull(F.sum("dropped"))).first()[0]

    def _advance(
        self, prior_progress: DataFrame, received: DataFrame, applied: DataFrame
    ) -> DataFrame:
        """Return updated progress for the batch's keys. `dropped` increases by rows received minus rows applied."""

        def to_deltas(df: DataFrame, dropped_delta: int) -> DataFrame:
            return df.select(
                self.key,
                col("seq").alias("last_seq"),
                lit(dropped_delta).alias("dropped"),
            )

        combined = prior_progress.unionByName(to_deltas(received, 1)).unionByName(
            to_deltas(applied, -1)
        )
        return combined.groupBy(self.key).agg(
            F.max("last_seq").alias("last_seq"), F.sum("dropped").alias("dropped")
        )
