"""Streaming jobs for usage, sessions, timeouts and tool owners that accept late and out-of-order rows.

By default none of them uses a watermark, because late rows must still be counted. Their state therefore grows
with the log, but only by ids, timestamps and counts. For jobs that accept `max_lateness` (e.g. "2 days"), setting
it drops rows behind the watermark and keeps the state store bounded.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros

from tracelake.functions.numbers import integer_divide
from tracelake.functions.times import epoch_micros, hour_start, seconds
from tracelake.operators import registry, sessions, timeouts, usage
from tracelake.operators.calls import CALL_KEY
from tracelake.operators.threads import MESSAGE_KEY
from tracelake.plans.joins import skew_aware_join
from tracelake.session import checkpoint
from tracelake.sources.stored import AppendTable, UpsertTable
from tracelake.streaming.job import StreamJob

USAGE_SCHEMA = (
    "hour_start timestamp_ntz, model string, attempts bigint, failures bigint, prompt_tokens bigint, "
    "completion_tokens bigint, total_tokens bigint, max_elapsed_ms bigint"
)
TOOL_TIMEOUT_SCHEMA = "thread_id string, seq bigint, call_pos bigint, call_id string, name string, called_at timestamp_ntz, period bigint"
# Calls and results are looked up by time, so consecutive periods are grouped into the same bucket.
PERIODS_PER_BUCKET = 15
LISTING_SCHEMA = "server string, server_order bigint, tools array<struct<name: string, description: string, input_schema: string>>"
OWNER_SCHEMA = "name string, server string, description string, offers bigint"


class TokenUsageStream(StreamJob):
    """Aggregates the model call log into token usage, failure counts and maximum latency per model and hour."""

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, target: str, max_lateness: str | None = None
    ):
        super().__init__(spark, target)
        self.max_lateness = max_lateness
        self.hours = UpsertTable(
            spark, f"{target}/hours", USAGE_SCHEMA, ["hour_start", "model"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        failed = col("error").isNotNull().alias("failed")
        attempts = stream_df.select(
            "completion_id",
            "called_at",
            "model",
            failed,
            *usage.TOKEN_COLUMNS,
            "elapsed_ms",
        )
        return (
            _deduplicate_stream(
                attempts, ["completion_id"], "called_at", self.max_lateness
            )
            .groupBy(hour_start(col("called_at")).alias("hour_start"), "model")
            .agg(*usage.usage_aggregates(), F.max("elapsed_ms").alias("max_elapsed_ms"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class SessionStream(StreamJob):
    """Sessionises the message log by thread. Late rows may extend or merge existing sessions."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        gap_seconds: int = sessions.GAP_SECONDS,
        max_lateness: str | None = None,
    ):
        super().__init__(spark, target)
        self.gap_seconds = gap_seconds
        self.max_lateness = max_lateness
        keys = ["thread_id", "started_at"]
        self.sessions = UpsertTable(
            spark,
            f"{target}/sessions",
            sessions.SESSION_SCHEMA,
            keys,
            locality=["thread_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return _deduplicate_stream(
            sessions.extract_activity(stream_df), MESSAGE_KEY, "ts", self.max_lateness
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        partial_sessions = checkpoint(
            sessions.build_partial_sessions(batch_df, self.gap_seconds)
        )
        may_merge = (
            col("ended_at")
            >= partial_sessions.agg(
                F.min("started_at") - seconds(self.gap_seconds)
            ).scalar()
        )
        stored_sessions = self.sessions.read_matching(
            partial_sessions, ["thread_id"], before=batch_id
        ).filter(may_merge)
        self.sessions.write(
            sessions.compute_session_changes(
                partial_sessions, stored_sessions, self.gap_seconds
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.sessions.read()


class ToolTimeoutStream(StreamJob):
    """Tracks tool calls in the message log that have no result within `limit_seconds` after the call."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        limit_seconds: int = timeouts.TIMEOUT_SECONDS,
    ):
        super().__init__(spark, target)
        self.limit_seconds = limit_seconds
        time_bucket = [integer_divide(col("period"), PERIODS_PER_BUCKET)]
        self.result_times = AppendTable(
            spark, f"{target}/result_times", timeouts.RESULT_TIMES_SCHEMA, time_bucket
        )
        self.unserved = UpsertTable(
            spark, f"{target}/unserved", TOOL_TIMEOUT_SCHEMA, CALL_KEY, time_bucket
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.result_times.write(
            timeouts.result_times(batch_df, self.limit_seconds), batch_id
        )
        new_calls = timeouts.extract_timed_calls(batch_df, self.limit_seconds)
        lookup_keys = timeouts.expand_to_adjacent_period(
            self.result_times.read_batch(batch_id), -1
        )
        stored_calls = self.unserved.read_matching(
            lookup_keys, timeouts.CALL_JOIN_KEY, batch_id
        )
        calls = checkpoint(
            new_calls.withColumn("is_listed", lit(False)).unionByName(
                stored_calls.withColumn("is_listed", lit(True))
            )
        )
        results = self.result_times.read_matching(
            timeouts.expand_to_adjacent_period(calls, 1),
            timeouts.CALL_JOIN_KEY,
            batch_id + 1,
        )
        flagged_calls = timeouts.with_is_served(calls, results, self.limit_seconds)
        # Insert new calls with no result within the limit, and delete stored calls that now have one.
        changes = flagged_calls.filter(col("is_served") == col("is_listed"))
        self.unserved.write(changes.withColumnRenamed("is_served", "deleted"), batch_id)

    def result(self) -> DataFrame:
        return self.unserved.read().drop("period")


class ToolOwnerStream(StreamJob):
    """Maintains the owner of each tool name from server responses, updating only names affected by a new listing."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.listings = UpsertTable(
            spark, f"{target}/listings", LISTING_SCHEMA, ["server"]
        )
        self.owners = UpsertTable(spark, f"{target}/owners", OWNER_SCHEMA, ["name"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return registry.get_latest_listings(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.listings.write(batch_df, batch_id)
        new_listings = self.listings.read_batch(batch_id)
        prior_listings = self.listings.read_keys(new_listings, before=batch_id)
        affected_names = (
            registry.get_named_entries(prior_listings.unionByName(new_listings))
            .select("name")
            .distinct()
        )
        tool_entries = registry.get_named_entries(
            self.listings.read(before=batch_id + 1)
        )
        tool_entries = skew_aware_join(
            tool_entries, affected_names, ["name"], ["server", "tool_pos"], "semi"
        )
        owners = affected_names.join(registry.tool_owners(tool_entries), "name", "left")
        self.owners.write(
            owners.withColumn("deleted", col("server").isNull()), batch_id
        )

    def result(self) -> DataFrame:
        return self.owners.read()


def _deduplicate_stream(
    stream_df: DataFrame, keys: list[str], time_col: str, max_lateness: str | None
) -> DataFrame:
    if max_lateness is None:
        return stream_df.dropDuplicates(keys)
    events = stream_df.withColumn(
        "event_time", timestamp_micros(epoch_micros(col(time_col)))
    )
    return (
        events.withWatermark("event_time", max_lateness)
        .dropDuplicates([*keys, "event_time"])
        .drop("event_time")
    )
