"""Jobs that maintain the thread tables: archive the log, merge updates, append requests and upsert summaries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tracelake.functions.times import hour_start
from tracelake.operators import threads
from tracelake.operators.memory import SYSTEM_PROMPT
from tracelake.plans.slices import Slices
from tracelake.session import checkpoint, run_concurrently
from tracelake.sources.stored import AppendTable, UpsertTable
from tracelake.sources.tables import Source, publish, read_increment

OPENED_SCHEMA = "thread_id string, seq bigint, request_id bigint, ts timestamp_ntz, role string, content string"


def archive_traces(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Deduplicate messages and write them to `target`/archive, partitioned by day, or `target`/quarantine if malformed.

    Returns the number of messages written and duplicates dropped per day and verdict.
    """
    messages = source.read(spark, "messages")
    classified = messages.withColumns(
        {"verdict": threads.validate_message_format(), "day": col("ts").cast("date")}
    )
    deduplicated = classified.groupBy(*classified.columns).agg(
        count("*").alias("deliveries")
    )
    is_accepted = col("verdict") == threads.ACCEPTED
    archive, quarantine = run_concurrently(
        spark,
        [
            lambda: publish(
                deduplicated.filter(is_accepted), f"{target}/archive", "day"
            ),
            lambda: publish(deduplicated.filter(~is_accepted), f"{target}/quarantine"),
        ],
    )
    counts = count("*").alias("message_count"), F.sum(col("deliveries") - 1).alias(
        "repeats_dropped"
    )
    return archive.unionByName(quarantine).groupBy("day", "verdict").agg(*counts)


def merge_messages(spark: SparkSession, source: Source, target: str) -> DataFrame:
    """Upsert the source's message updates into the thread table `target`/threads, and return the merged table.

    The first run initializes the table from the message log. Later runs write only the messages affected by
    updates, and reapplying an update is a no-op.
    """
    threads_table = UpsertTable(
        spark, f"{target}/threads", threads.VERSION_SCHEMA, threads.VERSION_KEY
    )
    if not threads_table.has_batch(0):
        initial_versions = threads.to_message_versions(
            source.read(spark, "messages"), is_update=False
        )
        threads_table.write(threads.merge_sparse_versions(initial_versions), 0)
    updates = threads.to_message_versions(
        source.read(spark, "message_updates"), is_update=True
    )
    existing_versions = threads_table.read_keys(updates)
    threads_table.write(
        threads.merge_versions(existing_versions.unionByName(updates)),
        threads_table.next_batch(),
    )
    return threads.number_messages(
        threads_table.read(),
        Slices.sample(threads_table.versions(), ["thread_id"], ["first_place"]),
    )


def open_threads(
    spark: SparkSession, source: Source, target: str, system_prompt: str = SYSTEM_PROMPT
) -> DataFrame:
    """Append chat requests to their threads as messages in `target`/messages, which extends the message log.

    Previously appended requests are skipped, and invalid ones are written to `target`/quarantine with a reason.
    Returns all messages appended so far.
    """
    messages_table = AppendTable(spark, f"{target}/messages", OPENED_SCHEMA)
    existing_messages = messages_table.read()
    requests = threads.parse_requests(source.read(spark, "chat_requests"))
    requests = checkpoint(requests.join(existing_messages, "request_id", "anti"))
    history = (
        source.read(spark, "messages")
        .select(*threads.MESSAGE_KEY)
        .union(existing_messages.select(*threads.MESSAGE_KEY))
    )
    run_concurrently(
        spark,
        [
            lambda: messages_table.write(
                threads.build_request_messages(requests, history, system_prompt),
                messages_table.next_batch(),
            ),
            lambda: publish(
                requests.filter(col("reason").isNotNull()), f"{target}/quarantine"
            ),
        ],
    )
    return messages_table.read()


def upsert_thread_summaries(
    spark: SparkSession, increments: Sequence[str], target: str
) -> DataFrame:
    """Merge incremental message log loads, given as Parquet paths, into one row per thread in `target`/summaries.

    A ledger of processed messages makes the job safe for late-arriving rows, duplicate rows and replayed loads. It is
    written last, so a load is committed only once it is in both tables. A duplicate has the same timestamp as its
    original, so the ledger is partitioned by hour and each load reads only the affected hours.
    """
    summaries_table = UpsertTable(
        spark, f"{target}/summaries", threads.SUMMARY_SCHEMA, ["thread_id"]
    )
    ledger = AppendTable(
        spark,
        f"{target}/ledger",
        "thread_id string, seq bigint, hour timestamp_ntz",
        ["hour"],
    )
    for increment_path in increments:
        batch_id = ledger.next_batch()
        batch = threads.to_thread_summaries(
            read_increment(spark, increment_path, "messages")
        )
        batch = batch.withColumns(
            {"seq": col("last_seq"), "hour": hour_start(col("last_ts"))}
        )
        processed_keys = ledger.read_matching(
            batch, threads.MESSAGE_KEY, before=batch_id
        )
        new_rows = checkpoint(
            batch.distinct().join(processed_keys, threads.MESSAGE_KEY, "anti")
        )
        existing_summaries = summaries_table.read_keys(new_rows, before=batch_id)
        summaries_table.write(
            threads.merge_summaries(
                existing_summaries.unionByName(new_rows.drop("seq", "hour"))
            ),
            batch_id,
        )
        ledger.write(new_rows, batch_id)
    return summaries_table.read(before=ledger.next_batch()).drop("last_reply_seq")
