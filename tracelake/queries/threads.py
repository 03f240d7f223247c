"""Thread storage and ingestion queries for the raw message log, message updates and chat requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracelake.functions.times import epoch_micros
from tracelake.jobs import threads as jobs
from tracelake.offline import create_offline_model, start_and_end, strict_echo
from tracelake.operators.chat import ChatAgent
from tracelake.operators.summarisers import ModelSummariser
from tracelake.queries.json_sql import strict_object, get_string_field
from tracelake.queries.turns import LABELLED_MESSAGES
from tracelake.session import new_temp_path, prepare_session
from tracelake.sources.tables import Source, read_table
from tracelake.streaming.chat_service import ChatService
from tracelake.streaming.replay import replay, split_into_batches


def archive_traces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive valid messages by day, quarantine invalid ones, and count accepted, rejected and duplicate rows."""
    return jobs.archive_traces(spark, Source(data_dir), new_temp_path(spark, "archive"))


ARCHIVE_TRACES_SQL = """
SELECT ts::DATE AS day,
       CASE WHEN role NOT IN ('system', 'user', 'assistant', 'tool') THEN 'unknown_role'
            WHEN role = 'assistant'
                 AND len([c FOR c IN tool_calls IF coalesce(c.id, '') = '' OR coalesce(c.name, '') = '']) > 0
                THEN 'bad_call'
            WHEN role = 'tool' AND coalesce(tool_call_id, '') = '' THEN 'result_without_id'
            WHEN role <> 'assistant' AND content IS NULL THEN 'no_content' ELSE 'accepted' END AS verdict,
       count(DISTINCT (thread_id, seq)) AS message_count, count(*) - count(DISTINCT (thread_id, seq)) AS repeats_dropped
FROM messages GROUP BY 1, 2
"""


def merge_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the threads and upsert updates by message ID, appending new messages and replacing matches in place."""
    return jobs.merge_messages(
        spark, Source(data_dir), new_temp_path(spark, "merged-threads")
    ).drop("tool_calls")


MERGE_MESSAGES_SQL = """
WITH lined_up AS (
    SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY is_update, seq) AS place
    FROM (SELECT *, false AS is_update FROM messages UNION SELECT *, true FROM message_updates)
), winners AS (
    SELECT *, min(place) OVER message AS first_place, bool_and(is_update) OVER message AS is_new FROM lined_up
    WINDOW message AS (PARTITION BY thread_id, msg_id, if(msg_id IS NULL, place, 0))
    QUALIFY place = max(place) OVER message
)
SELECT thread_id, row_number() OVER (PARTITION BY thread_id ORDER BY first_place) AS pos, msg_id, ts, role, content,
       tool_call_id, coalesce(len(tool_calls), 0) AS call_count,
       CASE WHEN is_new THEN 'added' WHEN is_update THEN 'replaced' ELSE 'kept' END AS change
FROM winners
"""


def open_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append valid chat requests to their threads as messages, adding the system prompt only to new threads."""
    prepare_session(spark)
    return jobs.open_threads(
        spark, Source(data_dir), new_temp_path(spark, "opened-threads")
    )


OPEN_THREADS_SQL = f"""
WITH fields AS (
    SELECT request_id, received_at AS ts, {get_string_field("parsed", "message")} AS message,
           if(list_contains(json_keys(parsed), 'thread_id'), {get_string_field("parsed", "thread_id")}, 'default') AS thread_id
    FROM (SELECT DISTINCT *, {strict_object("body")} AS parsed FROM chat_requests)
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY ts, request_id) AS request_no
    FROM fields LEFT JOIN (SELECT thread_id, max(seq) AS last_seq FROM messages GROUP BY ALL) USING (thread_id)
    WHERE message IS NOT NULL AND thread_id IS NOT NULL
)
SELECT thread_id, coalesce(last_seq, 0) + request_no AS seq, request_id, ts, 'user' AS role, message AS content
FROM numbered
UNION ALL
SELECT thread_id, 0, request_id, ts, 'system', 'You are the company data analyst.'
FROM numbered WHERE last_seq IS NULL AND request_no = 1
"""


def thread_summary_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert one summary row per thread from message batches with late and duplicate rows."""
    batches = split_into_batches(read_table(spark, data_dir, "messages"))
    return jobs.upsert_thread_summaries(
        spark, batches, new_temp_path(spark, "thread-summaries")
    )


THREAD_SUMMARY_UPSERT_SQL = f"""
SELECT thread_id, count(*) AS message_count, max(turn_no) AS turns,
       sum(if(role = 'assistant', call_count, 0))::BIGINT AS calls, min(ts) AS first_ts, max(ts) AS last_ts,
       max(seq) AS last_seq, last(content ORDER BY seq) FILTER (is_answer) AS last_reply
FROM {LABELLED_MESSAGES} GROUP BY thread_id
"""


def stream_chat_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process chat requests as a stream, using stub models to echo each message and summarise older ones."""
    prepare_session(spark)
    agent = ChatAgent(
        create_offline_model(strict_echo, attempts=1),
        summarize=ModelSummariser(create_offline_model(start_and_end)),
    )
    service = ChatService(
        spark,
        new_temp_path(spark, "chat-service"),
        agent,
        read_table(spark, data_dir, "messages"),
    )
    return replay(
        service,
        Source(data_dir),
        "chat_requests",
        order_by=epoch_micros(col("received_at")),
    )
