"""Agent loop queries over the message log: steps, outcomes, responses and tool call sequences."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracelake.operators import estimates, turns
from tracelake.session import new_temp_path
from tracelake.sources.tables import Source, read_table
from tracelake.streaming.monitors import SessionStream
from tracelake.streaming.replay import replay
from tracelake.streaming.threads import ChatResponseStream

# Deduplicated messages with turn and step numbers. Base subquery for most message log queries.
LABELLED_MESSAGES = """(
    SELECT *, count(*) FILTER (role = 'assistant') OVER (PARTITION BY thread_id, turn_no ORDER BY seq) AS step,
           role = 'assistant' AND call_count = 0 AS is_answer
    FROM (
        SELECT *, count(*) FILTER (role = 'user') OVER (PARTITION BY thread_id ORDER BY seq) AS turn_no,
               coalesce(len(tool_calls), 0) AS call_count
        FROM (SELECT DISTINCT * FROM messages)
    )
)"""
# Labelled assistant messages exploded into one row per tool call.
LABELLED_CALLS = f"""(
    SELECT thread_id, seq, ts, turn_no, place - 1 AS call_pos, entry.id AS call_id, entry.name AS name,
           coalesce(nullif(entry.arguments, ''), '{{}}') AS arguments
    FROM (
        SELECT *, unnest(tool_calls) AS entry, generate_subscripts(tool_calls, 1) AS place
        FROM {LABELLED_MESSAGES} WHERE role = 'assistant'
    )
)"""


def label_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each message with its turn, step and agent loop phase."""
    return turns.label_steps(read_table(spark, data_dir, "messages"))


LABEL_STEPS_SQL = f"""
SELECT thread_id, seq, role, turn_no, step,
       CASE WHEN is_answer THEN 'END_TURN' WHEN role = 'assistant' THEN 'THINK' WHEN role = 'tool' THEN 'OBSERVE'
            ELSE 'INPUT' END AS phase
FROM {LABELLED_MESSAGES}
"""


def run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turn's step count, call count and outcome: answered within eight steps, capped or incomplete."""
    return turns.run_outcomes(read_table(spark, data_dir, "messages"))


RUN_OUTCOMES_SQL = f"""
SELECT thread_id, turn_no, question, steps, calls,
       CASE WHEN answer_step IS NOT NULL THEN 'answered' WHEN steps >= 8 THEN 'step_limit' ELSE 'incomplete' END
           AS outcome,
       answer_step, answer
FROM (
    SELECT thread_id, turn_no, first(content ORDER BY seq) AS question, max(step) AS steps,
           sum(if(role = 'assistant', call_count, 0))::BIGINT AS calls,
           min(step) FILTER (is_answer AND step <= 8) AS answer_step,
           first(content ORDER BY seq) FILTER (is_answer AND step <= 8) AS answer
    FROM {LABELLED_MESSAGES} WHERE turn_no > 0 GROUP BY thread_id, turn_no
)
"""


def tool_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group turns by tool call sequence and count their outcomes."""
    return turns.tool_paths(read_table(spark, data_dir, "messages"))


TOOL_PATHS_SQL = f"""
SELECT coalesce(path, '') AS tool_path, count(*) AS turns, count(DISTINCT thread_id) AS threads,
       count(*) FILTER (outcome = 'answered') AS answered, count(*) FILTER (outcome = 'step_limit') AS step_limit,
       count(*) FILTER (outcome = 'incomplete') AS incomplete
FROM ({RUN_OUTCOMES_SQL}) LEFT JOIN (
    SELECT thread_id, turn_no, string_agg(coalesce(nullif(name, ''), '?'), ' > ' ORDER BY seq, call_pos) AS path
    FROM {LABELLED_CALLS} GROUP BY ALL
) USING (thread_id, turn_no) GROUP BY ALL
"""


def step_cap_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate step caps from 1 to 30 on the recorded turns, counting answered turns and wasted steps."""
    return turns.compute_step_cap_tradeoff(read_table(spark, data_dir, "messages"))


STEP_CAP_TRADEOFF_SQL = f"""
WITH capped AS (
    SELECT unnest(range(1, 31)) AS step_cap, max(step) AS steps, min(step) FILTER (is_answer) AS answer_step
    FROM {LABELLED_MESSAGES} WHERE turn_no > 0 GROUP BY thread_id, turn_no
), judged AS (
    SELECT *, coalesce(answer_step <= step_cap, false) AS ends, if(ends, answer_step, least(steps, step_cap)) AS spent
    FROM capped
)
SELECT step_cap, count(*) AS turns, count(*) FILTER (ends) AS answered,
       count(*) FILTER (NOT ends AND steps >= step_cap) AS cut_off, sum(spent)::BIGINT AS steps_spent,
       sum(if(ends, 0, spent))::BIGINT AS steps_wasted
FROM judged GROUP BY step_cap
"""


def chat_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chat service response for each answered turn: reply, elapsed time and tools called."""
    return turns.chat_responses(read_table(spark, data_dir, "messages"))


CHAT_RESPONSES_SQL = f"""
WITH listed AS (
    SELECT *, first(ts) OVER (PARTITION BY thread_id, turn_no ORDER BY seq) AS asked_at,
           if(role = 'assistant', coalesce([c.name FOR c IN tool_calls IF c.name <> ''], []), []) AS names
    FROM {LABELLED_MESSAGES}
), counted AS (
    SELECT *, sum(len(names)) OVER (PARTITION BY thread_id ORDER BY seq)::BIGINT AS tools_so_far FROM listed
), responses AS (
    FROM counted WHERE is_answer AND turn_no > 0
    QUALIFY row_number() OVER (PARTITION BY thread_id, turn_no ORDER BY seq) = 1
), tool_lists AS (
    SELECT thread_id, flatten(list(names ORDER BY seq)) AS all_names FROM listed GROUP BY thread_id
)
SELECT thread_id, turn_no, seq AS answer_seq, content AS reply,
       (epoch_us(ts) - epoch_us(asked_at)) // 1000 AS elapsed_ms,
       coalesce(array_to_string(all_names[reported + 1 : tools_so_far], ','), '') AS new_tools, tools_so_far
FROM (SELECT *, lag(tools_so_far, 1, 0) OVER (PARTITION BY thread_id ORDER BY seq) AS reported FROM responses)
JOIN tool_lists USING (thread_id)
"""


def stream_chat_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and emit each chat response when its turn ends. Output matches `chat_responses`."""
    job = ChatResponseStream(spark, new_temp_path(spark, "chat-responses"))
    return replay(job, Source(data_dir), "messages", order_by=col("seq"))


STREAM_CHAT_RESPONSES_SQL = CHAT_RESPONSES_SQL


def stream_thread_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log in any order and sessionize each thread using a 30-minute inactivity gap."""
    return replay(
        SessionStream(spark, new_temp_path(spark, "sessions")),
        Source(data_dir),
        "messages",
    )


STREAM_THREAD_SESSIONS_SQL = f"""
WITH gaps AS (
    SELECT *, ts - lag(ts) OVER (PARTITION BY thread_id ORDER BY ts, seq) > INTERVAL 30 MINUTE AS after_silence
    FROM {LABELLED_MESSAGES}
)
SELECT thread_id, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS message_count,
       count(*) FILTER (role = 'user') AS questions, sum(if(role = 'assistant', call_count, 0))::BIGINT AS calls
FROM (SELECT *, count(*) FILTER (after_silence) OVER (PARTITION BY thread_id ORDER BY ts, seq) AS session_no FROM gaps)
GROUP BY thread_id, session_no
"""


def approx_active_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct threads with user messages per day and over the trailing week."""
    return estimates.approx_active_threads(read_table(spark, data_dir, "messages"))
