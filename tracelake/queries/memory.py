"""Thread memory queries: transcripts, model context, compaction and next-request generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracelake.jobs import inference as jobs
from tracelake.offline import create_offline_model, start_and_end
from tracelake.operators import compaction, memory
from tracelake.operators.compaction_plan import compaction_plan as plan_compactions
from tracelake.operators.local_tools import BUILT_IN_TOOLS
from tracelake.operators.summarisers import ModelSummariser
from tracelake.queries.turns import LABELLED_MESSAGES
from tracelake.session import new_temp_path
from tracelake.sources.tables import Source, read_table, read_tables
from tracelake.streaming.replay import replay
from tracelake.streaming.threads import MemoryStream

# Conversation history: non-system messages, numbered within each thread.
_HISTORY = f"""(
    SELECT *, row_number() OVER (PARTITION BY thread_id ORDER BY seq) AS pos
    FROM {LABELLED_MESSAGES} WHERE role <> 'system'
)"""
# Each thread's system prompt with its memory notes appended.
_SYSTEM_PROMPTS = """(
    SELECT thread_id,
           'You are the company data analyst.' || coalesce(
               chr(10) || chr(10) || '[Notes to remember]' || string_agg(chr(10) || '- ' || note, '' ORDER BY note_seq),
               ''
           ) AS system_content
    FROM (SELECT thread_id, note_seq, note FROM memory_notes UNION SELECT thread_id, NULL, NULL FROM messages)
    GROUP BY thread_id
)"""


def render_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each thread as 'role: content' text, with 200 entries per page."""
    return memory.render_transcripts(read_table(spark, data_dir, "messages"))


RENDER_TRANSCRIPTS_SQL = """
SELECT thread_id, page_no, count(*) AS entry_count,
       string_agg(role || ': ' || content, chr(10) ORDER BY seq) AS transcript
FROM (
    SELECT *, (row_number() OVER (PARTITION BY thread_id ORDER BY seq) + 199) // 200 AS page_no
    FROM (SELECT DISTINCT * FROM messages WHERE content <> '')
) GROUP BY ALL
"""


def memory_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and memory notes per thread."""
    return memory.memory_stats(
        *read_tables(spark, data_dir, "messages", "memory_notes")
    )


MEMORY_STATS_SQL = """
SELECT thread_id, coalesce(m.n, 0) AS message_count, coalesce(o.n, 0) AS note_count
FROM (SELECT thread_id, count(DISTINCT seq) AS n FROM messages GROUP BY ALL) AS m
FULL JOIN (SELECT thread_id, count(DISTINCT note_seq) AS n FROM memory_notes GROUP BY ALL) AS o USING (thread_id)
"""


def build_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each thread's model context: a system message containing its notes, followed by its history."""
    return memory.build_context(
        *read_tables(spark, data_dir, "messages", "memory_notes")
    )


BUILD_CONTEXT_SQL = f"""
SELECT thread_id, pos, seq, role, content, tool_call_id, call_count FROM {_HISTORY}
UNION ALL SELECT thread_id, 0, NULL, 'system', system_content, NULL, 0 FROM {_SYSTEM_PROMPTS}
"""


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's compaction points, flagging those that orphan a tool result."""
    return plan_compactions(read_table(spark, data_dir, "messages"))


COMPACTION_PLAN_SQL = f"""
WITH RECURSIVE history AS MATERIALIZED (SELECT thread_id, pos, seq, role, is_answer FROM {_HISTORY}),
answers AS MATERIALIZED (
    SELECT thread_id, pos,
           min(pos) OVER (PARTITION BY thread_id ORDER BY pos RANGE BETWEEN 7 FOLLOWING AND UNBOUNDED FOLLOWING) AS next
    FROM history WHERE is_answer
), fired(thread_id, round_no, trigger_pos, folded) AS (
    SELECT thread_id, 1::BIGINT, min(pos), min(pos) - 4 FROM answers WHERE pos >= 12 GROUP BY thread_id
    UNION ALL
    SELECT f.thread_id, round_no + 1, next, next - pos + 1
    FROM fired f JOIN answers a ON a.thread_id = f.thread_id AND pos = trigger_pos WHERE next IS NOT NULL
)
SELECT f.thread_id, round_no, trigger_pos, answer.seq AS trigger_seq, cut.seq AS cut_seq, folded,
       kept.role = 'tool' AS orphan
FROM fired f
JOIN history answer ON answer.thread_id = f.thread_id AND answer.pos = trigger_pos
JOIN history cut ON cut.thread_id = f.thread_id AND cut.pos = trigger_pos - 4
JOIN history kept ON kept.thread_id = f.thread_id AND kept.pos = trigger_pos - 3
"""


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each thread's history after all compactions, using truncation-based summaries."""
    return compaction.compact_history(read_table(spark, data_dir, "messages")).drop(
        "tool_calls"
    )


COMPACT_HISTORY_SQL = f"""
WITH RECURSIVE cuts AS MATERIALIZED ({COMPACTION_PLAN_SQL}),
placed AS MATERIALIZED (
    SELECT h.*, round_no FROM {_HISTORY} AS h ASOF LEFT JOIN cuts c ON h.thread_id = c.thread_id AND h.seq <= c.cut_seq
), transcripts AS MATERIALIZED (
    SELECT thread_id, round_no, string_agg(role || ': ' || nullif(content, ''), chr(10) ORDER BY seq) AS lines
    FROM placed WHERE round_no IS NOT NULL GROUP BY ALL
), summaries(thread_id, round_no, content) AS (
    SELECT thread_id, round_no, '[Summary] ' || right(coalesce(lines, ''), 300) FROM transcripts WHERE round_no = 1
    UNION ALL
    SELECT t.thread_id, t.round_no, '[Summary] ' || right(concat_ws(chr(10), 'assistant: ' || content, lines), 300)
    FROM summaries s JOIN transcripts t ON t.thread_id = s.thread_id AND t.round_no = s.round_no + 1
)
SELECT thread_id, row_number() OVER (PARTITION BY thread_id ORDER BY seq NULLS FIRST) AS pos, * EXCLUDE (thread_id)
FROM (
    SELECT thread_id, seq, role, content, tool_call_id, call_count, false AS is_summary
    FROM placed WHERE round_no IS NULL
    UNION ALL
    SELECT thread_id, NULL, 'assistant', arg_max(content, round_no), NULL, 0, true FROM summaries GROUP BY thread_id
)
"""


def stream_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message log and maintain each thread's compacted history. Output matches `compact_history`."""
    job = MemoryStream(spark, new_temp_path(spark, "memory"))
    return replay(job, Source(data_dir), "messages", order_by=col("seq"))


STREAM_MEMORY_SQL = COMPACT_HISTORY_SQL


def compaction_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each thread's message and character counts before and after compaction."""
    return compaction.compute_compaction_savings(
        read_table(spark, data_dir, "messages")
    )


COMPACTION_SAVINGS_SQL = f"""
SELECT thread_id, coalesce(compactions, 0) AS rounds, messages_before, messages_after, chars_before, chars_after,
       1 - chars_after / nullif(chars_before, 0) AS saved_share
FROM (
    SELECT thread_id, count(*) AS messages_before, coalesce(sum(length(content)), 0)::BIGINT AS chars_before
    FROM {_HISTORY} GROUP BY ALL
) JOIN (
    SELECT thread_id, count(*) AS messages_after, coalesce(sum(length(content)), 0)::BIGINT AS chars_after
    FROM ({COMPACT_HISTORY_SQL}) GROUP BY ALL
) USING (thread_id)
LEFT JOIN (SELECT thread_id, count(*) AS compactions FROM ({COMPACTION_PLAN_SQL}) GROUP BY ALL) USING (thread_id)
"""


def summarize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a rolling one-paragraph summary of at most 300 tokens per compaction, using a stub model."""
    summariser = ModelSummariser(create_offline_model(start_and_end))
    return compaction.summarize_history(
        read_table(spark, data_dir, "messages"), summariser
    )


def write_chat_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each thread's next model request as a JSON line, with the local tools and temperature 0."""
    output_path = new_temp_path(spark, "chat-requests")
    tool_specs = [tool.spec for tool in BUILT_IN_TOOLS]
    return jobs.write_chat_requests(
        spark,
        Source(data_dir),
        output_path,
        tools=tool_specs,
        options={"temperature": 0},
    )


WRITE_CHAT_REQUESTS_SQL = f"""
SELECT thread_id, 'base-model' AS model, 2::BIGINT AS tool_count, count(pos) + 1 AS message_count,
       concat_ws(',', 'system', string_agg(role, ',' ORDER BY pos)) AS roles, system_content,
       (length(system_content) + coalesce(sum(length(content)), 0))::BIGINT AS content_chars,
       coalesce(sum(call_count), 0)::BIGINT AS call_count
FROM {_SYSTEM_PROMPTS} LEFT JOIN ({COMPACT_HISTORY_SQL}) USING (thread_id) GROUP BY thread_id, system_content
"""
