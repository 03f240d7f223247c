"""Model usage and performance queries: tokens, retries, latency and model comparisons."""

from pyspark.sql import DataFrame, SparkSession

from tracelake.functions.text import WHITE_SPACE
from tracelake.jobs import inference as jobs
from tracelake.operators import estimates, usage
from tracelake.queries.turns import LABELLED_MESSAGES, RUN_OUTCOMES_SQL
from tracelake.session import new_temp_path
from tracelake.sources.tables import Source, read_table, read_tables
from tracelake.streaming.monitors import TokenUsageStream
from tracelake.streaming.replay import replay

_ATTEMPTS = "(SELECT DISTINCT * FROM completions)"
_TOTALS = """count(completion_id) AS attempts, count(error) AS failures,
       coalesce(sum(prompt_tokens), 0)::BIGINT AS prompt_tokens,
       coalesce(sum(completion_tokens), 0)::BIGINT AS completion_tokens,
       coalesce(sum(total_tokens), 0)::BIGINT AS total_tokens"""
_EXCERPT = f"left(replace(trim(coalesce(answer, ''), '{WHITE_SPACE}'), chr(10), ' '), 60) || '...'"


def token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attempts, failures and token usage per model and per thread."""
    return usage.token_usage(read_table(spark, data_dir, "completions"))


TOKEN_USAGE_SQL = f"""
SELECT 'model' AS dimension, model AS group_value, {_TOTALS} FROM {_ATTEMPTS} GROUP BY model
UNION ALL SELECT 'thread', thread_id, {_TOTALS} FROM {_ATTEMPTS} GROUP BY thread_id
"""


def stream_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream model calls in any order and aggregate tokens, failures and maximum latency by model and hour."""
    return replay(
        TokenUsageStream(spark, new_temp_path(spark, "token-usage")),
        Source(data_dir),
        "completions",
    )


STREAM_TOKEN_USAGE_SQL = f"""
SELECT date_trunc('hour', called_at) AS hour_start, model, {_TOTALS}, max(elapsed_ms) AS max_elapsed_ms
FROM {_ATTEMPTS} GROUP BY 1, 2
"""


def turn_token_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each turn's outcome with its model call count, token usage and total model latency."""
    return usage.turn_token_usage(
        *read_tables(spark, data_dir, "messages", "completions")
    )


TURN_TOKEN_USAGE_SQL = f"""
WITH charged AS (
    SELECT a.*, turn_no FROM {_ATTEMPTS} AS a
    ASOF JOIN (FROM {LABELLED_MESSAGES} WHERE role = 'user') AS q ON a.thread_id = q.thread_id AND a.seq >= q.seq
    WHERE purpose = 'step'
)
SELECT thread_id, turn_no, outcome, {_TOTALS}, coalesce(sum(elapsed_ms), 0)::BIGINT AS model_ms
FROM ({RUN_OUTCOMES_SQL}) LEFT JOIN charged USING (thread_id, turn_no) GROUP BY thread_id, turn_no, outcome
"""


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate retry outcomes and total backoff time by model and purpose."""
    return usage.summarize_retry_outcomes(read_table(spark, data_dir, "completions"))


RETRY_OUTCOMES_SQL = """
SELECT model, purpose, count(*) AS calls, count(*) FILTER (worked AND deciding <= 1) AS first_try,
       count(*) FILTER (worked AND deciding > 1) AS recovered, count(*) FILTER (NOT worked) AS failed,
       coalesce(sum(list_sum([pow(1.5, a) FOR a IN [1, 2, 3] IF a < deciding])), 0) AS wait_seconds
FROM (
    SELECT model, purpose, request_id, bool_or(error IS NULL) AS worked,
           coalesce(min(attempt) FILTER (error IS NULL), max(attempt)) AS deciding
    FROM completions GROUP BY model, purpose, request_id
) GROUP BY model, purpose
"""


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency by model and purpose."""
    return estimates.approx_latency_percentiles(
        read_table(spark, data_dir, "completions")
    )


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's token usage, latency and errors on the comparison prompts, with one sample answer."""
    return usage.compare_models(read_table(spark, data_dir, "completions"))


COMPARE_MODELS_SQL = f"""
SELECT model, count(*) AS attempts, count(error) AS errors,
       avg(total_tokens) FILTER (error IS NULL) AS mean_total_tokens,
       avg(elapsed_ms) FILTER (error IS NULL) / 1000 AS mean_seconds,
       first({_EXCERPT} ORDER BY request_id, completion_id) FILTER (error IS NULL) AS excerpt
FROM {_ATTEMPTS} WHERE purpose = 'compare' GROUP BY model
"""


def model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross join the comparison prompts with the compared models to build one request per pair."""
    completions = read_table(spark, data_dir, "completions")
    return usage.build_model_grid(
        usage.extract_comparison_prompts(completions),
        usage.filter_comparison_attempts(completions),
    )


MODEL_GRID_SQL = """
SELECT request_id, arg_min(question, completion_id) AS question,
       unnest((SELECT list(DISTINCT model) FROM completions WHERE purpose = 'compare')) AS model,
       200::BIGINT AS max_tokens
FROM completions WHERE purpose = 'compare' GROUP BY request_id
"""


def model_comparison_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a request for each prompt-model pair and report its recorded response or error."""
    return jobs.model_comparison_run(
        spark, Source(data_dir), new_temp_path(spark, "model-comparison")
    )


MODEL_COMPARISON_RUN_SQL = f"""
WITH deciding AS (
    SELECT *, if(error IS NULL, 'ok', 'error') AS outcome, if(error IS NULL, 1, -1) AS direction
    FROM completions WHERE purpose = 'compare'
    QUALIFY row_number() OVER (
        PARTITION BY request_id, model ORDER BY direction DESC, direction * attempt, direction * completion_id
    ) = 1
)
SELECT request_id, model, max_tokens, coalesce(outcome, 'not_run') AS status,
       if(outcome = 'ok', total_tokens, NULL) AS total_tokens,
       if(outcome = 'ok', round(elapsed_ms * 0.001, 2), NULL)::DECIMAL(20, 2) AS seconds,
       if(outcome = 'ok', {_EXCERPT}, 'ERROR: ' || error) AS note
FROM ({MODEL_GRID_SQL}) LEFT JOIN deciding USING (request_id, model)
"""
