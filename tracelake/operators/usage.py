"""Reports on the model call log: token usage, retries and model comparisons.

Each row is one attempt, keyed by `completion_id`. It succeeded if `error` is null; an empty string is a failure.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    inline,
    lit,
    max_by,
    min_by,
    replace,
    sequence,
    struct,
    substring,
    when,
    zeroifnull,
)

from tracelake.functions.messages import is_answer, is_question
from tracelake.functions.text import null_to_empty, strip
from tracelake.operators.inference import MAX_ATTEMPTS, BACKOFF
from tracelake.operators.turns import (
    MAX_STEPS,
    filter_dialogue,
    classify_turn_outcome,
    with_steps,
)
from tracelake.plans.joins import skew_aware_join
from tracelake.plans.slices import Slices, with_row_number

TOKEN_COLUMNS = ("prompt_tokens", "completion_tokens", "total_tokens")
USAGE_BREAKDOWNS = {"model": "model", "thread": "thread_id"}
COMPARISON_MAX_TOKENS = 200
EXCERPT_CHARS = 60


def deduplicate_attempts(completions: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate attempts, keeping only `completion_id`, a `failed` flag and the given columns."""
    return completions.select(
        "completion_id", col("error").isNotNull().alias("failed"), *columns
    ).distinct()


def usage_aggregates() -> list[Column]:
    """Return aggregates for deduplicated attempts: attempt count, failure count and the three reported token sums."""
    token_sums = [zeroifnull(F.sum(column)).alias(column) for column in TOKEN_COLUMNS]
    return [
        count("completion_id").alias("attempts"),
        count_if("failed").alias("failures"),
        *token_sums,
    ]


def token_usage(
    completions: DataFrame, dimensions: Mapping[str, str] = USAGE_BREAKDOWNS
) -> DataFrame:
    """Aggregate attempts, failures and tokens by each dimension. `dimensions` maps dimension names to columns."""
    groups = [
        struct(lit(name).alias("dimension"), col(dimensions[name]).alias("group_value"))
        for name in dimensions
    ]
    attempts = deduplicate_attempts(completions, *dimensions.values(), *TOKEN_COLUMNS)
    return (
        attempts.select("*", inline(array(*groups)))
        .groupBy("dimension", "group_value")
        .agg(*usage_aggregates())
    )


def turn_token_usage(
    messages: DataFrame, completions: DataFrame, max_steps: int = MAX_STEPS
) -> DataFrame:
    """Attribute the agent loop's model calls to their turns, and report each turn's usage and outcome.

    Messages and calls are unioned into one ordered sequence per thread to assign calls to turns without a range join.
    """
    message_key = ["thread_id", "seq"]
    attempts = completions.filter(
        "purpose = 'step' AND thread_id IS NOT NULL AND seq IS NOT NULL"
    ).select(
        *message_key,
        "completion_id",
        col("error").isNotNull().alias("failed"),
        *TOKEN_COLUMNS,
        "elapsed_ms"
    )
    dialogue = filter_dialogue(messages).select(
        *message_key, "role", is_answer().alias("answers")
    )
    events = dialogue.unionByName(attempts, allowMissingColumns=True)
    # A message has a null `completion_id`, so it sorts before the calls with the same `seq`.
    slices = Slices.sample(
        events, ["thread_id"], ["seq", "completion_id"], starts_group=is_question()
    )
    outcome = classify_turn_outcome(
        bool_or(col("answers") & (col("step") <= max_steps)), F.max("step"), max_steps
    )
    return (
        with_steps(events, slices)
        .filter(col("turn_no") > 0)
        .groupBy(*slices.within_groups().keys, "turn_no")
        .agg(
            outcome.alias("outcome"),
            *usage_aggregates(),
            zeroifnull(F.sum("elapsed_ms")).alias("model_ms")
        )
        .drop(slices.column)
    )


def summarize_retry_outcomes(
    completions: DataFrame, max_attempts: int = MAX_ATTEMPTS, backoff: float = BACKOFF
) -> DataFrame:
    """Per model and purpose, count calls that succeeded first time, after retries or never, and total backoff time."""
    calls = completions.groupBy("model", "purpose", "request_id").agg(
        F.min(when(col("error").isNull(), col("attempt"))).alias("first_success"),
        F.max("attempt").alias("last_attempt"),
    )
    first_success = col("first_success")
    final_attempt = coalesce("first_success", "last_attempt")
    wait_seconds = sum(
        (
            count_if(final_attempt > attempt) * backoff**attempt
            for attempt in range(1, max_attempts)
        ),
        lit(0.0),
    )
    return calls.groupBy("model", "purpose").agg(
        count("*").alias("calls"),
        count_if(first_success <= 1).alias("first_try"),
        count_if(first_success > 1).alias("recovered"),
        count_if(first_success.isNull()).alias("failed"),
        wait_seconds.alias("wait_seconds"),
    )


def filter_comparison_attempts(completions: DataFrame) -> DataFrame:
    """Keep only comparison attempts, which send the same prompt to several models."""
    return completions.filter(col("purpose") == "compare")


def compare_models(completions: DataFrame) -> DataFrame:
    """Summarize comparison attempts per model: errors, mean tokens and latency, and an excerpt of its first answer."""
    succeeded = ~col("failed")
    attempts = deduplicate_attempts(
        filter_comparison_attempts(completions),
        "model",
        "request_id",
        "total_tokens",
        "elapsed_ms",
        _excerpt().alias("text"),
    )
    return attempts.groupBy("model").agg(
        count("*").alias("attempts"),
        count_if("failed").alias("errors"),
        avg(when(succeeded, col("total_tokens"))).alias("mean_total_tokens"),
        (avg(when(succeeded, col("elapsed_ms"))) / 1000).alias("mean_seconds"),
        min_by("text", when(succeeded, struct("request_id", "completion_id"))).alias(
            "excerpt"
        ),
    )


def build_model_grid(
    prompts: DataFrame,
    models: Sequence[str] | DataFrame,
    max_tokens: int = COMPARISON_MAX_TOKENS,
) -> DataFrame:
    """Build the cross product of prompts and models, given as names or as a DataFrame with a `model` column."""
    if isinstance(models, DataFrame):
        numbered_models = with_row_number(
            models.select("model").distinct(), "model_no", ["model"]
        )
        replicated_prompts = prompts.withColumn(
            "models", numbered_models.agg(F.max("model_no")).scalar()
        )
        replicated_prompts = replicated_prompts.withColumn(
            "model_no", explode(sequence(lit(1), "models"))
        )
        grid = skew_aware_join(
            replicated_prompts, numbered_models, ["model_no"], ["request_id"], "inner"
        )
    else:
        grid = prompts.withColumn(
            "model", explode(lit(list(models)).cast("array<string>"))
        )
    return grid.select(
        *prompts.columns, "model", lit(max_tokens).cast("long").alias("max_tokens")
    )


def extract_comparison_prompts(completions: DataFrame) -> DataFrame:
    """Extract the distinct comparison prompts from the log as `request_id` and `question`."""
    first_question = min_by(
        "question", when(col("question").isNotNull(), col("completion_id"))
    )
    return (
        filter_comparison_attempts(completions)
        .groupBy("request_id")
        .agg(first_question.alias("question"))
    )


def get_recorded_replies(completions: DataFrame) -> DataFrame:
    """Return the first successful attempt per comparison prompt and model, falling back to the last failure."""
    sort_key = struct("attempt", "completion_id")
    reply = struct("answer", "total_tokens", "elapsed_ms", "error")
    final_reply = coalesce(
        min_by(reply, when(col("error").isNull(), sort_key)), max_by(reply, sort_key)
    )
    replies = (
        filter_comparison_attempts(completions)
        .groupBy("request_id", "model")
        .agg(final_reply.alias("reply"))
    )
    return replies.select("request_id", "model", "reply.*")


def build_comparison_table(grid: DataFrame, replies: DataFrame) -> DataFrame:
    """Build one row per prompt and model in the grid: tokens, latency and an excerpt, or the error, or `not_run`."""
    succeeded = col("error").isNull()
    seconds = (col("elapsed_ms").cast("decimal(20,0)") / 1000).cast("decimal(20,2)")
    results = replies.select(
        "request_id",
        "model",
        when(succeeded, "ok").otherwise("error").alias("status"),
        when(succeeded, col("total_tokens")).alias("total_tokens"),
        when(succeeded, seconds).alias("seconds"),
        when(succeeded, _excerpt())
        .otherwise(concat(lit("ERROR: "), "error"))
        .alias("note"),
    )
    requests = grid.select("request_id", "model", "max_tokens")
    return requests.join(results, ["request_id", "model"], "left").fillna(
        "not_run", "status"
    )


def _excerpt() -> Column:
    prefix = substring(strip(null_to_empty(col("answer"))), 1, EXCERPT_CHARS)
    return concat(replace(prefix, lit("\n"), lit(" ")), lit("..."))
