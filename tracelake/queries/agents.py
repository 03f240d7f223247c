"""Batch model and agent runs. Responses are replayed from the log or generated by offline stubs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, concat_ws

from tracelake.jobs import agents as agent_jobs, inference as inference_jobs
from tracelake.offline import (
    busy_echo,
    create_offline_model,
    recorded_reply,
    recorded_result,
)
from tracelake.operators import inference, recordings
from tracelake.operators.todos import MAX_PLAN_STEPS
from tracelake.operators.turns import MAX_STEPS
from tracelake.queries import usage
from tracelake.session import new_temp_path, prepare_session
from tracelake.sources.skill_folder import write_skill_folder
from tracelake.sources.tables import Source, read_table, read_tables


def batch_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each chat request to an intermittently busy offline model, with retries, and store the response or error."""
    prepare_session(spark)
    output_dir = new_temp_path(spark, "inference")
    return inference_jobs.batch_inference(
        spark, Source(data_dir), output_dir, create_offline_model(busy_echo)
    )


def complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send every prompt and model pair in the comparison grid to the offline model, and record each outcome."""
    grid_df = inference.spread(usage.model_grid(spark, data_dir), "request_id", "model")
    messages = array(inference.build_chat_message("user", col("question")))
    request = inference.build_request_json(
        col("model"), messages, options={"max_tokens": col("max_tokens")}
    )
    responses_df = inference.complete(
        grid_df,
        create_offline_model(busy_echo),
        concat_ws("/", "model", "request_id"),
        request,
    )
    return responses_df.drop("question", "max_tokens", "tool_calls")


def local_agent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the agent loop with the clock and calculator tools on every recorded turn, for at most six steps."""
    prepare_session(spark)
    return agent_jobs.run_local_agents(
        spark, Source(data_dir), new_temp_path(spark, "local-agents")
    )


def answer_database_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each chat request by replaying the model's responses and running its SQL on the business tables."""
    prepare_session(spark)
    output_dir = new_temp_path(spark, "database-answers")
    model = create_offline_model(recorded_reply)
    requests_df = _load_recorded_requests(spark, data_dir)
    return agent_jobs.answer_database_questions(
        spark, Source(data_dir), output_dir, model, requests=requests_df
    )


def answer_follow_up_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each thread's follow-up chat requests using notes, compacted history and the database tools."""
    prepare_session(spark)
    output_dir = new_temp_path(spark, "follow-ups")
    model = create_offline_model(recorded_reply)
    requests_df = _load_recorded_requests(spark, data_dir)
    responses_df = agent_jobs.answer_follow_up_questions(
        spark, Source(data_dir), output_dir, model, requests=requests_df
    )
    return responses_df.drop("result_id")


def skill_agent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each logged question to a skill and run the agent with remote tools, replaying the start of its thread."""
    prepare_session(spark)
    completions_df, messages_df, skill_files_df = read_tables(
        spark, data_dir, "completions", "messages", "skill_files"
    )
    output_dir = new_temp_path(spark, "skill-agents")
    write_skill_folder(skill_files_df, f"{output_dir}/skills")
    return agent_jobs.run_skill_agents(
        spark,
        Source(data_dir),
        output_dir,
        f"{output_dir}/skills",
        create_offline_model(recorded_reply),
        create_offline_model(recorded_result, attempts=1),
        questions=recordings.get_recorded_routed_questions(
            completions_df, messages_df, MAX_STEPS
        ),
        keys=["completion_id", "thread_id"],
    )


def run_planning_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every thread that used the planning tools through the planning agent and return the conversations."""
    prepare_session(spark)
    conversations_df = agent_jobs.run_planning_agents(
        spark,
        Source(data_dir),
        new_temp_path(spark, "planning-agents"),
        create_offline_model(recorded_reply),
        create_offline_model(recorded_result, attempts=1),
        system_prompt="Plan first.",
        closing_prompt="Summarise now.",
        questions=recordings.get_recorded_planning_runs(
            read_table(spark, data_dir, "messages"), MAX_PLAN_STEPS + 1
        ),
        key="thread_id",
    )
    call_id = col("tool_call_id").alias("call_id")
    return conversations_df.select(
        "thread_id", "pos", "role", "content", call_id, "name", "server"
    )


def _load_recorded_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return recordings.get_recorded_requests(
        *read_tables(spark, data_dir, "chat_requests", "model_replies"), MAX_STEPS
    )
