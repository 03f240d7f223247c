"""Machine learning queries over the logs. Predictors train on data before `TRAINING_END` and score the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tracelake.learning import answer_chance, classifiers, latency, topics
from tracelake.operators import skills, turns
from tracelake.session import checkpoint
from tracelake.sources.tables import read_table, read_tables

TRAINING_END = "2026-03-24"


def learn_skill_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the model's skill choice from the question text alone, and return actual and predicted skills."""
    loaded_df = _routed_questions(spark, data_dir).filter(
        "status = 'loaded' AND question IS NOT NULL"
    )
    examples_df = loaded_df.select(
        "completion_id", "called_at", "question", col("route").alias("skill")
    )
    predictions_df = classifiers.predict_skills(
        *_train_test_split_by_time(examples_df, "called_at")
    )
    return predictions_df.select(
        "completion_id", col("skill").alias("actual_skill"), "predicted_skill"
    )


def learn_model_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each successful call's latency from its model and token counts, and return actual and predicted values."""
    successful_df = read_table(spark, data_dir, "completions").filter(
        col("error").isNull()
    )
    columns = (
        "completion_id",
        "called_at",
        "model",
        "prompt_tokens",
        "completion_tokens",
        "elapsed_ms",
    )
    predictions_df = latency.predict_latency(
        *_train_test_split_by_time(
            successful_df.select(*columns).dropna().distinct(), "called_at"
        )
    )
    return predictions_df.select("completion_id", "model", "elapsed_ms", "predicted_ms")


def predict_step_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of hitting the eight-step limit from the question text, and return it with the actual outcome."""
    finished_turns_df = turns.build_turn_facts(
        read_table(spark, data_dir, "messages")
    ).filter(col("outcome") != turns.INCOMPLETE)
    hit_limit = (col("outcome") == turns.STEP_LIMIT).alias("hit_limit")
    examples_df = finished_turns_df.select(
        "thread_id", "turn_no", "asked_at", "question", hit_limit
    )
    return classifiers.predict_step_limit(
        *_train_test_split_by_time(examples_df, "asked_at")
    ).drop("asked_at", "question")


def cluster_unrouted_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster questions that were not routed to a skill, and return each with its topic, topic size and keywords."""
    is_routed = (col("status") == "loaded").alias("is_routed")
    questions_df = _routed_questions(spark, data_dir).select(
        "completion_id", "question", is_routed
    )
    return topics.cluster_unrouted_questions(questions_df)


def answer_chance_by_tool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of an answer within 1 to 30 steps after each tool, to help choose step limits."""
    return answer_chance.answer_chance_by_tool(read_table(spark, data_dir, "messages"))


def _routed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    completions_df, skill_files_df = read_tables(
        spark, data_dir, "completions", "skill_files"
    )
    return skills.attach_skills(
        skills.extract_routes(completions_df),
        skills.build_skill_catalog(skill_files_df),
    )


def _train_test_split_by_time(
    df: DataFrame, timestamp_col: str
) -> tuple[DataFrame, DataFrame]:
    df = checkpoint(df)
    is_train = col(timestamp_col) < lit(TRAINING_END).cast("timestamp_ntz")
    return df.filter(is_train), df.filter(~is_train)
