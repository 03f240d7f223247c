"""Test that the ML models beat simple baselines on held-out days and handle insufficient training data.

The questions in this module are synthetic.
"""

from collections import Counter
from statistics import fmean

import pytest

from tests import step_by_step
from tests.support import assert_same_rows
from tracelake.learning.answer_chance import answer_chance_by_tool
from tracelake.learning.classifiers import predict_skills, predict_step_limit
from tracelake.learning.latency import predict_latency
from tracelake.learning.topics import cluster_unrouted_questions
from tracelake.queries.learning import TRAINING_END
from tracelake.queries.skills import ATTACH_SKILLS_SQL
from tracelake.sources.tables import read_table

ML_QUERIES = [
    "learn_skill_router",
    "learn_model_latency",
    "predict_step_limit",
    "cluster_unrouted_questions",
]
TIMED_CALLS_SCHEMA = "completion_id bigint, model string, prompt_tokens bigint, completion_tokens bigint, elapsed_ms bigint"


@pytest.mark.parametrize("query", ML_QUERIES)
def test_returns_results_iff_training_data_exists(data, query):
    rows = data.result(query)
    assert bool(rows) == bool(data.tables["completions"])
    assert all(row[-1] is not None for row in rows)


def test_router_beats_majority_class_baseline(sample):
    rows = sample.result("learn_skill_router")
    baseline_accuracy = Counter(row.actual_skill for row in rows).most_common(1)[0][
        1
    ] / len(rows)
    assert (
        fmean(row.predicted_skill == row.actual_skill for row in rows)
        >= baseline_accuracy + 0.25
    )


def test_latency_prediction_beats_per_model_mean_baseline(sample):
    training_sql = f"SELECT DISTINCT * FROM completions WHERE error IS NULL AND called_at < '{TRAINING_END}'"
    means = dict(
        sample.duckdb.sql(
            f"SELECT model, avg(elapsed_ms) FROM ({training_sql}) GROUP BY model"
        ).fetchall()
    )
    rows = sample.result("learn_model_latency")
    baseline_mae = fmean(abs(row.elapsed_ms - means[row.model]) for row in rows)
    assert (
        fmean(abs(row.elapsed_ms - row.predicted_ms) for row in rows)
        <= 0.85 * baseline_mae
    )


def test_turns_that_hit_step_limit_get_higher_risk_scores(sample):
    rows = sample.result("predict_step_limit")
    positives, negatives = (
        [row.risk for row in rows if row.hit_limit == label] for label in (True, False)
    )
    assert all(0 <= row.risk <= 1 for row in rows)
    assert (
        fmean((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        >= 0.6
    )


@pytest.mark.parametrize("query", ["cluster_unrouted_questions"])
def test_every_unrouted_question_gets_one_topic(data, query):
    rows = data.result(query)
    unrouted_sql = (
        f"SELECT completion_id FROM ({ATTACH_SKILLS_SQL}) WHERE status <> 'loaded'"
    )
    assert_same_rows(
        [(row.completion_id,) for row in rows], data.duckdb.sql(unrouted_sql).fetchall()
    )
    assert all(row.topic == 0 for row in rows if row.question is None)
    assert Counter(row.topic for row in rows) == {
        row.topic: row.topic_questions for row in rows
    }


def test_questions_cluster_by_subject_not_greeting(spark):
    subjects = [
        ("parking garage", False),
        ("lunch menu", False),
        ("staff list", True),
        ("open cases", True),
    ]
    rows = [
        (f"{greeting} {text}", routed)
        for text, routed in subjects
        for greeting in ("Show me", "Please find") * 5
    ]
    questions = spark.createDataFrame(
        [*rows, ("Show me", False)], "question string, is_routed boolean"
    )
    topics = (
        cluster_unrouted_questions(questions)
        .select("topic_terms", "topic_questions")
        .distinct()
    )
    assert_same_rows(topics, [("garage, parking", 10), ("lunch, menu", 10), ("", 1)])


def test_large_vocabulary_keeps_all_distinctive_terms(spark):
    rows = (
        [(f"subject{i}", False) for i in range(2500)]
        + [("staff list", True)] * 20_000
        + [(None, False)]
    )
    questions = spark.createDataFrame(rows, "question string, is_routed boolean")
    topics = cluster_unrouted_questions(questions, max_topics=4)
    assert Counter(
        (row.question is None, row.topic > 0) for row in topics.collect()
    ) == {(0, 1): 2500, (1, 0): 1}


def test_router_is_case_insensitive_and_always_predicts_known_skill(spark):
    training = spark.createDataFrame(
        [("count staff", "hr"), ("ขอ refund", "care")], "question string, skill string"
    )
    questions = spark.createDataFrame(
        [("STAFF?",), ("ขอ",), ("",), ("unseen",)], "question string"
    )
    predicted = dict(predict_skills(training, questions).collect())
    assert (predicted["STAFF?"], predicted["ขอ"]) == ("hr", "care")
    assert predicted[""] == predicted["unseen"] in ("hr", "care")
    single_class_predictions = predict_skills(
        training.filter("skill = 'hr'"), questions
    )
    assert {row.predicted_skill for row in single_class_predictions.collect()} == {"hr"}


def test_step_limit_prediction_requires_both_classes(spark):
    training = spark.createDataFrame(
        [("a", False), ("b", False)], "question string, hit_limit boolean"
    )
    assert predict_step_limit(training, training).collect() == []


def test_latency_prediction_ignores_outliers_and_handles_unseen_models(spark):
    inliers = [(i, "m", 10, 50 * i, 100 + 100 * i) for i in range(40)]
    training = spark.createDataFrame(
        [*inliers, (99, "m", 10, 1000, 90_000)], TIMED_CALLS_SCHEMA
    )
    calls = spark.createDataFrame(
        [(1, "m", 10, 500, 0), (2, "unseen", 10, 500, 0), (3, "m", 10, -900, 0)],
        TIMED_CALLS_SCHEMA,
    )
    predicted = [
        row.predicted_ms for row in sorted(predict_latency(training, calls).collect())
    ]
    assert predicted == pytest.approx([1100, 1100, 0], rel=0.01)


def test_join_based_answer_probabilities_match_reference(spark, odd):
    probabilities = answer_chance_by_tool(
        read_table(spark, odd.folder, "messages"), max_local_transitions=0
    )
    assert_same_rows(probabilities, step_by_step.answer_chance_by_tool(odd.tables))
