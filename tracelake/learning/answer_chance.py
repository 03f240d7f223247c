"""Estimate the probability of an answer within k steps of each tool call, using a Markov chain over observed steps."""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, get, greatest, least, lit, struct, when

from tracelake.functions.messages import is_step, step_call_count
from tracelake.functions.text import null_to_empty
from tracelake.operators.turns import filter_dialogue, build_thread_slices, turn_is_open
from tracelake.plans.measures import previous
from tracelake.session import checkpoint, materialize

HORIZON = 30
# A chain with at most this many distinct transitions is solved in a single task. Larger chains use iterative joins.
MAX_LOCAL_TRANSITIONS = 200_000
ANSWER_PROBABILITY_SCHEMA = (
    "name string, steps_left bigint, visits bigint, chance double"
)


def count_step_transitions(messages: DataFrame) -> DataFrame:
    """Return the count `n` of transitions from state `source` to state `target` between consecutive steps of a turn.

    A step's state is the name of its first tool call. A null source marks the start of the turn and a null target
    marks its answer. Steps after the answer are ignored.
    """
    state = when(step_call_count() > 0, null_to_empty(get("tool_calls.name", 0)))
    slices = build_thread_slices(messages)
    steps = slices.distinct(filter_dialogue(messages).withColumn("target", state))
    with_previous_state = slices.within_groups().scan(
        steps, is_open=turn_is_open(), before=previous(struct("target"))
    )
    open_turn_steps = with_previous_state.where(is_step() & col("is_open"))
    return open_turn_steps.groupBy(col("before.target").alias("source"), "target").agg(
        count("*").alias("n")
    )


def answer_chance_by_tool(
    messages: DataFrame,
    horizon: int = HORIZON,
    max_local_transitions: int = MAX_LOCAL_TRANSITIONS,
) -> DataFrame:
    """Return the probability that an agent answers within k steps of calling each tool, for k from 1 to `horizon`."""
    transitions = checkpoint(count_step_transitions(messages))
    if transitions.count() > max_local_transitions:
        return _solve_with_joins(transitions, horizon)
    return transitions.groupBy().applyInPandas(
        lambda counts: _solve_in_memory(counts, horizon), ANSWER_PROBABILITY_SCHEMA
    )


def _solve_in_memory(transitions: pd.DataFrame, horizon: int) -> pd.DataFrame:
    visits = transitions.groupby("target")["n"].sum()
    tool_transitions = transitions.dropna(subset="source")
    source_idx = visits.index.get_indexer(tool_transitions["source"])
    target_idx = visits.index.get_indexer(tool_transitions["target"])
    transition_prob = tool_transitions["n"].to_numpy() / visits.to_numpy()[source_idx]
    answer_prob = np.zeros(len(visits))
    step_results = []
    for steps_left in range(1, horizon + 1):
        target_answer_prob = np.where(target_idx < 0, 1.0, answer_prob[target_idx])
        answer_prob = np.clip(
            np.bincount(source_idx, transition_prob * target_answer_prob, len(visits)),
            answer_prob,
            1.0,
        )
        columns = {
            "name": visits.index,
            "steps_left": steps_left,
            "visits": visits.to_numpy(),
            "chance": answer_prob,
        }
        step_results.append(pd.DataFrame(columns))
    return pd.concat(step_results)


def _solve_with_joins(transitions: DataFrame, horizon: int) -> DataFrame:
    visits = (
        transitions.groupBy(col("target").alias("name"))
        .agg(F.sum("n").alias("visits"))
        .dropna()
    )
    probabilities = visits.withColumn("chance", lit(0.0))
    step_results = []
    for steps_left in range(1, horizon + 1):
        target_answer_prob = when(col("target").isNull(), 1.0).otherwise(col("chance"))
        expected_answers = (
            transitions.join(
                probabilities.select(col("name").alias("target"), "chance"),
                "target",
                "left",
            )
            .groupBy(col("source").alias("name"))
            .agg(F.sum(col("n") * target_answer_prob).alias("answers"))
        )
        answer_prob = least(
            greatest(col("answers") / col("visits"), "chance"), lit(1.0)
        )
        probabilities = materialize(
            probabilities.join(expected_answers, "name", "left").select(
                "name", "visits", answer_prob.alias("chance")
            )
        )
        step_results.append(
            probabilities.select(
                "name",
                lit(steps_left).cast("long").alias("steps_left"),
                "visits",
                "chance",
            )
        )
    return reduce(DataFrame.unionByName, step_results)
