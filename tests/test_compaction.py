"""Tests for compaction with custom policies, custom summarizers and threads that span many pages."""

import zlib

import pytest

from tests import step_by_step
from tests.support import assert_same_rows, create_dataframe, message
from tracelake.offline import create_offline_model, strict_echo
from tracelake.operators import summarisers
from tracelake.operators.compaction import compact_history, summarize_history
from tracelake.operators.compaction_plan import compaction_plan
from tracelake.operators.summarisers import ModelSummariser
from tracelake.sources.tables import read_table


def make_conversation(length: int) -> list[dict]:
    """Build a synthetic conversation of alternating user and assistant messages."""
    return [
        message(seq, "user" if seq % 2 else "assistant", f"fact{seq}")
        for seq in range(1, length + 1)
    ]


@pytest.mark.parametrize("threshold, keep", [(12, 4), (3, 1), (20, 9)])
def test_plan_built_from_page_tree_matches_reference(odd, threshold, keep):
    plan_df = compaction_plan(
        read_table(odd.spark, odd.folder, "messages"),
        threshold,
        keep,
        page_messages=5,
        fan_out=6,
    )
    assert_same_rows(
        plan_df,
        step_by_step.compaction_plan(odd.tables, threshold=threshold, keep=keep),
    )


def test_custom_summarizer_receives_exact_transcripts(odd, monkeypatch):
    def checksum(transcript: str) -> str:
        return str(zlib.crc32(transcript.encode()))

    monkeypatch.setattr(summarisers, "RELAY_LENGTH", 30)
    history_df = compact_history(
        read_table(odd.spark, odd.folder, "messages"), checksum, threshold=7, keep=2
    )
    expected = step_by_step.compact_history(
        odd.tables, summarize=checksum, threshold=7, keep=2
    )
    assert_same_rows(history_df.drop("tool_calls"), expected)


def test_message_at_threshold_triggers_compaction_only_if_it_is_an_answer(spark):
    mid_turn_messages = [
        row | {"thread_id": "mid-turn"}
        for row in [*make_conversation(11), message(12, "tool", "result")]
    ]
    plan_df = compaction_plan(
        create_dataframe(spark, "messages", make_conversation(12) + mid_turn_messages)
    )
    assert_same_rows(plan_df, [("t", 1, 12, 12, 8, 8, False)])


@pytest.mark.parametrize("threshold, keep", [(12, 0), (5, 4)])
def test_rejects_policies_that_cannot_shrink_history(spark, threshold, keep):
    with pytest.raises(ValueError, match="keep"):
        compact_history(
            create_dataframe(spark, "messages", make_conversation(2)),
            threshold=threshold,
            keep=keep,
        )


def test_lossy_summarizer_matches_sequential_reference_over_hundreds_of_compactions(
    spark, monkeypatch
):
    def checksum(transcript: str) -> str:
        return str(zlib.crc32(transcript.encode()))

    monkeypatch.setattr(summarisers, "RELAY_LENGTH", 250)
    summaries_df = summarize_history(
        create_dataframe(spark, "messages", make_conversation(5000)), checksum
    )
    expected = step_by_step.simulate_compaction(make_conversation(5000), checksum)[1]
    assert len(expected) > 600
    assert_same_rows(
        summaries_df, [("t", compaction[0], compaction[-1]) for compaction in expected]
    )


@pytest.mark.parametrize("query", ["summarize_history"])
def test_each_compaction_summary_is_one_short_paragraph(data, query):
    rows = data.result(query)
    assert_same_rows(
        [row[:2] for row in rows],
        [row[:2] for row in step_by_step.compaction_plan(data.tables)],
    )
    assert all(
        "\n" not in row.summary and len(row.summary.split()) <= 300 for row in rows
    )


def test_summarizer_raises_on_model_failure_to_avoid_losing_history():
    with pytest.raises(RuntimeError, match="blank message"):
        ModelSummariser(create_offline_model(strict_echo))(" ")
