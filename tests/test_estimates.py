"""Tests that sketch-based estimates stay within their stated error bounds."""

import math
from collections import Counter, defaultdict

import pytest

from tests.step_by_step import (
    get_typed_value,
    get_tool_calls,
    distinct,
    parse_strict_json,
)


@pytest.mark.parametrize("query", ["approx_latency_percentiles"])
def test_latency_percentile_rank_error_is_within_half_a_percent(data, query):
    latencies = defaultdict(list)
    for row in distinct(data.tables["completions"], "completion_id"):
        if row["error"] is None and row["elapsed_ms"] is not None:
            latencies[row["model"], row["purpose"]].append(row["elapsed_ms"])
    rows = data.result(query)
    assert {(row.model, row.purpose): row.calls for row in rows} == {
        key: len(latencies[key]) for key in latencies
    }
    for row in rows:
        values = sorted(latencies[row.model, row.purpose])
        for quantile, estimate in (
            (0.5, row.p50_ms),
            (0.95, row.p95_ms),
            (0.99, row.p99_ms),
        ):
            min_rank = math.floor((quantile - 0.005) * row.calls)
            max_rank = math.ceil((quantile + 0.005) * row.calls)
            assert (
                values[max(min_rank, 1) - 1]
                <= estimate
                <= values[min(max_rank, row.calls) - 1]
            )


@pytest.mark.parametrize("query", ["approx_active_threads"])
def test_active_thread_counts_are_within_five_percent(data, query):
    threads_by_day = defaultdict(list)
    for row in distinct(data.tables["messages"], "thread_id", "seq"):
        if row["role"] == "user":
            threads_by_day[row["ts"].date()].append(row["thread_id"])
    rows = data.result(query)
    assert {row.day: row.questions for row in rows} == {
        day: len(threads_by_day[day]) for day in threads_by_day
    }
    for row in rows:
        weekly_threads = {
            thread_id
            for day in threads_by_day
            if 0 <= (row.day - day).days < 7
            for thread_id in threads_by_day[day]
        }
        assert row.threads_day == pytest.approx(
            len(set(threads_by_day[row.day])), rel=0.05
        )
        assert row.threads_week == pytest.approx(len(weekly_threads), rel=0.05)


@pytest.mark.parametrize("query", ["approx_frequent_queries"])
def test_finds_all_frequent_queries_and_excludes_rare_ones(data, query):
    calls = [
        call
        for row in distinct(data.tables["messages"], "thread_id", "seq")
        for call in get_tool_calls(row)
    ]
    query_texts = [
        get_typed_value(parse_strict_json(call["arguments"]), str, "query")
        for call in calls
        if call["name"] == "execute_query_tool"
    ]
    counts = Counter(
        b" ".join(text.encode().lower().split()).decode()
        for text in query_texts
        if text is not None
    )
    total, rows = counts.total(), data.result(query)
    assert {text for text in counts if counts[text] >= 0.01 * total} <= {
        row.query for row in rows
    }
    for row in rows:
        assert counts[row.query] >= 0.005 * total
        assert (row.calls, row.total_calls) == (
            pytest.approx(counts[row.query], abs=0.005 * total),
            total,
        )
