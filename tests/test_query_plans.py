"""Check the physical plans of the main queries for performance regressions."""

import re

import pytest

from tracelake.cli import get_query_functions


@pytest.fixture
def plan_of(sample, capsys):
    def explain(name: str) -> str:
        get_query_functions()[name](sample.spark, sample.folder).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "label_steps",
        "run_outcomes",
        "chat_responses",
        "pair_tool_results",
        "query_repair_report",
        "repeated_call_loops",
        "render_transcripts",
        "compaction_plan",
        "plan_discipline_audit",
        "server_outages",
        "tool_catalog_changes",
        "decode_rpc",
    ],
)
def test_plan_has_one_shuffle_and_no_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert plan.count(") Exchange") == 1
    assert not any(
        node in plan for node in ("Python", "Arrow", "CartesianProduct", "NestedLoop")
    )


@pytest.mark.parametrize(
    "name, dealt_by",
    [
        ("label_steps", ["_slice"]),
        ("run_outcomes", ["_slice"]),
        ("pair_tool_results", ["_slice"]),
        ("chat_responses", ["_slice", "response_no"]),
    ],
)
def test_sliced_plans_never_partition_by_thread_id_alone(
    data_sets, capsys, name, dealt_by
):
    get_query_functions()[name](
        data_sets["endless"].spark, data_sets["sample"].folder
    ).explain("formatted")
    plan = capsys.readouterr().out
    assert plan.count(") Exchange") == len(dealt_by)
    assert (
        re.findall(r"Arguments: hashpartitioning\(thread_id#\d+, (_slice|\w+)", plan)
        == dealt_by
    )
    assert not any(
        node in plan
        for node in (
            "Python",
            "Arrow",
            "CartesianProduct",
            "NestedLoop",
            "SortMergeJoin",
        )
    )


@pytest.mark.parametrize(
    "name", ["explode_tool_calls", "run_tools", "decode_rpc", "tool_result_text"]
)
def test_deduplication_avoids_sort_aggregate(plan_of, name):
    assert "SortAggregate" not in plan_of(name)


def test_filters_are_pushed_down(plan_of):
    assert "EqualTo(status,active), EqualTo(department,Engineering)" in plan_of(
        "employee_roster"
    )


@pytest.mark.parametrize(
    "name",
    [
        "label_steps",
        "compaction_plan",
        "tool_paths",
        "turn_token_usage",
        "memory_stats",
    ],
)
def test_unused_content_column_is_pruned(plan_of, name):
    assert "content:string" not in plan_of(name)


@pytest.mark.parametrize(
    "name",
    ["tool_result_text", "tool_owners", "sql_dialect_audit", "screen_expressions"],
)
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("parseJson") == 1


def test_top_k_per_group_applies_partial_limit_before_shuffle(plan_of):
    assert "row_number(), 3, Partial" in plan_of("top_employees_per_department")
