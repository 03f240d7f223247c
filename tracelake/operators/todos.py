"""Reconstruct the plans of planning agents from their write and update events.

A write replaces the whole plan, and an update sets one item's status. The final plan is therefore the latest write
plus each item's latest subsequent update: two aggregations, with no need to replay or sort a run's events.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    forall,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    transform,
    try_variant_get,
    when,
    zeroifnull,
    zip_with,
)

from tracelake.functions.messages import (
    PLAN_TOOLS,
    PLAN_WRITE_TOOL,
    arguments_text,
    is_answer,
    is_step,
)
from tracelake.functions.strict_json import (
    get_variant_array,
    is_integer_literal,
    parse_json_objects,
    string_at,
    get_variant_value,
)
from tracelake.functions.text import collect_in_order, null_to_empty
from tracelake.operators.calls import CALL_KEY, tool_calls, with_parsed_arguments
from tracelake.operators.turns import ANSWERED, INCOMPLETE, build_thread_slices
from tracelake.plans.measures import latest, previous, running_count
from tracelake.plans.slices import Slices

WRITE, UPDATE = "write", "update"
TODO, DOING, DONE = "todo", "doing", "done"
MAX_PLAN_STEPS = 30


def _normalize_item_no(idx: Column) -> Column:
    """Return the 1-based item number for an update. Models sometimes count from 0, so 0 maps to the first item."""
    return when(idx == 0, 1).otherwise(idx)


def _format_checklist_line(item_no: Column, task: Column, status: Column) -> Column:
    checkbox = when(status == DOING, "[~]").when(status == DONE, "[x]").otherwise("[ ]")
    return concat(
        checkbox, lit(" "), item_no.cast("string"), lit(". "), null_to_empty(task)
    )


def replay_todos(
    events: DataFrame, initial_plans: DataFrame | None = None
) -> DataFrame:
    """Return one row per item of each run's final plan. `initial_plans` holds the plan state before the events."""
    latest_writes = (
        events.filter(col("op") == WRITE)
        .groupBy("run_id")
        .agg(F.max("seq").alias("written"), max_by("items", "seq").alias("items"))
    )
    items = latest_writes.select(
        "run_id", "written", posexplode("items").alias("place", "task")
    ).select(
        "run_id",
        (col("place") + 1).cast("long").alias("idx"),
        "task",
        lit(TODO).alias("status"),
        "written",
    )
    if initial_plans is not None:
        items = items.unionByName(
            initial_plans.join(latest_writes, "run_id", "anti"),
            allowMissingColumns=True,
        )
    latest_updates = (
        events.filter((col("op") == UPDATE) & (col("idx") >= 0))
        .groupBy("run_id", _normalize_item_no(col("idx")).alias("idx"))
        .agg(F.max("seq").alias("updated"), max_by("status", "seq").alias("new_status"))
    )
    has_newer_update = coalesce(
        col("updated") > col("written"), col("updated").isNotNull()
    )
    status = when(has_newer_update, col("new_status")).otherwise(col("status"))
    return items.join(latest_updates, ["run_id", "idx"], "left").select(
        "run_id", "idx", "task", status.alias("status")
    )


def render_todos(events: DataFrame) -> DataFrame:
    """Render each run's final plan as checklist lines such as '[x] 2. Count staff'. An empty plan renders as ''."""
    status = col("status")
    line = _format_checklist_line(col("idx"), col("task"), status)
    return (
        replay_todos(events)
        .unionByName(events.select("run_id").distinct(), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            array_join(collect_in_order(line, "idx"), "\n").alias("checklist"),
            count("idx").alias("item_count"),
            count_if(status == DONE).alias("done_count"),
        )
    )


def plan_discipline_audit(events: DataFrame) -> DataFrame:
    """Count each run's updates that matched no item, used index 0 or skipped 'doing', and flag finished plans."""
    is_write = col("op") == WRITE
    is_update = col("op") == UPDATE
    slices = Slices.sample(events, ["run_id"], ["seq"], starts_group=is_write)
    distinct_events = slices.distinct(
        events.withColumn("size", zeroifnull(array_size("items")))
    )
    with_plan = slices.within_groups().scan(
        distinct_events,
        plan_seq=latest(when(is_write, col("seq"))),
        plan_size=latest(when(is_write, col("size"))),
    )
    item_no = _normalize_item_no(col("idx"))
    with_item = with_plan.withColumn(
        "item", when(is_update & item_no.between(1, col("plan_size")), item_no)
    )
    with_prev_status = slices.refine(with_item, "plan_seq", "item").scan(
        with_item, was=previous(null_to_empty(col("status")))
    )

    matches_item = col("item").isNotNull()
    prev_status = null_to_empty(col("was"))
    sets_done = matches_item & col("status").eqNullSafe(DONE)
    count_conditions = {
        "writes": is_write,
        "updates": is_update,
        "ignored_updates": is_update & ~matches_item,
        "shifted_updates": matches_item & (col("idx") == 0),
        "done_without_doing": sets_done & ~prev_status.isin(DOING, DONE),
    }
    done_items = count_if(sets_done) - count_if(matches_item & (prev_status == DONE))
    plans = with_prev_status.groupBy(
        *slices.within_groups().keys, "plan_seq", "plan_size"
    ).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        done_items.alias("done_items"),
    )
    is_finished = (col("plan_size") > 0) & (col("done_items") == col("plan_size"))
    return plans.groupBy("run_id").agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        max_by(is_finished, "plan_seq").eqNullSafe(True).alias("finished"),
    )


def extract_plan_calls(messages: DataFrame) -> DataFrame:
    """Extract plan tool calls with their `items`, `idx` and `status`. `accepted` is false if any has the wrong type."""
    fields = _event_fields(col("name"), col("arguments"), col("parsed"))
    return with_parsed_arguments(tool_calls(messages, *PLAN_TOOLS)).select(
        *CALL_KEY, "name", "arguments", *fields
    )


def parse_plan_events(calls: Column) -> Column:
    """Parse the plan calls in an array of tool calls into structs with the fields that `extract_plan_calls` adds."""
    plan_calls = F.filter(calls, lambda call: call["name"].isin(*PLAN_TOOLS))
    parsed_args = parse_json_objects(
        transform(plan_calls, lambda call: arguments_text(call["arguments"]))
    )
    return zip_with(
        plan_calls,
        parsed_args,
        lambda call, args: struct(
            *_event_fields(call["name"], call["arguments"], args)
        ),
    )


def render_checklist(events: Column) -> Column:
    """Apply one conversation's events from `parse_plan_events` to an empty plan and render it as checklist text."""

    def apply_event(plan: Column, event: Column) -> Column:
        def update_item(item: Column, index: Column) -> Column:
            is_target = index + 1 == _normalize_item_no(event["idx"])
            return when(is_target, item.withField("status", event["status"])).otherwise(
                item
            )

        tasks = coalesce(event["items"], array())
        replacement_plan = transform(
            tasks, lambda task: struct(task.alias("task"), lit(TODO).alias("status"))
        )
        next_plan = when(event["op"] == WRITE, replacement_plan).otherwise(
            transform(plan, update_item)
        )
        return when(event["accepted"], next_plan).otherwise(plan)

    plan = aggregate(
        events, array().cast("array<struct<task: string, status: string>>"), apply_event
    )
    return array_join(
        transform(
            plan,
            lambda item, index: _format_checklist_line(
                index + 1, item["task"], item["status"]
            ),
        ),
        "\n",
    )


def _event_fields(name: Column, arguments: Column, parsed_args: Column) -> list[Column]:
    items = transform(
        get_variant_array(parsed_args, "$.items"), lambda item: string_at(item)
    )
    index = get_variant_value(parsed_args, "$.index")
    status = string_at(parsed_args, "$.status")
    items_valid = get_variant_value(parsed_args, "$.items").isNull() | forall(
        items, lambda item: item.isNotNull()
    )
    index_valid = index.isNull() | is_integer_literal(index, arguments, lit("index"))
    status_valid = (
        get_variant_value(parsed_args, "$.status").isNull() | status.isNotNull()
    )
    is_write = name == PLAN_WRITE_TOOL
    is_valid = when(is_write, items_valid).otherwise(index_valid & status_valid)
    return [
        (parsed_args.isNotNull() & is_valid).eqNullSafe(True).alias("accepted"),
        when(is_write, WRITE).otherwise(UPDATE).alias("op"),
        items.alias("items"),
        try_variant_get(index, "$", "bigint").alias("idx"),
        status.alias("status"),
    ]


def to_plan_events(calls: DataFrame) -> DataFrame:
    """Convert `extract_plan_calls` output to a plan event log with one run per thread. Rejected calls become no-ops."""
    return calls.select(
        col("thread_id").alias("run_id"),
        struct("seq", "call_pos").alias("seq"),
        when(col("accepted"), col("op")).alias("op"),
        "items",
        "idx",
        "status",
    )


def summarize_planned_runs(
    messages: DataFrame, calls: DataFrame, max_steps: int = MAX_PLAN_STEPS
) -> DataFrame:
    """Summarize each thread from `extract_plan_calls`: final checklist, answer and whether the step cap forced it."""
    checklists = render_todos(to_plan_events(calls)).withColumnRenamed(
        "run_id", "thread_id"
    )
    runs = calls.groupBy("thread_id").agg(
        count_if(~col("accepted")).alias("rejected_calls")
    )

    slices = build_thread_slices(messages)
    answer = when(is_answer(), struct("content"))
    steps = slices.distinct(
        messages.filter(is_step()).select("thread_id", "seq", answer.alias("answer"))
    )
    answer_step = when(col("answer").isNotNull(), col("step"))
    run_results = (
        slices.scan(slices.attach(steps, runs, "inner"), step=running_count())
        .groupBy("thread_id", "rejected_calls")
        .agg(
            count("*").alias("steps"),
            F.min(answer_step).alias("answer_step"),
            min_by("answer.content", answer_step).alias("answer"),
        )
    )
    outcome = when(col("answer_step").isNull(), INCOMPLETE).when(
        col("answer_step") <= max_steps, ANSWERED
    )
    return checklists.join(run_results, "thread_id").select(
        *checklists.columns,
        "rejected_calls",
        "steps",
        outcome.otherwise("forced_answer").alias("outcome"),
        "answer",
    )
