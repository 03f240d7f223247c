"""Jobs that run agents over tables of questions or report on logged runs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    get_json_object,
    isnull,
    length,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
)

from tracelake.functions.messages import QUERY_TOOL, is_question
from tracelake.operators import agent, registry, skills, todos
from tracelake.operators.chat import (
    MEMORY_SCHEMA,
    ChatAgent,
    build_initial_memories,
    serve_threads,
)
from tracelake.operators.database_tools import ANALYST_PROMPT, DatabaseTools
from tracelake.operators.inference import Model
from tracelake.operators.local_tools import BUILT_IN_TOOLS, Tool
from tracelake.operators.memory import build_system_prompts
from tracelake.operators.summarisers import Summariser
from tracelake.operators.threads import parse_requests, request_id_bucket
from tracelake.operators.toolboxes import (
    CLOSING_PROMPT,
    PLAN_RULES,
    build_remote_toolbox,
    with_plan_tools,
)
from tracelake.operators.turns import ANSWERED, MAX_STEPS, build_turn_facts
from tracelake.plans.joins import skew_aware_join
from tracelake.session import checkpoint, run_concurrently
from tracelake.sources.skill_folder import read_skill_folder
from tracelake.sources.stored import AppendTable, UpsertTable
from tracelake.sources.tables import Source, publish

# Outcome of a run that produces an answer without any successful query or report.
UNSUPPORTED = "unsupported"
FOLLOW_UP_SCHEMA = (
    "request_id bigint, thread_id string, outcome string, answer string, result_rows bigint, tools_used string, "
    "context_messages bigint, context_chars bigint, had_summary boolean, compacted boolean, history_size bigint, "
    "result_id string"
)
TURN_KEY = ["thread_id", "turn_no"]


def run_local_agents(
    spark: SparkSession,
    source: Source,
    target: str,
    model: Model | None = None,
    tools: Sequence[Tool] = BUILT_IN_TOOLS,
    max_steps: int = agent.MAX_LOCAL_STEPS,
) -> DataFrame:
    """Run the agent loop with local tools for every question in the message log, and summarize each run.

    Responses come from `model`, or are replayed from the log if no model is given. Conversations are written to
    `target`/conversations.
    """
    messages = source.read(spark, "messages")
    if model is None:
        conversations = agent.replay_agent(messages, tools, max_steps)
    else:
        questions = checkpoint(
            build_turn_facts(messages).select(
                *TURN_KEY, "question", col("asked_at").alias("ts")
            )
        )
        conversations = agent.run_agent(
            questions, TURN_KEY, model, agent.Toolbox.of(tools), max_steps
        )
    return agent.summarize_runs(
        publish(conversations, f"{target}/conversations"), TURN_KEY, max_steps
    )


def report_planned_runs(
    spark: SparkSession,
    source: Source,
    target: str,
    max_steps: int = todos.MAX_PLAN_STEPS,
) -> DataFrame:
    """Write each planning run's todo list and answer to `target`/runs, and invalid calls to `target`/quarantine."""
    messages = source.read(spark, "messages")
    calls = checkpoint(todos.extract_plan_calls(messages))
    rejected_calls = calls.filter(~col("accepted")).select(
        "thread_id", "seq", "call_pos", "name", "arguments"
    )
    runs, _ = run_concurrently(
        spark,
        [
            lambda: publish(
                todos.summarize_planned_runs(messages, calls, max_steps),
                f"{target}/runs",
            ),
            lambda: publish(rejected_calls, f"{target}/quarantine"),
        ],
    )
    return runs


def route_questions_to_skills(
    spark: SparkSession,
    source: Source,
    target: str,
    skill_folder: str,
    base_prompt: str = skills.BASE_PROMPT,
) -> DataFrame:
    """Write each routed question to `target`/prompts with a system prompt that includes only the selected skill."""
    catalog = skills.build_skill_catalog(read_skill_folder(spark, skill_folder))
    routes = skills.extract_routes(source.read(spark, "completions")).drop("called_at")
    return publish(
        skills.attach_skills(routes, catalog, base_prompt), f"{target}/prompts"
    )


def answer_database_questions(
    spark: SparkSession,
    source: Source,
    target: str,
    model: Model,
    system_prompt: str = ANALYST_PROMPT,
    max_steps: int | None = None,
    skill_folder: str | None = None,
    plan: bool = False,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Answer every valid chat request from the business tables, using a model to generate and fix SQL queries.

    With `skill_folder`, the model first selects a skill for its prompt. With `plan`, it also gets the plan tools,
    a default limit of 30 steps instead of 8, and a final request that forces an answer at the limit. `requests`
    overrides the source's chat requests.

    Writes conversations to `target`/conversations, full result sets to `target`/results and invalid requests to
    `target`/quarantine. Returns one row per request with its question, the last query sent, the ID and row count of
    the last query or report result, the run's counts and outcome, and the answer. An answer without any such result
    has the outcome 'unsupported'.
    """
    questions = _requests_to_questions(
        _validate_requests(spark, source, target, requests)
    )
    toolbox = DatabaseTools(spark, source.analyst_tables, f"{target}/results").toolbox
    prompt, closing_prompt = system_prompt, None
    if plan:
        toolbox = with_plan_tools(toolbox)
        prompt = f"{prompt}\n\n{PLAN_RULES}"
        closing_prompt = CLOSING_PROMPT
    if skill_folder:
        catalog = skills.build_skill_catalog(read_skill_folder(spark, skill_folder))
        questions = skills.choose_skills(questions, catalog, model, prompt)
        prompt = col("system_prompt")
    max_steps = max_steps or (todos.MAX_PLAN_STEPS if plan else MAX_STEPS)
    runs = agent.run_agent(
        questions, ["request_id"], model, toolbox, max_steps, prompt, closing_prompt
    )

    def last_non_null(value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), struct("step", "slot")))

    query_call = try_element_at(
        F.filter("tool_calls", lambda call: call["name"] == QUERY_TOOL), lit(-1)
    )
    derived_columns = {
        "question": when(is_question() & (col("step") == 0), col("content")),
        "query": get_json_object(query_call["arguments"], "$.query"),
    }
    summaries = agent.summarize_runs(
        publish(runs, f"{target}/conversations").withColumns(derived_columns),
        ["request_id"],
        max_steps,
        F.max("question").alias("question"),
        last_non_null(col("query")).alias("last_query"),
        *(
            last_non_null(col(name)).alias(name)
            for name in ("result_id", "result_rows")
        ),
    )
    return summaries.withColumn("outcome", _flag_unsupported_answers())


def answer_follow_up_questions(
    spark: SparkSession,
    source: Source,
    target: str,
    model: Model,
    toolbox: agent.Toolbox | None = None,
    summarize: Summariser | None = None,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Process each thread's pending chat requests in order, and return all responses written so far.

    At every step the model receives all of the thread's notes, its summary and its remaining history, which is
    compacted after answers. The default tools and their outcomes match `answer_database_questions`. Thread memory is
    initialized from the message log and persisted to `target`/memory, from which later runs resume. Each request gets
    exactly one row in `target`/responses, or is written to `target`/quarantine if it is invalid.
    """
    toolbox = (
        toolbox
        or DatabaseTools(spark, source.analyst_tables, f"{target}/results").toolbox
    )
    chat_agent = ChatAgent(model, toolbox, summarize)
    responses_table = AppendTable(
        spark, f"{target}/responses", FOLLOW_UP_SCHEMA, [request_id_bucket()]
    )
    memory_table = UpsertTable(spark, f"{target}/memory", MEMORY_SCHEMA, ["thread_id"])
    batch_id = responses_table.next_batch()
    valid_requests = _validate_requests(spark, source, target, requests)
    pending_requests = checkpoint(
        valid_requests.join(
            responses_table.read_matching(valid_requests, ["request_id"]),
            "request_id",
            "anti",
        )
    )

    stored_memories = memory_table.read_keys(pending_requests, before=batch_id)
    new_threads = (
        pending_requests.select("thread_id")
        .distinct()
        .join(stored_memories, "thread_id", "anti")
    )
    messages = source.read(spark, "messages")
    history = checkpoint(
        skew_aware_join(messages, new_threads, ["thread_id"], ["seq"], "semi").select(
            *messages.columns
        )
    )
    prompts = build_system_prompts(
        source.read(spark, "memory_notes"), chat_agent.system_prompt
    )
    memories = stored_memories.unionByName(
        build_initial_memories(history, chat_agent)
    ).join(prompts, "thread_id", "full")

    turns, memories = serve_threads(pending_requests, memories, chat_agent)
    if "result_id" in toolbox.details:
        turns = turns.withColumn("outcome", _flag_unsupported_answers())
    memory_table.write(memories, batch_id)
    responses_table.write(
        turns.withColumn("tools_used", array_join("tools_used", ",")), batch_id
    )
    return responses_table.read()


def run_skill_agents(
    spark: SparkSession,
    source: Source,
    target: str,
    skill_folder: str,
    model: Model,
    servers: Model,
    max_steps: int = MAX_STEPS,
    questions: DataFrame | None = None,
    keys: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Have the model select a skill for each question, then answer it with that skill and the servers' tools.

    `questions` must contain `question`, `ts` and the non-null `keys`, the first of which must be unique. It defaults
    to the source's valid chat requests. A run falls back to the base prompt if no known skill is selected. Writes
    conversations to `target`/conversations and one row per run (skill, counts, servers, answer) to `target`/answers.
    """
    catalog = checkpoint(
        skills.build_skill_catalog(read_skill_folder(spark, skill_folder))
    )
    toolbox = _load_registry_tools(spark, source, servers)
    questions = (
        _requests_to_questions(_validate_requests(spark, source, target))
        if questions is None
        else questions
    )
    routed_questions = skills.choose_skills(questions, catalog, model, key=keys[0])
    runs = agent.run_agent(
        routed_questions, keys, model, toolbox, max_steps, col("system_prompt")
    )
    summaries = agent.summarize_runs(
        publish(runs, f"{target}/conversations").withColumn("chars", length("content")),
        keys,
        max_steps,
        array_join(sort_array(collect_set("server")), ",").alias("servers"),
        F.sum("chars").alias("conversation_chars"),
    )
    selected_skills = routed_questions.select(
        *keys, when(col("status") == "loaded", col("route")).alias("skill")
    )
    summary_columns = (
        "steps",
        "calls",
        "failed_calls",
        "servers",
        "conversation_chars",
        "outcome",
        "answer",
    )
    return publish(
        selected_skills.join(summaries.select(*keys, *summary_columns), list(keys)),
        f"{target}/answers",
    )


def run_planning_agents(
    spark: SparkSession,
    source: Source,
    target: str,
    model: Model,
    servers: Model,
    system_prompt: str = PLAN_RULES,
    closing_prompt: str = CLOSING_PROMPT,
    max_steps: int = todos.MAX_PLAN_STEPS,
    questions: DataFrame | None = None,
    key: str = "request_id",
) -> DataFrame:
    """Run an agent that maintains a todo list and uses the servers' tools, forcing a summary at the step limit.

    `questions` must contain `question`, `ts` and a unique `key`. It defaults to the source's valid chat requests. Each
    run's final plan is written to `target`/plans. Its messages, numbered by `pos` and including their tool calls, are
    written to `target`/conversations and returned.
    """
    toolbox = with_plan_tools(_load_registry_tools(spark, source, servers))
    questions = (
        _requests_to_questions(_validate_requests(spark, source, target))
        if questions is None
        else questions
    )
    runs = agent.run_agent(
        questions, [key], model, toolbox, max_steps, system_prompt, closing_prompt
    )
    pos = (
        row_number().over(Window.partitionBy(key).orderBy("step", "slot")).cast("long")
    )
    conversations = publish(runs.withColumn("pos", pos), f"{target}/conversations")
    message_log = conversations.selectExpr(
        f"{key} AS thread_id", "pos AS seq", "NULL AS ts", "role", "tool_calls"
    )
    plans = todos.replay_todos(
        todos.to_plan_events(todos.extract_plan_calls(message_log))
    )
    publish(plans.withColumnRenamed("run_id", key), f"{target}/plans")
    return conversations


def _validate_requests(
    spark: SparkSession, source: Source, target: str, requests: DataFrame | None = None
) -> DataFrame:
    parsed = checkpoint(
        parse_requests(
            source.read(spark, "chat_requests") if requests is None else requests
        )
    )
    publish(parsed.filter(col("reason").isNotNull()), f"{target}/quarantine")
    return parsed.filter(col("reason").isNull()).drop("body", "reason")


def _requests_to_questions(requests: DataFrame) -> DataFrame:
    return requests.withColumnsRenamed({"message": "question", "received_at": "ts"})


def _load_registry_tools(
    spark: SparkSession, source: Source, servers: Model
) -> agent.Toolbox:
    return build_remote_toolbox(
        registry.get_available_tools(source.read(spark, "rpc_responses")),
        servers,
        check_arguments=False,
    )


def _flag_unsupported_answers() -> Column:
    return when(
        (col("outcome") == ANSWERED) & isnull("result_id"), UNSUPPORTED
    ).otherwise(col("outcome"))
