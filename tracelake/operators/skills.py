"""Skills: Markdown instructions that are listed briefly in a routing prompt and loaded in full only when selected."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    max_by,
    min_by,
    nullif,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    try_divide,
    when,
    zeroifnull,
)

from tracelake.functions.text import collect_in_order, strip
from tracelake.operators.inference import (
    Model,
    build_chat_message,
    complete,
    build_request_json,
    spread,
)
from tracelake.plans.joins import skew_aware_join
from tracelake.plans.slices import with_row_number
from tracelake.session import checkpoint
from tracelake.sources.skill_folder import SKILL_FILE

BASE_PROMPT = "You are the company agent."
INDEX_HEADING = "Available skills:"
INDEX_INSTRUCTION = "Choose one skill and begin with SKILL: <name>"
SKILL_HEADING = "[Skill for this task]"
ROUTING_MAX_TOKENS = 30

# In a routing reply, the skill name follows `SKILL:`. Any character outside this pattern, even a digit, ends the name.
ROUTABLE_NAME_PATTERN = "[A-Za-z_]+"
_ROUTE_PATTERN = rf"SKILL:\p{{IsWhite_Space}}*+({ROUTABLE_NAME_PATTERN})"
_FRONT_MATTER_PATTERN = r"(?s)\A---\n(.*?)\n---"


def build_skill_catalog(files: DataFrame) -> DataFrame:
    """Build one row per skill from the FOLDER/SKILL.md entries in `files` (`path` and `content`).

    The name and description come from the front matter; the name defaults to the folder name. For duplicate skill
    names, `first_folder` determines the sort order and the last folder provides the content.
    """

    def get_front_matter_field(key: str) -> Column:
        return strip(regexp_extract("front_matter", rf"(?:\A|\n){key}:([^\n]*)", 1))

    folder = substring_index("path", "/", 1)
    return (
        files.filter(
            (folder != "") & (col("path") == concat(folder, lit(f"/{SKILL_FILE}")))
        )
        .select(
            "path",
            folder.alias("folder"),
            regexp_replace("content", "\r\n?", "\n").alias("body"),
        )
        .withColumn("front_matter", regexp_extract("body", _FRONT_MATTER_PATTERN, 1))
        .withColumn(
            "name", coalesce(nullif(get_front_matter_field("name"), lit("")), "folder")
        )
        .groupBy("name")
        .agg(
            F.min("folder").alias("first_folder"),
            max_by(
                struct(
                    "path",
                    get_front_matter_field("description").alias("description"),
                    "body",
                ),
                "folder",
            ).alias("last"),
        )
        .select("name", "first_folder", "last.*")
    )


def scan_skills(files: DataFrame) -> DataFrame:
    """Return the skill catalog with `skill_order`, each skill's position in the routing prompt."""
    numbered = with_row_number(
        build_skill_catalog(files), "skill_order", ["first_folder"]
    )
    return numbered.select("name", "skill_order", "path", "description", "body")


def extract_routing_questions(completions: DataFrame) -> DataFrame:
    """Return one row per skill routing request, with its question."""
    routing_completions = completions.filter(col("purpose") == "route")
    return routing_completions.groupBy("request_id").agg(
        min_by("question", "completion_id").alias("question")
    )


def with_routing_prompt(
    skills: DataFrame, questions: DataFrame, base_prompt: str = BASE_PROMPT
) -> DataFrame:
    """Add a routing prompt to each question, listing only the skills' names and descriptions."""
    skill_line = concat(lit("- "), "name", lit(": "), "description")
    prompt_lines = concat(
        lit([base_prompt, "", INDEX_HEADING]),
        collect_in_order(skill_line, "first_folder"),
        lit(["", INDEX_INSTRUCTION]),
    )
    prompt = skills.agg(array_join(prompt_lines, "\n")).scalar()
    return questions.withColumns(
        {"routing_prompt": prompt, "max_tokens": lit(ROUTING_MAX_TOKENS).cast("long")}
    )


def extract_routes(completions: DataFrame) -> DataFrame:
    """Extract the selected skill name from each successful routing reply as `route`, or null if there is none."""
    replies = completions.filter((col("purpose") == "route") & col("error").isNull())
    routes = replies.select(
        "completion_id",
        "request_id",
        "called_at",
        "question",
        _parse_route().alias("route"),
    )
    return routes.distinct()


def attach_skills(
    routes: DataFrame,
    skills: DataFrame,
    base_prompt: str = BASE_PROMPT,
    key: str = "request_id",
) -> DataFrame:
    """Add each route's `status` (loaded, unknown or none) and a `system_prompt` with only the selected skill."""
    skill_bodies = skills.select(col("name").alias("route"), "body")
    status = (
        when(col("route").isNull(), "none")
        .when(col("body").isNull(), "unknown")
        .otherwise("loaded")
    )
    prompt = concat_ws(f"\n\n{SKILL_HEADING}\n", lit(base_prompt), "body")
    joined = skew_aware_join(routes, skill_bodies, ["route"], [key])
    return joined.select(
        *routes.columns, status.alias("status"), prompt.alias("system_prompt")
    )


def choose_skills(
    questions: DataFrame,
    skills: DataFrame,
    model: Model,
    base_prompt: str = BASE_PROMPT,
    key: str = "request_id",
) -> DataFrame:
    """Call the model to select a skill for each row's `question`, and add the columns from `attach_skills`.

    `key` names the column that identifies a row. An optional `recorded_route` column supplies a reply to replay.
    """
    messages = array(
        build_chat_message("system", col("routing_prompt")),
        build_chat_message("user", col("question")),
    )
    request = build_request_json(
        model.name, messages, options={"max_tokens": ROUTING_MAX_TOKENS}
    )
    prompts = with_routing_prompt(skills, spread(questions, key), base_prompt)
    recorded = col("recorded_route") if "recorded_route" in questions.columns else None
    replies = complete(prompts, model, col(key), request, recorded=recorded)
    routes = checkpoint(
        replies.select(*questions.columns, _parse_route().alias("route"))
    )
    return attach_skills(routes, skills, base_prompt, key)


def build_skill_routing_report(routes: DataFrame, skills: DataFrame) -> DataFrame:
    """Report whether each skill is routable, its selection count and the characters saved by omitting other skills."""
    route_counts = routes.groupBy(col("route").alias("name")).agg(
        count("*").alias("questions")
    )
    skill_sizes = skills.select("name", length("body").cast("long").alias("body_chars"))
    total_questions = route_counts.agg(F.sum("questions")).scalar()
    total_chars = skill_sizes.agg(F.sum("body_chars")).scalar()
    question_count = zeroifnull("questions")
    return skill_sizes.join(route_counts, "name", "left").select(
        "name",
        col("name").rlike(rf"\A{ROUTABLE_NAME_PATTERN}\z").alias("routable"),
        question_count.alias("questions"),
        try_divide(question_count, total_questions).alias("share"),
        "body_chars",
        (question_count * (total_chars - col("body_chars"))).alias("chars_saved"),
    )


def _parse_route() -> Column:
    return nullif(regexp_extract("answer", _ROUTE_PATTERN, 1), lit(""))
