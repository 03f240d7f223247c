"""Skill queries: the catalog, routing prompts and routing results."""

from pyspark.sql import DataFrame, SparkSession

from tracelake.functions.text import WHITE_SPACE
from tracelake.jobs import agents as jobs
from tracelake.operators import skills
from tracelake.session import new_temp_path
from tracelake.sources.skill_folder import read_skill_folder, write_skill_folder
from tracelake.sources.tables import Source, read_table, read_tables


def scan_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the skill files to a temporary folder and scan it into a catalog of name, description and body."""
    return skills.scan_skills(
        read_skill_folder(spark, _write_temp_skill_folder(spark, data_dir))
    )


SCAN_SKILLS_SQL = rf"""
WITH files AS (
    SELECT path, split_part(path, '/', 1) AS folder,
           replace(replace(content, chr(13) || chr(10), chr(10)), chr(13), chr(10)) AS body,
           string_split(regexp_extract(body, '(?s)^---\n(.*?)\n---', 1), chr(10)) AS lines
    FROM skill_files WHERE regexp_full_match(path, '[^/]+/SKILL\.md')
), named AS (
    SELECT *, [trim(line[6:], '{WHITE_SPACE}') FOR line IN lines IF starts_with(line, 'name:')][1] AS declared,
           [trim(line[13:], '{WHITE_SPACE}') FOR line IN lines IF starts_with(line, 'description:')][1] AS described
    FROM files
)
SELECT coalesce(nullif(declared, ''), folder) AS name, row_number() OVER (ORDER BY min(folder)) AS skill_order,
       arg_max(path, folder) AS path, arg_max(coalesce(described, ''), folder) AS description,
       arg_max(body, folder) AS body
FROM named GROUP BY 1
"""


def skill_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each routing question with a prompt listing only skill names and descriptions."""
    skill_files, completions = read_tables(
        spark, data_dir, "skill_files", "completions"
    )
    return skills.with_routing_prompt(
        skills.build_skill_catalog(skill_files),
        skills.extract_routing_questions(completions),
    )


SKILL_INDEX_SQL = f"""
SELECT request_id, first(question ORDER BY completion_id) AS question,
       (SELECT concat_ws(
           chr(10), 'You are the company agent.', '', 'Available skills:',
           string_agg('- ' || name || ': ' || description, chr(10) ORDER BY skill_order),
           '', 'Choose one skill and begin with SKILL: <name>'
       ) FROM ({SCAN_SKILLS_SQL})) AS routing_prompt,
       30::BIGINT AS max_tokens
FROM completions WHERE purpose = 'route' GROUP BY request_id
"""


def extract_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the selected skill name from each routing response, without validating that the skill exists."""
    routes = skills.extract_routes(read_table(spark, data_dir, "completions"))
    return routes.select("completion_id", "request_id", "question", "route")


EXTRACT_ROUTES_SQL = f"""
SELECT DISTINCT completion_id, request_id, question,
       nullif(regexp_extract(answer, 'SKILL:[{WHITE_SPACE}]*([A-Za-z_]+)', 1), '') AS route
FROM completions WHERE purpose = 'route' AND error IS NULL
"""


def attach_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each routed question's system prompt directly from the `skill_files` table, without writing files."""
    catalog = skills.build_skill_catalog(read_table(spark, data_dir, "skill_files"))
    return skills.attach_skills(extract_routes(spark, data_dir), catalog)


ATTACH_SKILLS_SQL = f"""
SELECT completion_id, request_id, question, route,
       CASE WHEN route IS NULL THEN 'none' WHEN name IS NULL THEN 'unknown' ELSE 'loaded' END AS status,
       'You are the company agent.' || coalesce(chr(10) || chr(10) || '[Skill for this task]' || chr(10) || body, '')
           AS system_prompt
FROM ({EXTRACT_ROUTES_SQL}) LEFT JOIN ({SCAN_SKILLS_SQL}) ON route = name
"""


def route_questions_to_skills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read skills from a folder and write each question with a system prompt containing only its selected skill."""
    output_path = new_temp_path(spark, "routed-questions")
    skill_folder = _write_temp_skill_folder(spark, data_dir)
    return jobs.route_questions_to_skills(
        spark, Source(data_dir), output_path, skill_folder
    )


ROUTE_QUESTIONS_TO_SKILLS_SQL = ATTACH_SKILLS_SQL


def skill_routing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each skill's selection rate, whether it is routable, and the characters saved by on-demand loading."""
    catalog = skills.build_skill_catalog(read_table(spark, data_dir, "skill_files"))
    return skills.build_skill_routing_report(extract_routes(spark, data_dir), catalog)


SKILL_ROUTING_REPORT_SQL = f"""
WITH routes AS ({EXTRACT_ROUTES_SQL}), counted AS (
    SELECT name, length(body) AS body_chars, (SELECT count(*) FROM routes WHERE route = name) AS questions
    FROM ({SCAN_SKILLS_SQL})
)
SELECT name, regexp_full_match(name, '[A-Za-z_]+') AS routable, questions,
       questions / nullif((SELECT count(*) FROM routes), 0) AS share, body_chars,
       (questions * (sum(body_chars) OVER () - body_chars))::BIGINT AS chars_saved
FROM counted
"""


def _write_temp_skill_folder(spark: SparkSession, data_dir: str) -> str:
    folder = new_temp_path(spark, "skills")
    write_skill_folder(read_table(spark, data_dir, "skill_files"), folder)
    return folder
