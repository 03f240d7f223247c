"""Planning agent queries: final checklists, current plan state and compliance with planning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tracelake.jobs.agents import report_planned_runs
from tracelake.operators import todos
from tracelake.session import new_temp_path, prepare_session
from tracelake.sources.tables import Source, read_table
from tracelake.streaming.replay import replay
from tracelake.streaming.threads import PlanStream


def replay_todos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each run's final plan items from its write and update events."""
    return todos.replay_todos(read_table(spark, data_dir, "todo_events"))


REPLAY_TODOS_SQL = """
WITH last_writes AS (
    FROM todo_events WHERE op = 'write' QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY seq DESC) = 1
), planned AS (
    SELECT run_id, seq, generate_subscripts(items, 1) AS idx, unnest(items) AS task FROM last_writes
)
SELECT p.run_id, p.idx, task, if(u.seq IS NULL, 'todo', u.status) AS status
FROM planned p LEFT JOIN todo_events u
    ON u.op = 'update' AND u.run_id = p.run_id AND u.seq > p.seq AND if(u.idx = 0, 1, u.idx) = p.idx
QUALIFY row_number() OVER (PARTITION BY p.run_id, p.idx ORDER BY u.seq DESC) = 1
"""


def stream_todos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream todo events and maintain each run's current plan. Output matches `replay_todos`."""
    job = PlanStream(spark, new_temp_path(spark, "plans"))
    return replay(job, Source(data_dir), "todo_events", order_by=col("seq"))


STREAM_TODOS_SQL = REPLAY_TODOS_SQL


def render_todos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each run's final plan as checklist text."""
    return todos.render_todos(read_table(spark, data_dir, "todo_events"))


RENDER_TODOS_SQL = f"""
SELECT run_id,
       coalesce(string_agg(
           CASE status WHEN 'doing' THEN '[~] ' WHEN 'done' THEN '[x] ' ELSE '[ ] ' END
               || idx || '. ' || coalesce(task, ''),
           chr(10) ORDER BY idx
       ), '') AS checklist,
       count(idx) AS item_count, count(*) FILTER (status = 'done') AS done_count
FROM (SELECT DISTINCT run_id FROM todo_events) LEFT JOIN ({REPLAY_TODOS_SQL}) USING (run_id) GROUP BY run_id
"""


def plan_discipline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether each run planned first, used 1-based indexes, set 'doing' before 'done', and finished."""
    return todos.plan_discipline_audit(read_table(spark, data_dir, "todo_events"))


PLAN_DISCIPLINE_AUDIT_SQL = f"""
WITH plans AS (
    SELECT *, count(*) FILTER (op = 'write') OVER (PARTITION BY run_id ORDER BY seq) AS plan_no
    FROM (SELECT DISTINCT * FROM todo_events)
), sized AS (
    SELECT *, max(len(items)) FILTER (op = 'write') OVER (PARTITION BY run_id, plan_no) AS size FROM plans
), hits AS (
    SELECT *, CASE WHEN op <> 'update' THEN NULL WHEN idx BETWEEN 1 AND size THEN idx
                   WHEN idx = 0 AND size > 0 THEN 1 END AS item
    FROM sized
)
SELECT run_id, count(*) FILTER (op = 'write') AS writes, count(*) FILTER (op = 'update') AS updates,
       count(*) FILTER (op = 'update' AND item IS NULL) AS ignored_updates,
       count(*) FILTER (item <> idx) AS shifted_updates,
       count(item) FILTER (status = 'done' AND coalesce(was, '') NOT IN ('doing', 'done')) AS done_without_doing,
       bool_and(item_count > 0 AND done_count = item_count) AS finished
FROM (SELECT *, lag(status) OVER (PARTITION BY run_id, plan_no, item ORDER BY seq) AS was FROM hits)
JOIN ({RENDER_TODOS_SQL}) USING (run_id) GROUP BY run_id
"""


def planned_agent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each planning run from raw traces: checklist, answer and whether the step cap forced the answer."""
    prepare_session(spark)
    return report_planned_runs(
        spark, Source(data_dir), new_temp_path(spark, "planned-runs")
    )
