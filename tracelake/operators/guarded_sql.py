"""An isolated Spark session for model-generated SQL, with reads restricted to an allowlist of tables."""

from collections.abc import Callable, Iterator, Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from tracelake.operators.database import QueryError, execute_query
from tracelake.session import SHUFFLE_PARTITIONS_SETTING
from tracelake.sources.tables import register_temp_views

# Functions that invoke arbitrary JVM methods, and plan leaf nodes that do not read from storage.
_CODE_EXECUTION_FUNCTIONS = ("reflect", "try_reflect", "java_method")
_COMPUTED_SOURCES = (
    "CTERelationRef",
    "UnionLoopRef",
    "OneRowRelation",
    "LocalRelation",
)
# Broadcasts go through the driver once per query. Estimates based on compressed file size would cause entire tables
# to be broadcast, so only broadcast a join side after AQE has measured it as very small.
_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "256k",
}


class GuardedSql:
    """Runs queries in an isolated session against the tables loaded by `open_tables`.

    Queries cannot access the caller's views or settings, or reference files as tables. Data sources are validated
    using Spark's analyzed plan, including subqueries, rather than the SQL text. This guards against mistakes and
    misbehaving models; it does not replace a read-only account.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_tables: Callable[[SparkSession], Mapping[str, DataFrame]],
    ):
        self.spark = spark.newSession()
        self.spark.conf.set("spark.sql.runSQLOnFiles", "false")
        self.spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, spark.conf.get(SHUFFLE_PARTITIONS_SETTING)
        )
        for name, value in _JOIN_SETTINGS.items():
            self.spark.conf.set(name, value)
        for name in _CODE_EXECUTION_FUNCTIONS:
            self.spark._jsparkSession.sessionState().catalog().dropTempFunction(
                name, False
            )
        tables = open_tables(self.spark)
        register_temp_views(tables)
        self._listed = [
            source for table in tables.values() for source in _iter_plan_leaves(table)
        ]

    def query(self, sql: str) -> DataFrame:
        """Return the query result. Raise `QueryError` if the SQL is invalid, runs a script or reads unlisted tables."""
        df = execute_query(self.spark, sql)
        if "- ScriptTransformation " in df._jdf.queryExecution().analyzed().toString():
            raise QueryError("only plain SQL is allowed")
        for source in _iter_plan_leaves(df):
            if source.nodeName() not in _COMPUTED_SOURCES and not any(
                map(source.sameResult, self._listed)
            ):
                raise QueryError("only the listed tables can be read")
        return df


def _iter_plan_leaves(df: DataFrame) -> Iterator[JavaObject]:
    def to_list(scala_seq: JavaObject) -> list[JavaObject]:
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    plan = df._jdf.queryExecution().analyzed()
    return (
        leaf
        for subplan in [plan, *to_list(plan.subqueriesAll())]
        for leaf in to_list(subplan.collectLeaves())
    )
