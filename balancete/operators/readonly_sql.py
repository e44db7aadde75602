"""Run user-written or model-generated SQL with read-only access to an allowlist of tables.

Spark's parser verifies that the SQL is a single query. Table names are validated before analysis,
because analysis would open any file they reference. The analysed plan is then checked to see what
the names resolve to. These checks require the JVM session, so Spark Connect is not supported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, ParseException, PySparkException
from pyspark.sql import DataFrame, SparkSession

_TRAILING_SEMICOLON = re.compile(
    r";(?:\s|;|--[^\n]*(?:\n|\Z)|/\*(?:(?!\*/).)*\*/)*\Z", re.DOTALL
)

# Leaf plan nodes that do not read external data.
_ALLOWED_LEAF_NODES = {
    "OneRowRelation",
    "LocalRelation",
    "Range",
    "CTERelationRef",
    "UnionLoopRef",
}

_MAY_CALL_JAVA = re.compile("reflect|java_method|identifier", re.IGNORECASE)
_JAVA_CALL = (
    '"class":"org.apache.spark.sql.catalyst.expressions.CallMethodViaReflection"'
)

# SQLSTATE classes that indicate a query error: cardinality violation, data exception, unsupported
# feature, syntax error or access rule violation, program limit exceeded, and user-raised error.
_QUERY_ERROR_PATTERN = re.compile(r"SQLSTATE: (?:21|22|0A|42(?!K03)|54|P0)")


class QueryRejectedError(ValueError):
    """The text is not one valid, read-only query over the tables on offer."""


@contextmanager
def refusing_faulty_query() -> Iterator[None]:
    """Re-raise execution errors caused by the query as `QueryRejectedError`.

    Cluster and storage failures are not query errors, so they propagate unchanged.
    """
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if not isinstance(error, AnalysisException) and not _QUERY_ERROR_PATTERN.search(
            str(error)
        ):
            raise
        raise QueryRejectedError(str(error).strip().partition("\n\tat ")[0]) from error


def _iter_scala_seq(sequence: Any) -> Iterator[Any]:
    return (sequence.apply(index) for index in range(sequence.size()))


class ReadOnlySql:
    """Registers `tables` as temporary views and validates that queries read only those views."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
        self._spark = spark
        self._offered = {name.lower() for name in tables}
        for name, table in tables.items():
            table.createOrReplaceTempView(f"`{name}`")

    def query(self, sql: str) -> DataFrame:
        """Validate `sql` and return a lazy DataFrame, or raise `QueryRejectedError`."""
        if "${" in sql:
            raise QueryRejectedError(
                "the query uses ${...}, which Spark fills from the environment"
            )
        try:
            result = self._spark.sql(self._single_query(sql))
        except PySparkException as error:
            reason = str(error).strip().partition("\n")[0]
            raise QueryRejectedError(
                f"this is not one valid, read-only query: {reason}"
            ) from error
        plan = result._jdf.queryExecution().analyzed()
        self._check_inputs(plan)
        if _MAY_CALL_JAVA.search(sql) and _JAVA_CALL in plan.toJSON():
            raise QueryRejectedError("the query calls Java methods")
        return result

    def _single_query(self, sql: str) -> str:
        parser = self._spark._jsparkSession.sessionState().sqlParser()
        try:
            plan = parser.parseQuery(sql)
        except ParseException:
            sql = _TRAILING_SEMICOLON.sub("", sql)
            plan = parser.parseQuery(sql)
        self._check_names(plan, self._offered)
        return sql

    def _check_names(self, plan: Any, allowed: set[str]) -> None:
        node_type = plan.nodeName()
        if node_type == "UnresolvedWith":
            allowed = allowed | {
                cte._1().lower() for cte in _iter_scala_seq(plan.cteRelations())
            }
        elif node_type == "PlanWithUnresolvedIdentifier":
            raise QueryRejectedError("the query computes the name of a table")
        elif node_type == "UnresolvedRelation":
            parts = list(_iter_scala_seq(plan.multipartIdentifier()))
            if len(parts) > 1 or parts[0].lower() not in allowed:
                raise QueryRejectedError(
                    f"the query reads {'.'.join(parts)}, which is not on offer"
                )
        for child in [
            *_iter_scala_seq(plan.children()),
            *_iter_scala_seq(plan.innerChildren()),
        ]:
            self._check_names(child, allowed)

    def _check_inputs(self, plan: Any) -> None:
        node_type = plan.nodeName()
        if node_type == "View":
            name = plan.desc().identifier().unquotedString()
            if name.lower() not in self._offered:
                raise QueryRejectedError(
                    f"the query reads {name}, which is not on offer"
                )
            return
        if node_type == "ScriptTransformation":
            raise QueryRejectedError("the query runs a script")
        children = list(_iter_scala_seq(plan.children()))
        if not children and node_type not in _ALLOWED_LEAF_NODES:
            raise QueryRejectedError(
                "the query reads a table or path that is not on offer"
            )
        for child in [*children, *_iter_scala_seq(plan.subqueries())]:
            self._check_inputs(child)
