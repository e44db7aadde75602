"""Run analysts' saved queries and write each result to its own table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import count

from balancete.operators.readonly_sql import (
    QueryRejectedError,
    ReadOnlySql,
    refusing_faulty_query,
)
from balancete.session import run_concurrently
from balancete.sources.tables import Warehouse, with_unique_column_names

_LOG_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "title": pa.string(),
        "outcome": pa.string(),
        "error": pa.string(),
        "result_table": pa.string(),
        "result_rows": pa.int64(),
    }
)


def _store_result(sql: ReadOnlySql, output: Warehouse, saved: Row) -> dict[str, object]:
    log_entry = {"query_id": saved.query_id, "title": saved.title}
    table_name = f"query_{saved.query_id}"
    observation = Observation()
    try:
        with refusing_faulty_query():
            result = with_unique_column_names(sql.query(saved.sql_text or ""))
            output.overwrite(
                table_name, result.observe(observation, count("*").alias("result_rows"))
            )
    except QueryRejectedError as error:
        return log_entry | {"outcome": "refused", "error": str(error)}
    return (
        log_entry | {"outcome": "stored", "result_table": table_name} | observation.get
    )


def store_results(
    queries: Sequence[Row], tables: Mapping[str, DataFrame], output: Warehouse
) -> DataFrame:
    """Overwrite `query_<query_id>` with the result of each `sql_text` and return a log of outcomes.

    A query is rejected if its SQL is missing, does anything other than read `tables`, or fails on
    a row. A rejected query leaves its table unchanged and does not affect the other queries.
    """
    spark = output.spark
    run_query = partial(_store_result, ReadOnlySql(spark, tables), output)
    log_entries = run_concurrently(
        spark, *[partial(run_query, query) for query in queries]
    )
    return spark.createDataFrame(pa.Table.from_pylist(log_entries, _LOG_SCHEMA))
