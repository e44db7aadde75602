"""Ad hoc SQL queries over the invoice and HR tables."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from balancete.operators.readonly_sql import ReadOnlySql
from balancete.operators.saved_queries import store_results
from balancete.operators.vouchers.payroll import (
    EMPLOYEES_SHEET,
    OCCURRENCE_SHEETS,
    UNION_BASE_SHEETS,
)
from balancete.operators.vouchers.workbook_tables import (
    DATA_ROW_SCHEMA,
    collect_table_columns,
    build_text_table,
)
from balancete.plans.inputs import (
    LAYOUT_TABLE,
    WORKBOOK_TABLE,
    read_typed_invoice_tables,
    materialize_typed_tables,
)
from balancete.schemas import HEADER_TABLE, RAW_INVOICE_TABLES
from balancete.sources.tables import Warehouse

# Default query: row counts and distinct key counts for the main tables.
OVERVIEW_QUERY = """
SELECT 'notas_fiscais_cabecalho' AS table_name, count(*) AS row_count,
       count(DISTINCT chave_acesso) AS key_count
FROM notas_fiscais_cabecalho
UNION ALL
SELECT 'notas_fiscais_itens', count(*), count(DISTINCT chave_acesso) FROM notas_fiscais_itens
UNION ALL
SELECT 'ativos', count(*), count(DISTINCT matricula) FROM ativos
UNION ALL
SELECT planilha, count(*), count(DISTINCT matricula) FROM rh_ocorrencias GROUP BY planilha
"""

_STACKED_SHEETS = {"rh_ocorrencias": OCCURRENCE_SHEETS, "rh_bases": UNION_BASE_SHEETS}


def load_queryable_tables(warehouse: Warehouse, sql: str) -> dict[str, DataFrame]:
    """Load the typed invoice tables, the HR tables and any workbooks that `sql` may reference."""
    tables = {}
    if warehouse.has(HEADER_TABLE) or warehouse.has(RAW_INVOICE_TABLES[HEADER_TABLE]):
        tables |= read_typed_invoice_tables(warehouse.spark, warehouse.folder)
    if warehouse.has("rh_ativos"):
        tables["rh_ativos"] = tables[EMPLOYEES_SHEET] = warehouse.read("rh_ativos")
    for name, sheets in _STACKED_SHEETS.items():
        if warehouse.has(name):
            tables[name] = combined = warehouse.read(name)
            tables |= {
                sheet: combined.filter(col("planilha") == sheet) for sheet in sheets
            }
    if warehouse.has(WORKBOOK_TABLE):
        workbook_rows = warehouse.read(WORKBOOK_TABLE, DATA_ROW_SCHEMA)
        is_referenced = col("table_name").isin(re.findall(r"\w+", sql.lower()))
        for name, columns in collect_table_columns(
            warehouse.read(LAYOUT_TABLE).filter(is_referenced)
        ).items():
            tables.setdefault(name, build_text_table(workbook_rows, name, columns))
    return tables


def run_user_sql(
    spark: SparkSession, data_dir: str, *, sql: str = OVERVIEW_QUERY
) -> DataFrame:
    """Run one read-only Spark SQL query over the invoice and HR tables in `data_dir`."""
    return ReadOnlySql(
        spark, load_queryable_tables(Warehouse(spark, data_dir), sql)
    ).query(sql)


def run_saved_queries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run each query in `analyst_sql`, write its result to a separate table and return a run log.

    Results keep their column names and types, and the log is written to `saved_query_log`.
    Only the query texts are collected to the driver, where each must be planned.
    """
    source = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    queries = source.read("analyst_sql").collect()
    tables = load_queryable_tables(
        source, " ".join(query.sql_text or "" for query in queries)
    )
    log = store_results(queries, materialize_typed_tables(source, tables), output)
    return output.overwrite("saved_query_log", log)
