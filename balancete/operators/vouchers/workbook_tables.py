"""Convert the workbooks in payroll archives into named, string-typed tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    get,
    isnull,
    lit,
    map_from_entries,
    posexplode_outer,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from balancete.functions.columns import not_null
from balancete.functions.text import empty_to_null, sanitize_name
from balancete.operators.skew import skew_join
from balancete.operators.vouchers.payroll import (
    EMPLOYEES_SHEET,
    OCCURRENCE_SHEETS,
    UNION_BASE_SHEETS,
    Payroll,
)
from balancete.schemas import EMPLOYEE_COLUMNS, OCCURRENCE_COLUMNS, UNION_BASE_COLUMNS
from balancete.sources.workbooks import is_readable, get_rejected_workbooks

# The only workbook with a title row above its header row.
WORKBOOK_WITH_TITLE_ROW = "Base dias uteis.xlsx"

DATA_ROW_SCHEMA = (
    "file_id bigint, row_no int, cells map<string, string>, table_name string"
)

_WORKBOOK_KEY = ["file_id", "member"]
_LINEAGE_COLUMNS = ("file_id", "row_no")


def _header_row_number() -> Column:
    return when(col("member").endswith(WORKBOOK_WITH_TITLE_ROW), 2).otherwise(1)


def _normalize_column_name(_: Column, column_no: Column) -> Column:
    name = empty_to_null(sanitize_name(get("captions", column_no)))
    return coalesce(name, concat(lit("unnamed_"), column_no))


def _add_unique_name(named: Column, name: Column) -> Column:
    suffixes = sequence(lit(2), size("names") + 2)
    candidates = transform(suffixes, lambda suffix: concat_ws("_", name, suffix))
    available_name = array_except(candidates, concat("names", named))[0]
    is_taken = (name == "file_id") | array_contains(named, name)
    return array_append(named, when(is_taken, available_name).otherwise(name))


def workbook_layouts(sheet_rows: DataFrame) -> DataFrame:
    """Infer each workbook's `table_name` and `column_names` from `parse_archived_workbook_rows`.

    A column without a usable header is named 'unnamed_<position>'. Duplicate names and the
    reserved name 'file_id' get the lowest suffix ('_2', '_3', ...) that makes them unique.
    Unreadable workbooks, and those whose file name yields an empty table name, are skipped.
    """
    table_name = sanitize_name(regexp_replace("member", r"\.xlsx\z", ""))
    num_columns = F.max(
        when(col("row_no") >= _header_row_number(), size("cells")).otherwise(0)
    )
    headers = F.max(when(col("row_no") == _header_row_number(), col("cells")))
    empty_array = array().cast("array<string>")
    return (
        sheet_rows.filter(not_null("member"))
        .groupBy(*_WORKBOOK_KEY)
        .agg(
            num_columns.alias("width"),
            headers.alias("captions"),
            is_readable().alias("readable"),
        )
        .filter("readable")
        .withColumn(
            "names", transform(array_repeat(lit(0), "width"), _normalize_column_name)
        )
        .select(
            *_WORKBOOK_KEY,
            table_name.alias("table_name"),
            aggregate("names", empty_array, _add_unique_name).alias("column_names"),
        )
        .filter(col("table_name") != "")
    )


def data_rows(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Return the rows below the header, with `cells` keyed by column name. Empty cells are null."""
    rows_below_header = sheet_rows.filter(col("row_no") > _header_row_number())
    cells = map_from_entries(arrays_zip("column_names", "cells"))
    return skew_join(rows_below_header, layouts, _WORKBOOK_KEY).select(
        *_LINEAGE_COLUMNS, cells.alias("cells"), "table_name"
    )


def explode_non_empty_cells(df: DataFrame) -> DataFrame:
    """Explode `data_rows` output into one row per non-empty cell."""
    cell = explode("cells").alias("column_name", "cell_text")
    return df.select("file_id", "table_name", "row_no", cell).filter(
        not_null("cell_text")
    )


def collect_table_columns(layouts: DataFrame) -> dict[str, list[str]]:
    """Merge each table's columns across its workbooks. Only names are collected to the driver."""
    columns = (
        layouts.select(
            "table_name", posexplode_outer("column_names").alias("position", "name")
        )
        .groupBy("table_name", "name")
        .agg(F.min("position").alias("position"))
        .groupBy("table_name")
        .agg(
            array_compact(sort_array(collect_list(struct("position", "name")))["name"])
        )
    )
    return dict(columns.collect())


def build_text_table(
    df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Extract one table from `data_rows` output, with `file_id`, `row_no` and `columns`.

    Empty cells are null. A sheet column named `row_no` is renamed to `sheet-row_no`.
    """
    aliases = {"row_no": "sheet-row_no"}
    cells = [col("cells")[name].alias(aliases.get(name, name)) for name in columns]
    return df.filter(col("table_name") == table_name).select(*_LINEAGE_COLUMNS, *cells)


def build_archive_payrolls(df: DataFrame) -> Payroll:
    """Build a `Payroll` scoped by archive from `data_rows` output. Missing columns are null."""

    def combine_sheets(sheets: Sequence[str], columns: Sequence[str]) -> DataFrame:
        cells = [
            col("cells")[name].alias(name) for name in columns if name != "planilha"
        ]
        sheet = col("table_name")
        return df.filter(sheet.isin(*sheets)).select(
            "file_id", sheet.alias("planilha"), *cells
        )

    return Payroll(
        employees=combine_sheets([EMPLOYEES_SHEET], EMPLOYEE_COLUMNS),
        occurrences=combine_sheets(OCCURRENCE_SHEETS, OCCURRENCE_COLUMNS),
        union_bases=combine_sheets(UNION_BASE_SHEETS, UNION_BASE_COLUMNS),
        scope=("file_id",),
    )


def payroll_problems(sheet_rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Report unreadable archives and workbooks, and workbooks missing from readable archives."""
    expected_tables = lit([EMPLOYEES_SHEET, *OCCURRENCE_SHEETS, *UNION_BASE_SHEETS])
    missing = (
        sheet_rows.filter(isnull("member") & isnull("reject_reason"))
        .select("file_id", "file_name", explode(expected_tables).alias("table_name"))
        .join(layouts, ["file_id", "table_name"], "left_anti")
        .withColumnRenamed("table_name", "detail")
        .withColumn("reject_reason", lit("missing_workbook"))
    )
    return get_rejected_workbooks(sheet_rows).unionByName(
        missing, allowMissingColumns=True
    )
