"""Jobs for payroll archives: ZIP files that each contain the HR workbooks of one payroll."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from balancete.operators.vouchers import roster, workbook_tables
from balancete.operators.vouchers.payroll import DEFAULT_CUTOFF
from balancete.plans.inputs import LAYOUT_TABLE, WORKBOOK_TABLE, read_payroll
from balancete.plans.vouchers.roster import publish_roster
from balancete.session import materialize, run_concurrently
from balancete.sources.deliveries import read_deliveries
from balancete.sources.tables import Warehouse
from balancete.sources.workbooks import (
    parse_archived_workbook_rows,
    get_rejected_workbooks,
)


def _read_sheet_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    return parse_archived_workbook_rows(read_deliveries(spark, input_dir, "rh_zip"))


class _StoredWorkbooks(NamedTuple):
    """Materialized sheet rows of the payroll archives and the tables derived from them."""

    sheet_rows: DataFrame
    layouts: DataFrame
    data_rows: DataFrame

    def problems(self) -> DataFrame:
        return workbook_tables.payroll_problems(self.sheet_rows, self.layouts)


def _store_workbooks(warehouse: Warehouse, input_dir: str) -> _StoredWorkbooks:
    """Store all workbook tables in one partitioned write, regardless of how many there are."""
    sheet_rows = materialize(_read_sheet_rows(warehouse.spark, input_dir))
    layouts = warehouse.overwrite(
        LAYOUT_TABLE, workbook_tables.workbook_layouts(sheet_rows)
    )
    data_rows = workbook_tables.data_rows(sheet_rows, layouts).hint(
        "rebalance", "table_name"
    )
    return _StoredWorkbooks(
        sheet_rows,
        layouts,
        warehouse.overwrite(WORKBOOK_TABLE, data_rows, "table_name"),
    )


def hr_workbook_schemas(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive normalized table and column names for every workbook in the payroll archives."""
    columns = posexplode("column_names").alias("column_no", "column_name")
    layouts = workbook_tables.workbook_layouts(_read_sheet_rows(spark, input_dir))
    return layouts.select("*", columns).select(
        "file_id", "member", "column_no", "table_name", "column_name"
    )


def load_hr_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the workbooks as string-typed tables named after their files, and return their cells.

    Each table is a partition of `workbooks`, with its columns listed in `workbook_layouts`.
    Rejected workbooks are written to `payroll_quarantine`. The voucher jobs and `run_user_sql`
    take the output directory as input.
    """
    warehouse = Warehouse(spark, output_dir)
    workbooks = _store_workbooks(warehouse, input_dir)
    warehouse.overwrite(
        "payroll_quarantine", get_rejected_workbooks(workbooks.sheet_rows)
    )
    return workbook_tables.explode_non_empty_cells(workbooks.data_rows)


def meal_voucher_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    exclude_early_leavers: bool = False,
) -> DataFrame:
    """Read payroll archives and export the employees eligible for a meal voucher to CSV.

    Each archive is a separate payroll, and all are processed in one query plan. The workbooks are
    stored as in `load_hr_workbooks`. The `voucher_roster` table references the export, and
    `payroll_problems` lists unreadable archives and missing workbooks.
    """
    warehouse = Warehouse(spark, output_dir)
    workbooks = _store_workbooks(warehouse, input_dir)
    payrolls = replace(
        read_payroll(spark, warehouse.folder, cutoff),
        exclude_early_leavers=exclude_early_leavers,
    )
    roster_df, _ = run_concurrently(
        spark,
        lambda: publish_roster(warehouse, roster.voucher_roster(payrolls)),
        lambda: warehouse.overwrite("payroll_problems", workbooks.problems()),
    )
    return roster_df


def payroll_archives_to_reports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Read payroll archives and report each employee's eligibility, voucher cost and data issues.

    The workbooks are stored as in `load_hr_workbooks`. Reports per `file_id` are written to the
    `voucher_exclusions`, `voucher_cost` and `hr_data_issues` tables, and `payroll_problems`
    lists unreadable archives and unreadable or missing workbooks.
    """
    warehouse = Warehouse(spark, output_dir)
    workbooks = _store_workbooks(warehouse, input_dir)
    payrolls = read_payroll(spark, warehouse.folder, cutoff)
    reports = warehouse.overwrite_all(
        {
            "voucher_exclusions": roster.evaluate_voucher_eligibility(payrolls),
            "voucher_cost": roster.voucher_cost(payrolls),
            "hr_data_issues": roster.find_data_issues(payrolls),
            "payroll_problems": workbooks.problems(),
            "payroll_quarantine": get_rejected_workbooks(workbooks.sheet_rows),
        }
    )
    eligibility_df = reports["voucher_exclusions"]
    issues_df = reports["hr_data_issues"]
    return roster.build_employee_report(payrolls, eligibility_df, issues_df)
