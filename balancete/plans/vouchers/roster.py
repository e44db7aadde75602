"""Meal voucher jobs over loaded HR tables. Business logic is in `balancete.operators.vouchers`."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from balancete.operators.vouchers import payroll, roster
from balancete.operators.vouchers.payroll import DEFAULT_CUTOFF
from balancete.plans.inputs import read_payroll
from balancete.sources.csv_export import export_csv, timestamped_path
from balancete.sources.tables import Warehouse

EXPORT_NAME = "ListaAtivosVR"


def publish_roster(output: Warehouse, roster_rows: DataFrame) -> DataFrame:
    """Write the roster to the `voucher_roster` table and export the same rows as CSV.

    The export path is logged and stored in the table's `export_path` column.
    """
    path = timestamped_path(output.folder, EXPORT_NAME)
    table = output.overwrite(
        "voucher_roster", roster_rows.withColumn("export_path", lit(path))
    )
    stored = table.drop("export_path")
    export_csv(stored, path)
    return stored


def meal_voucher_roster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    exclude_early_leavers: bool = False,
) -> DataFrame:
    """List and export employees eligible for a meal voucher, with daily rates and day counts."""
    payroll_data = read_payroll(spark, data_dir, cutoff)
    roster_rows = roster.voucher_roster(
        replace(payroll_data, exclude_early_leavers=exclude_early_leavers)
    )
    return publish_roster(Warehouse(spark, output_dir), roster_rows)


def voucher_exclusions(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each active employee's voucher eligibility and exclusion reason, if any."""
    return roster.evaluate_voucher_eligibility(read_payroll(spark, data_dir, cutoff))


def voucher_cost(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Aggregate voucher costs by company and state."""
    return roster.voucher_cost(read_payroll(spark, data_dir, cutoff))


def hr_data_issues(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Find inconsistencies between workbooks that should be resolved before payment."""
    return roster.find_data_issues(read_payroll(spark, data_dir, cutoff))


def union_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each labor union's state, daily rate and working days."""
    return payroll.summarize_union_terms(read_payroll(spark, data_dir))


def leave_return_dates(
    spark: SparkSession, data_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Parse the return date from each free-text leave note."""
    return payroll.leave_return_dates(read_payroll(spark, data_dir, cutoff))


def join_employee_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each active employee row with data from the other workbooks."""
    return payroll.build_employee_overview(read_payroll(spark, data_dir))
