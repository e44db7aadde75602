"""Meal voucher eligibility, payable days and costs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    datediff,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from balancete.functions.columns import not_null
from balancete.functions.numbers import MONEY_TOTAL, money_sum_or_zero
from balancete.functions.text import upper_unaccent, has_text
from balancete.operators.keyed import first_per_key
from balancete.operators.vouchers.payroll import (
    Payroll,
    aggregate_employee_facts,
    with_employee_facts,
    with_union_terms,
)
from balancete.schemas import EMPLOYEE_COLUMNS

# Interns, apprentices and directors are not eligible for vouchers.
EXCLUDED_TITLE_WORDS = ("ESTAGIARIO", "ESTAGIARIA", "APRENDIZ", "DIRETOR", "DIRETORA")

# A vacation of this many calendar days covers all working days of the month.
FULL_VACATION_DAYS = 30

POSITION_COLUMNS = ("empresa", "titulo_do_cargo", "sindicato")


def _has_eligible_title() -> Column:
    excluded_pattern = rf"(?<![A-Z0-9])(?:{'|'.join(EXCLUDED_TITLE_WORDS)})(?![A-Z0-9])"
    return has_text("titulo_do_cargo") & ~upper_unaccent("titulo_do_cargo").rlike(
        excluded_pattern
    )


def _passes_position_rules() -> Column:
    """Check that the employee row has an id, a union and an eligible job title."""
    return has_text("matricula") & has_text("sindicato") & _has_eligible_title()


def _passes_fact_rules() -> Column:
    """Check that the employee is not on leave, abroad or terminated. Missing facts pass."""
    return ~coalesce(col("on_leave") | col("abroad") | col("terminated"), lit(False))


def evaluate_voucher_eligibility(payroll: Payroll) -> DataFrame:
    """Assign each distinct employee position a `verdict`: 'eligible' or the exclusion reason.

    By default, 'terminated' means a termination on or after the cutoff with confirmed notice.
    Employees who left earlier then remain eligible and are reported by `find_data_issues`.
    """
    positions = payroll.employees.select(
        *payroll.employee_key, *POSITION_COLUMNS
    ).distinct()
    verdict = (
        when(~has_text("matricula"), "no_id")
        .when(~has_text("sindicato"), "no_union")
        .when(col("on_leave"), "on_leave")
        .when(col("abroad"), "abroad")
        .when(~_has_eligible_title(), "job_title")
        .when(col("terminated"), "terminated")
        .otherwise("eligible")
    )
    return with_employee_facts(positions, payroll).select(
        *positions.columns, verdict.alias("verdict")
    )


def get_eligible_employees(payroll: Payroll) -> DataFrame:
    """Return each eligible employee's facts and lexicographically first eligible position."""
    positions = payroll.employees.filter(_passes_position_rules()).select(
        *payroll.employee_key, *POSITION_COLUMNS, isnull("empresa").alias("no_company")
    )
    deduplicated = first_per_key(
        positions, payroll.employee_key, ["no_company", *POSITION_COLUMNS]
    )
    # Both sides have one row per employee and are already partitioned by employee.
    return (
        deduplicated.drop("no_company")
        .join(aggregate_employee_facts(payroll), payroll.employee_key, "left")
        .filter(_passes_fact_rules())
    )


def vacation_working_days() -> Column:
    """Convert vacation days to working days by prorating `base_days`, rounding half up."""
    capped_days = least(coalesce("vacation_days", lit(0)), lit(FULL_VACATION_DAYS))
    prorated_days = F.round(
        col("base_days") * capped_days.cast("decimal(2,0)") / FULL_VACATION_DAYS
    )
    return when(capped_days == 0, 0).otherwise(prorated_days.cast("int"))


def _build_roster_with_states(payroll: Payroll) -> DataFrame:
    leave_days = coalesce(datediff(lit(payroll.cutoff), "last_return"), lit(0))
    working_days = col("base_days") - least("base_days", leave_days)
    return with_union_terms(get_eligible_employees(payroll), payroll).select(
        *payroll.employee_key,
        *POSITION_COLUMNS,
        "valor_diario_sindicato",
        working_days.alias("dias_uteis"),
        vacation_working_days().alias("qtde_dias_ferias"),
        leave_days.alias("qtde_dias_licenca"),
        "estado",
    )


def voucher_roster(payroll: Payroll) -> DataFrame:
    """Return one row per eligible employee, with the daily rate and day counts.

    `qtde_dias_licenca` counts the days from the latest return from leave to the cutoff and is
    already deducted from `dias_uteis`; `qtde_dias_ferias` is not. The rate and days are null for
    an unknown union.
    """
    return _build_roster_with_states(payroll).drop("estado")


def _payable_days() -> Column:
    """Return working days minus vacation days, or null if the roster row cannot be priced."""
    net_working_days = greatest(col("dias_uteis") - col("qtde_dias_ferias"), lit(0))
    return when(not_null("valor_diario_sindicato", "dias_uteis"), net_working_days)


def voucher_cost(payroll: Payroll) -> DataFrame:
    """Aggregate voucher days and cost by company and state, and count unpriced employees."""
    is_priced = not_null(_payable_days())
    payable_days = coalesce(_payable_days(), lit(0))
    return (
        _build_roster_with_states(payroll)
        .groupBy(*payroll.scope, "empresa", "estado")
        .agg(
            count("*").alias("employees"),
            count_if(~is_priced).alias("unpriced_employees"),
            F.sum(payable_days).alias("payable_days"),
            money_sum_or_zero(payable_days * col("valor_diario_sindicato")).alias(
                "total_cost"
            ),
        )
    )


def find_data_issues(payroll: Payroll) -> DataFrame:
    """Find inconsistencies between the workbooks, returning one row per employee and `issue`."""
    employee_stats = (
        payroll.employees.filter(has_text("matricula"))
        .groupBy(*payroll.scope, *EMPLOYEE_COLUMNS)
        .count()
        .groupBy(*payroll.employee_key)
        .agg(
            F.sum("count").alias("rows"),
            count("*").alias("variants"),
            bool_or(_passes_position_rules()).alias("qualifies"),
        )
    )
    issue_conditions = {
        "repeated_employee": (col("rows") > 1) & (col("variants") == 1),
        "conflicting_employee": col("variants") > 1,
        "unknown_employee": isnull("rows"),
        "vacation_and_leave": (col("vacation_rows") > 0) & (col("leave_rows") > 0),
        "paid_after_leaving": col("qualifies")
        & _passes_fact_rules()
        & col("left_before_cutoff"),
    }
    detected_issues = array(
        *[when(condition, issue) for issue, condition in issue_conditions.items()]
    )
    return (
        employee_stats.join(
            aggregate_employee_facts(payroll), payroll.employee_key, "full"
        )
        .select(*payroll.employee_key, explode(detected_issues).alias("issue"))
        .filter(not_null("issue"))
    )


def build_employee_report(
    payroll: Payroll, eligibility: DataFrame, issues: DataFrame
) -> DataFrame:
    """Build a report with one row per employee id found in any workbook.

    Combines the results of `evaluate_voucher_eligibility` and `find_data_issues`. For employees
    with multiple positions, an eligible one is preferred, with ties broken lexicographically.
    Ids missing from the active employees have only `issues` populated.
    """
    key_columns = payroll.employee_key
    sort_keys = [
        expr for name in POSITION_COLUMNS for expr in (isnull(name), col(name))
    ]
    ranked = eligibility.withColumn(
        "rank", struct(col("verdict") != "eligible", *sort_keys)
    )
    positions = first_per_key(
        ranked.filter(has_text("matricula")), key_columns, ["rank"]
    )
    cost = (_payable_days() * col("valor_diario_sindicato")).cast(MONEY_TOTAL)
    costs = _build_roster_with_states(payroll).select(
        *key_columns, _payable_days().alias("payable_days"), cost.alias("cost")
    )
    issues_by_employee = issues.groupBy(*key_columns).agg(
        sort_array(collect_list("issue")).alias("issues")
    )
    return (
        with_union_terms(positions, payroll)
        .join(costs, key_columns, "left")
        .join(issues_by_employee, key_columns, "full")
        .withColumn("issues", concat_ws(",", "issues"))
        .select(
            *key_columns,
            "empresa",
            "estado",
            "verdict",
            "payable_days",
            "cost",
            "issues",
        )
    )
