"""Payroll HR tables, and the per-employee facts and union terms derived from them."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    isnull,
    lit,
    upper,
    when,
)

from balancete.functions.dates import leave_return_date, parse_timestamp
from balancete.functions.numbers import dot_decimal, plain_integer
from balancete.functions.text import has_text, upper_trim
from balancete.operators.skew import skew_join

DEFAULT_CUTOFF = date(2025, 5, 15)

# Table names of the payroll workbooks.
EMPLOYEES_SHEET = "ativos"
HIRES_SHEET = "admissao_abril"
LEAVES_SHEET = "afastamentos"
TERMINATIONS_SHEET = "desligados"
VACATIONS_SHEET = "ferias"
ABROAD_SHEET = "exterior"
WORKING_DAYS_SHEET = "base_dias_uteis"
DAILY_RATES_SHEET = "base_sindicato_x_valor"

OCCURRENCE_SHEETS = (
    HIRES_SHEET,
    LEAVES_SHEET,
    TERMINATIONS_SHEET,
    VACATIONS_SHEET,
    ABROAD_SHEET,
)
UNION_BASE_SHEETS = (WORKING_DAYS_SHEET, DAILY_RATES_SHEET)

# Maps a labour union's name prefix to the state it covers.
UNION_STATES = {
    "SINDPD SP": "São Paulo",
    "SINDPPD RS": "Rio Grande do Sul",
    "SITEPD PR": "Paraná",
    "SINDPD RJ": "Rio de Janeiro",
}


@dataclass(frozen=True)
class Payroll:
    """String-typed HR tables, in which `planilha` identifies each row's source workbook.

    With `scope` columns, the tables hold multiple payrolls that are processed independently.
    A termination excludes an employee if it is dated on or after `cutoff`;
    `exclude_early_leavers` inverts that comparison.
    """

    employees: DataFrame
    occurrences: DataFrame
    union_bases: DataFrame
    cutoff: date = DEFAULT_CUTOFF
    exclude_early_leavers: bool = False
    scope: tuple[str, ...] = ()

    @property
    def employee_key(self) -> list[str]:
        """The columns that identify an employee."""
        return [*self.scope, "matricula"]


def _is_from_sheet(name: str) -> Column:
    return col("planilha") == name


def leave_return_dates(payroll: Payroll) -> DataFrame:
    """Parse the return date from each leave note and add the days until the cutoff, if positive."""
    days_to_cutoff = datediff(lit(payroll.cutoff), "data_retorno")
    return (
        payroll.occurrences.filter(_is_from_sheet(LEAVES_SHEET))
        .select(*payroll.employee_key, col("unnamed_3").alias("note"))
        .withColumn("data_retorno", leave_return_date("note", payroll.cutoff.year))
        .withColumn("days_to_cutoff", when(days_to_cutoff > 0, days_to_cutoff))
    )


def aggregate_employee_facts(payroll: Payroll) -> DataFrame:
    """Aggregate the occurrence workbooks into one row of facts per employee.

    All rules share this aggregation, and Spark prunes the columns that a caller does not use.
    """
    cutoff = lit(payroll.cutoff)
    hire_date = when(
        _is_from_sheet(HIRES_SHEET), parse_timestamp("data_admissao").cast("date")
    )
    termination_date = when(
        _is_from_sheet(TERMINATIONS_SHEET),
        parse_timestamp("data_demissao").cast("date"),
    )
    return_date = when(
        _is_from_sheet(LEAVES_SHEET),
        leave_return_date("unnamed_3", payroll.cutoff.year),
    )
    vacation_days = when(
        _is_from_sheet(VACATIONS_SHEET), plain_integer("dias_ferias", "decimal(28,0)")
    )
    occurrences = payroll.occurrences.filter(has_text("matricula")).withColumns(
        {
            "hired": hire_date,
            "left": termination_date,
            "back": return_date,
            "vacation": vacation_days,
        }
    )
    notice_given = upper_trim("comunicado_de_desligamento") == "OK"
    left_before_cutoff = col("left") < cutoff
    in_exclusion_period = (
        left_before_cutoff if payroll.exclude_early_leavers else ~left_before_cutoff
    )
    is_on_leave = _is_from_sheet(LEAVES_SHEET) & (
        isnull("back") | (col("back") >= cutoff)
    )
    return occurrences.groupBy(*payroll.employee_key).agg(
        F.min("hired").alias("data_admissao"),
        F.max("left").alias("data_demissao"),
        bool_or(left_before_cutoff).alias("left_before_cutoff"),
        bool_or(in_exclusion_period & notice_given).alias("terminated"),
        count_if(_is_from_sheet(VACATIONS_SHEET)).alias("vacation_rows"),
        F.sum("vacation").alias("vacation_days"),
        count_if(_is_from_sheet(LEAVES_SHEET)).alias("leave_rows"),
        bool_or(is_on_leave).alias("on_leave"),
        F.max("back").alias("last_return"),
        bool_or(_is_from_sheet(ABROAD_SHEET)).alias("abroad"),
    )


def with_employee_facts(employees: DataFrame, payroll: Payroll) -> DataFrame:
    """Left join `aggregate_employee_facts`, preserving the row count. Missing facts are null."""
    facts = aggregate_employee_facts(payroll)
    return skew_join(
        employees, facts, payroll.employee_key, "left", keys_like=payroll.employees
    )


def build_employee_overview(payroll: Payroll) -> DataFrame:
    """Return each employee row with its hire, termination, vacation, leave and abroad facts."""
    return with_employee_facts(payroll.employees, payroll).select(
        *payroll.employee_key,
        "empresa",
        "situacao",
        "data_admissao",
        "data_demissao",
        coalesce("vacation_days", lit(0)).try_cast("bigint").alias("dias_ferias"),
        coalesce("leave_rows", lit(0)).alias("leave_rows"),
        coalesce("abroad", lit(False)).alias("abroad"),
    )


def _with_union_keys(df: DataFrame) -> DataFrame:
    """Add the `estado` of each row's union, plus normalized union and state join keys."""
    union_key = col("union_key")
    state_cases = [
        when(union_key.startswith(prefix), state)
        for prefix, state in UNION_STATES.items()
    ]
    return (
        df.withColumn("union_key", upper_trim("sindicato"))
        .withColumn("estado", coalesce(*state_cases))
        .withColumn("state_key", upper("estado"))
    )


def with_union_terms(df: DataFrame, payroll: Payroll) -> DataFrame:
    """Add the `estado`, daily rate and `base_days` of each row's union, null where unknown.

    Name matching ignores case and surrounding spaces. If values conflict, the maximum is used.
    """
    working_days = (
        payroll.union_bases.filter(_is_from_sheet(WORKING_DAYS_SHEET))
        .groupBy(*payroll.scope, upper_trim("sindicato").alias("union_key"))
        .agg(F.max(plain_integer("dias_uteis")).alias("base_days"))
    )
    daily_rates = (
        payroll.union_bases.filter(_is_from_sheet(DAILY_RATES_SHEET))
        .groupBy(*payroll.scope, upper_trim("estado").alias("state_key"))
        .agg(F.max(dot_decimal("valor")).alias("valor_diario_sindicato"))
    )
    keyed = _with_union_keys(df)
    employees = _with_union_keys(payroll.employees)
    with_days = skew_join(
        keyed, working_days, [*payroll.scope, "union_key"], "left", keys_like=employees
    )
    with_rates = skew_join(
        with_days,
        daily_rates,
        [*payroll.scope, "state_key"],
        "left",
        keys_like=employees,
    )
    return with_rates.select(
        *df.columns, "estado", "valor_diario_sindicato", "base_days"
    )


def summarize_union_terms(payroll: Payroll) -> DataFrame:
    """Return the terms and employee row count for each distinct spelling of a union name."""
    unions = (
        payroll.employees.filter(has_text("sindicato"))
        .groupBy(*payroll.scope, "sindicato")
        .agg(count("*").alias("employee_rows"))
    )
    term_columns = ["estado", "valor_diario_sindicato", "base_days"]
    return with_union_terms(unions, payroll).select(
        *payroll.scope, "sindicato", *term_columns, "employee_rows"
    )
