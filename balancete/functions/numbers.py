"""Parse, aggregate and format numbers. Money is always decimal, never floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    lit,
    translate,
    trim,
    try_divide,
    when,
)

from balancete.functions.columns import ColumnOrName, as_column, built_once
from balancete.functions.text import matches

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"
QUANTITY = "decimal(18,4)"
QUANTITY_TOTAL = "decimal(28,4)"
UNIT_PRICE = "decimal(21,10)"

_MANTISSA = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_ORDINARY_NUMBER = rf"{_MANTISSA}(?:[eE][+-]?0*\d{{1,3}})?"
_ZERO_OR_UNDERFLOW_NUMBER = (
    rf"{_MANTISSA}[eE]-0*+\d{{4,}}|[+-]?(?:0+\.?0*|\.0+)[eE][+-]?\d+"
)


@built_once
def dot_decimal(text: ColumnOrName, decimal_type: str = MONEY) -> Column:
    """Parse a number such as '-12.5' or '1.5e3' as a decimal, rounding half away from zero.

    Return null for decimal commas, 'nan' and values that overflow the type. Extreme exponents
    bypass the cast, which would take minutes to round '1e-99999999'.
    """
    trimmed = trim(text)
    return coalesce(
        when(matches(trimmed, _ORDINARY_NUMBER), trimmed.try_cast(decimal_type)),
        when(matches(trimmed, _ZERO_OR_UNDERFLOW_NUMBER), lit(0).cast(decimal_type)),
    )


def plain_integer(text: ColumnOrName, number_type: str = "int") -> Column:
    """Parse an unsigned integer, returning null on invalid input or overflow."""
    trimmed = trim(text)
    return when(matches(trimmed, r"\d+"), trimmed.try_cast(number_type))


def money_sum(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_sum_or_zero(amount: ColumnOrName) -> Column:
    """Aggregate amounts into an exact sum, or zero if there are no non-null values."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles to avoid decimal rounding, returning null for a zero denominator."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def format_brl(amount: ColumnOrName) -> Column:
    """Format an amount as '-R$ 1.234,56', with a no-break space, regardless of system locale."""
    rounded = F.round(amount, 2)
    return concat(
        when(rounded < 0, "-R$").otherwise("R$"),
        lit("\N{NO-BREAK SPACE}"),
        translate(format_number(F.abs(rounded), 2), ",.", ".,"),
    )
