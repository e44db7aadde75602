"""Brazilian tax ids: CNPJ for companies and CPF for individuals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    expr,
    greatest,
    length,
    lit,
    right,
    split,
    transform,
    when,
)

from balancete.functions.columns import ColumnOrName, as_column, built_once
from balancete.functions.text import digits, matches

CNPJ_LENGTH = 14
CNPJ_ROOT_LENGTH = 8

# Weights used to compute the two modulo-11 check digits of a CNPJ.
FIRST_CHECK_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_CHECK_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


@built_once
def tax_id(text: ColumnOrName) -> Column:
    """Strip non-digits and left-pad with zeros to 14 digits. Return null if there are no digits."""
    # Pad manually because `lpad` would truncate ids that have too many digits.
    padded = concat(lit("0" * CNPJ_LENGTH), digits(text))
    return when(matches(text, rf"\d{{{CNPJ_LENGTH}}}"), as_column(text)).when(
        as_column(text).rlike(r"\d"),
        right(padded, greatest(length(digits(text)), lit(CNPJ_LENGTH))),
    )


def is_check_digit_valid(digit_array: Column, weights: tuple[int, ...]) -> Column:
    """Validate the modulo-11 check digit that follows the weighted digits."""
    terms = transform(
        expr(f"array{weights}"),
        lambda weight, index: weight * digit_array[index].cast("int"),
    )
    total = aggregate(terms, lit(0), lambda acc, term: acc + term)
    # Modulo 11, total * 10 equals 11 minus the remainder; the final % 10 maps 10 to 0.
    return digit_array[len(weights)].cast("int") == total * 10 % 11 % 10


@built_once
def is_valid_cnpj(text: ColumnOrName) -> Column:
    """Check for 14 digits, not all zero, with two valid check digits. Never returns null."""
    cnpj = digits(text)
    first_valid, second_valid = (
        is_check_digit_valid(split(cnpj, ""), weights)
        for weights in (FIRST_CHECK_WEIGHTS, SECOND_CHECK_WEIGHTS)
    )
    well_formed = matches(cnpj, rf"(?!0+\z)\d{{{CNPJ_LENGTH}}}")
    return when(well_formed, first_valid & second_valid).otherwise(False)
