"""Cast raw invoice strings to typed columns. Invalid values never fail the job or drop a row."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame

from balancete.functions.columns import ColumnOrName
from balancete.functions.dates import parse_timestamp
from balancete.functions.numbers import dot_decimal, plain_integer
from balancete.functions.text import blank_to_null
from balancete.schemas import INVOICE_SOURCE_NAMES, INVOICE_TYPES


def parse_as_type(column: ColumnOrName, column_type: str) -> Column:
    """Parse a string column as an invoice schema type. Blank or invalid values become null."""
    if column_type == "string":
        return blank_to_null(column)
    if column_type == "timestamp_ntz":
        return parse_timestamp(column)
    if column_type == "int":
        return plain_integer(column)
    return dot_decimal(column, column_type)


@cache
def _cast_invoice_column(name: str) -> Column:
    return parse_as_type(name, INVOICE_TYPES.get(name, "string")).alias(name)


def conform(raw_df: DataFrame) -> DataFrame:
    """Cast the invoice columns of raw headers or items, passing other columns through.

    Blank and invalid values become null. Other strings keep their case, accents and whitespace.
    """
    return raw_df.select(
        *[
            _cast_invoice_column(name) if name in INVOICE_SOURCE_NAMES else name
            for name in raw_df.columns
        ]
    )
