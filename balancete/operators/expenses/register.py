"""Read operations on the expense register: type conversion, listing, pagination and lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct

from balancete.functions.columns import not_null
from balancete.functions.dates import iso_to_br_date, parse_date
from balancete.functions.numbers import dot_decimal, format_brl
from balancete.operators.keyed import first_per_key
from balancete.operators.ordering import with_row_number, paginate_by_key
from balancete.operators.skew import skew_join
from balancete.schemas import PENDING, REGISTER_COLUMNS

# A misspelling of the pending status stored by legacy writers.
MISSPELT_PENDING = "PEDENTE"


def conform_register(register: DataFrame) -> DataFrame:
    """Parse dates and amounts (null if unparseable) and fix the misspelled pending status."""
    return register.withColumns(
        {
            "data_emissao": parse_date("data_emissao"),
            "valor_total": dot_decimal("valor_total"),
        }
    ).replace(MISSPELT_PENDING, PENDING, "status")


def deduplicate_by_hash(register: DataFrame) -> DataFrame:
    """Keep the row with the lowest id for each non-null document hash."""
    return first_per_key(
        register.filter(not_null("imagem_hash")), ["imagem_hash"], ["id"]
    )


def select_listing_columns(
    typed_register: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select `columns` in order. They may include the derived `data_br` and `valor_brl`."""
    formatted = {
        "data_br": iso_to_br_date("data_emissao"),
        "valor_brl": format_brl("valor_total"),
    }
    return typed_register.withColumns(formatted).select(*columns)


def odd_ids(register: DataFrame) -> DataFrame:
    """Return the rows with an odd id, a deterministic sample of about half the register."""
    return register.filter(col("id") % 2 != 0)


def _check_positive(**values: int) -> None:
    for name, value in values.items():
        if value < 1:
            raise ValueError(f"{name} must be at least 1, not {value}")


def get_page(register: DataFrame, page: int, page_size: int) -> DataFrame:
    """Return one page of rows in id order, without sorting the whole table. Pages are 1-based."""
    _check_positive(page=page, page_size=page_size)
    return paginate_by_key(register, "id", (page - 1) * page_size, page_size)


def paginate(register: DataFrame, page_size: int) -> DataFrame:
    """Add each row's `page` and `line_no` in id order, and the total `page_count`."""
    _check_positive(page_size=page_size)
    page_count = (register.count() + page_size - 1) // page_size
    page_cols = {
        "page": expr(f"position div {page_size:d} + 1"),
        "line_no": (col("position") % page_size + 1).cast("int"),
        "page_count": lit(page_count).cast("bigint"),
    }
    return (
        with_row_number(register, ["id"], "position", first=0)
        .withColumns(page_cols)
        .drop("position")
    )


def lookup_rows(register: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up each request's register row by `id`, or by `imagem_hash` if `id` is null."""
    lookups = requests.select("request_id", "id", "imagem_hash").distinct()

    def lookup_by_key(
        request_keys: DataFrame, unique_rows: DataFrame, join_key: str
    ) -> DataFrame:
        stored = unique_rows.select(join_key, struct(*REGISTER_COLUMNS).alias("stored"))
        return skew_join(request_keys, stored, [join_key], "left").select(
            "request_id", not_null("stored").alias("found"), "stored.*"
        )

    by_id = lookup_by_key(lookups.filter(not_null("id")), register, "id")
    return by_id.union(
        lookup_by_key(
            lookups.filter(isnull("id")), deduplicate_by_hash(register), "imagem_hash"
        )
    )
