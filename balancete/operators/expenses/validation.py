"""Validation rules that an expense form must pass before it is registered."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_distinct, isnull, lit, when

from balancete.functions.dates import br_to_iso_date, is_valid_br_date
from balancete.functions.tax_ids import is_valid_cnpj
from balancete.schemas import PROCESSED


def _is_missing(col_name: str) -> Column:
    return isnull(col_name) | (col(col_name) == "")


def form_reject_reason() -> Column:
    """Return a form's first validation error, or null. The amount must already be numeric."""
    return (
        when(_is_missing("tipo_despesa"), "category_missing")
        .when(_is_missing("cnpj"), "cnpj_missing")
        .when(~is_valid_cnpj("cnpj"), "cnpj_invalid")
        .when(_is_missing("data_emissao"), "date_missing")
        .when(~is_valid_br_date("data_emissao"), "date_invalid")
        .when(isnull("valor_total") | (col("valor_total") == 0), "amount_missing")
        .when(_is_missing("imagem_hash"), "document_missing")
        .when(col("status") == PROCESSED, "already_processed")
    )


def split_forms(forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split forms into (valid, rejected) by `reject_reason`. Each form is in exactly one output."""
    is_valid = isnull("reject_reason")
    return forms.filter(is_valid), forms.filter(~is_valid)


def check_tax_ids(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Validate each distinct tax id in each single-column source and count its occurrences."""
    tagged_sources = [
        df.select(lit(source), "*").toDF("source", "tax_id")
        for source, df in sources.items()
    ]
    counts = reduce(DataFrame.union, tagged_sources).groupBy("source", "tax_id").count()
    return counts.select(
        "source",
        "tax_id",
        is_valid_cnpj("tax_id").alias("valid"),
        col("count").alias("row_count"),
    )


def check_form_dates(requests: DataFrame) -> DataFrame:
    """Return the validity, ISO format and request count of each distinct submitted date."""
    counts = requests.groupBy("data_emissao").agg(
        count_distinct("request_id").alias("request_count")
    )
    return counts.select(
        "data_emissao",
        is_valid_br_date("data_emissao").alias("valid"),
        br_to_iso_date("data_emissao").alias("iso_text"),
        "request_count",
    )
