"""Reports and reconciliation checks over the typed expense register."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from balancete.functions.columns import not_null
from balancete.functions.dates import month_start, parse_date
from balancete.functions.numbers import money_sum_or_zero, ratio
from balancete.functions.tax_ids import tax_id
from balancete.functions.text import digits, empty_to_null, upper_unaccent_trim
from balancete.operators.expenses.documents import with_kind_and_hash
from balancete.operators.expenses.extraction import DocumentReader, is_readable
from balancete.operators.expenses.register import deduplicate_by_hash
from balancete.operators.invoices.versions import INVOICE_KEY, get_latest_billing
from balancete.operators.skew import skew_join
from balancete.schemas import EXPENSE_FIELDS, PROCESSED
from balancete.session import materialize

# Composite key for detecting duplicate claims and joining claims to invoices.
CLAIM_KEY = ("tax_id", "data_emissao", "valor_total")


def _select_claims(typed_register: DataFrame) -> DataFrame:
    return typed_register.withColumn("tax_id", tax_id("cnpj")).select("id", *CLAIM_KEY)


def expenses_by_category(typed_register: DataFrame) -> DataFrame:
    """Aggregate reviewed and open totals by month and category, ignoring case and accents."""
    is_reviewed = col("status").eqNullSafe(PROCESSED)
    amount = col("valor_total")
    return typed_register.groupBy(
        month_start("data_emissao").alias("expense_month"),
        upper_unaccent_trim("tipo_despesa").alias("category"),
    ).agg(
        count("*").alias("expense_count"),
        count_if(amount.isNull()).alias("unpriced_count"),
        money_sum_or_zero(when(is_reviewed, amount)).alias("reviewed_total"),
        money_sum_or_zero(when(~is_reviewed, amount)).alias("open_total"),
    )


def find_duplicate_claims(typed_register: DataFrame) -> DataFrame:
    """Return claims duplicated on issuer, date and amount, each with its group's lowest id."""
    claims = _select_claims(typed_register)
    duplicate_keys = (
        claims.groupBy(*CLAIM_KEY)
        .agg(F.min("id").alias("first_id"), count("*").alias("claim_count"))
        .filter(col("claim_count") > 1)
    )
    return skew_join(claims, duplicate_keys, CLAIM_KEY).select(
        *claims.columns, "first_id", "claim_count"
    )


def match_to_invoices(typed_register: DataFrame, headers: DataFrame) -> DataFrame:
    """Match expenses to invoices on issuer, date and amount, preferring uncancelled invoices.

    `finding` is 'incomplete', 'unmatched', 'cancelled' or 'matched'. Invoices are aggregated to one
    row per claim key before the join, so duplicate claims and invoices do not cause fan-out.
    """
    candidates = (
        headers.select(
            tax_id("cpf_cnpj_emitente"),
            col("data_emissao").cast("date"),
            "valor_nota_fiscal",
            INVOICE_KEY,
        )
        .toDF(*CLAIM_KEY, INVOICE_KEY)
        .distinct()
    )
    invoice_states = get_latest_billing(headers).select(INVOICE_KEY, "cancelled")
    uncancelled_first = struct("cancelled", INVOICE_KEY)
    best_matches = (
        skew_join(candidates, invoice_states, [INVOICE_KEY], keys_like=headers)
        .groupBy(*CLAIM_KEY)
        .agg(count("*").alias("invoices"), F.min(uncancelled_first).alias("best"))
    )
    is_incomplete = isnull("tax_id") | isnull("data_emissao") | isnull("valor_total")
    finding = (
        when(is_incomplete, "incomplete")
        .when(isnull("best"), "unmatched")
        .when(col("best.cancelled"), "cancelled")
        .otherwise("matched")
    )
    return skew_join(
        _select_claims(typed_register), best_matches, CLAIM_KEY, "left"
    ).select(
        "id",
        coalesce("invoices", lit(0)).alias("match_count"),
        f"best.{INVOICE_KEY}",
        finding.alias("finding"),
    )


def _comparable_fields(issue_date: Column) -> Column:
    """Return the `EXPENSE_FIELDS` as an array of strings normalized for comparison."""
    return array(
        upper_unaccent_trim("tipo_despesa"),
        empty_to_null(digits("cnpj")),
        issue_date.cast("string"),
        col("valor_total").cast("string"),
    )


def extraction_agreement(
    uploads: DataFrame, typed_register: DataFrame, reader: DocumentReader
) -> DataFrame:
    """Compute how often extracted values match human-reviewed ones, by document kind and field.

    Only documents with a reviewed register row are sent to the model.
    """
    ground_truth = deduplicate_by_hash(
        typed_register.filter(col("status") == PROCESSED)
    ).select("imagem_hash", _comparable_fields(col("data_emissao")).alias("confirmed"))
    documents = skew_join(
        with_kind_and_hash(uploads).filter(is_readable()), ground_truth, ["imagem_hash"]
    )
    extractions = materialize(
        reader.read(documents).select("kind", "confirmed", "extracted")
    )
    fields = arrays_zip(
        lit(list(EXPENSE_FIELDS)),
        "confirmed",
        _comparable_fields(parse_date("data_emissao")),
    )
    compared_count = count("truth")
    match_count = count_if(col("read") == col("truth"))
    return (
        extractions.filter(not_null("extracted"))
        .select("kind", "confirmed", "extracted.*")
        .select("kind", inline(fields).alias("field_name", "truth", "read"))
        .groupBy("kind", "field_name")
        .agg(
            compared_count.alias("compared"),
            match_count.alias("agreed"),
            count_if(not_null("truth") & isnull("read")).alias("model_missing"),
            ratio(match_count, compared_count).alias("agreement"),
        )
    )
