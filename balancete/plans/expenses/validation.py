"""Validation jobs for forms, tax IDs and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.expenses import validation
from balancete.operators.expenses.changes import ADD, UPDATE, filter_by_operation
from balancete.operators.expenses.intake import parse_forms
from balancete.schemas import REGISTER_TABLE
from balancete.session import materialize
from balancete.sources.tables import Warehouse, read_table


def validate_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid and invalid forms to separate tables and return each form's first error."""
    forms = parse_forms(
        filter_by_operation(read_table(spark, data_dir, "api_requests"), ADD)
    )
    validation_results = materialize(
        forms.withColumn("reject_reason", validation.form_reject_reason())
    )
    valid, rejected = validation.split_forms(validation_results)
    Warehouse(spark, output_dir).overwrite_all(
        {"valid_forms": valid, "invalid_forms": rejected}
    )
    return validation_results.select("request_id", "reject_reason")


def validate_cnpj(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the check digits of every CNPJ (company tax ID) in the raw headers and register."""
    headers = read_table(spark, data_dir, "nf_cabecalho")
    return validation.check_tax_ids(
        {
            "emitente": headers.select("cpf_cnpj_emitente"),
            "destinatario": headers.select("cnpj_destinatario"),
            "register": read_table(spark, data_dir, REGISTER_TABLE).select("cnpj"),
        }
    )


def validate_br_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that form dates are valid calendar dates and convert them to ISO format."""
    requests = read_table(spark, data_dir, "api_requests")
    return validation.check_form_dates(filter_by_operation(requests, ADD, UPDATE))
