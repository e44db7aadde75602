"""Audit reports on the expense register. See `balancete.operators.expenses.audit` for the rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.expenses import audit
from balancete.plans.inputs import (
    build_document_reader,
    read_typed_headers,
    typed_register,
)
from balancete.services import Model
from balancete.sources.deliveries import read_uploads


def expenses_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate expenses by month and category, including how much is pending confirmation."""
    return audit.expenses_by_category(typed_register(spark, data_dir))


def duplicate_expense_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses registered under multiple files, which hash-based deduplication misses."""
    return audit.find_duplicate_claims(typed_register(spark, data_dir))


def match_register_to_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each expense against the issued invoices."""
    return audit.match_to_invoices(
        typed_register(spark, data_dir), read_typed_headers(spark, data_dir)
    )


def extraction_agreement(
    spark: SparkSession, data_dir: str, *, model: Model | None = None
) -> DataFrame:
    """Measure how often model-extracted fields match the human-confirmed values."""
    uploads = read_uploads(spark, data_dir)
    register = typed_register(spark, data_dir)
    return audit.extraction_agreement(
        uploads, register, build_document_reader(spark, data_dir, model)
    )
