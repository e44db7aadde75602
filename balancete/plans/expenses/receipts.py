"""Jobs that process the logged OCR text of receipts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from balancete.functions.receipts import EXPENSE_KEYWORDS
from balancete.operators.expenses import receipts
from balancete.operators.similarity import BAND_WIDTH
from balancete.plans.predictions import store_predictions
from balancete.schemas import REGISTER_TABLE
from balancete.sources.deliveries import read_uploads
from balancete.sources.tables import Warehouse, read_table


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    call_log = read_table(spark, data_dir, "model_replies")
    return receipts.get_document_texts(read_uploads(spark, data_dir), call_log)


def text_invoice_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tax ID, date and total from receipt text without a model."""
    return receipts.extract_receipt_fields(read_table(spark, data_dir, "model_replies"))


def classify_expense(
    spark: SparkSession,
    data_dir: str,
    *,
    keywords: Mapping[str, Sequence[str]] = EXPENSE_KEYWORDS,
) -> DataFrame:
    """Assign each receipt the first expense category whose keywords match its text."""
    return receipts.classify_receipts(
        read_table(spark, data_dir, "model_replies"), keywords
    )


def near_duplicate_receipts(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.75,
    band_width: int = BAND_WIDTH,
) -> DataFrame:
    """Detect receipts photographed more than once by finding near-duplicate OCR text."""
    return receipts.find_near_duplicates(
        _read_document_texts(spark, data_dir), threshold, band_width
    )


def learn_expense_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on confirmed receipts and predict a category for every receipt."""
    register = read_table(spark, data_dir, REGISTER_TABLE)
    predictions = receipts.predict_categories(
        _read_document_texts(spark, data_dir), register
    )
    return store_predictions(
        Warehouse(spark, output_dir), "expense_categories", predictions
    )
