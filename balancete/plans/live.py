"""Jobs that call a live language model through a chat completions endpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.expenses.extraction import extract_fields
from balancete.plans.inputs import build_document_reader
from balancete.plans.invoices.questions import answer_invoice_questions
from balancete.services import LiveService
from balancete.services.clients import ChatApi
from balancete.sources.deliveries import read_uploads
from balancete.sources.tables import Warehouse

MAX_ATTEMPTS = 3


def answer_questions_with_live_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    url: str,
    model_name: str,
    key_variable: str | None = None,
    questions: DataFrame | None = None,
) -> DataFrame:
    """Answer questions about invoices using SQL generated by a live model."""
    model = LiveService(
        ChatApi(url, model_name, key_variable).write_sql, attempts=MAX_ATTEMPTS
    )
    return answer_invoice_questions(
        spark, data_dir, output_dir, questions=questions, model=model
    )


def read_documents_with_live_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    url: str,
    model_name: str,
    key_variable: str | None = None,
    concurrency: int = 4,
    tasks: int | None = None,
) -> DataFrame:
    """Extract upload fields with a live vision model and write them to `document_readings`."""
    read_document = ChatApi(url, model_name, key_variable).read_document
    model = LiveService(read_document, concurrency, tasks, MAX_ATTEMPTS)
    uploads = read_uploads(spark, data_dir)
    reader = build_document_reader(spark, data_dir, model)
    extracted_fields = extract_fields(uploads, reader)
    return Warehouse(spark, output_dir).overwrite("document_readings", extracted_fields)
