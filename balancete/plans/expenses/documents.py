"""Document extraction jobs, one per processing stage. None of them access the register."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from balancete.functions.columns import not_null
from balancete.functions.documents import UNSUPPORTED
from balancete.operators.expenses import call_log, documents, extraction
from balancete.operators.keyed import select_by_id
from balancete.plans.inputs import build_document_reader, resolve_model
from balancete.schemas import EXPENSE_FIELDS
from balancete.services import Model
from balancete.services.recorded import CHAT, OCR, VISION, filter_successful_calls
from balancete.session import materialize
from balancete.sources.deliveries import read_uploads
from balancete.sources.tables import Warehouse, read_table


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each upload by its declared type and compute its content hash."""
    return documents.scan_documents(read_uploads(spark, data_dir))


def attach_prompt(
    spark: SparkSession,
    data_dir: str,
    *,
    default_prompts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the extraction prompt for each supported upload."""
    defaults = default_prompts or extraction.DEFAULT_PROMPTS
    uploads = documents.with_kind_and_hash(read_uploads(spark, data_dir)).filter(
        col("kind") != UNSUPPORTED
    )
    configurations = Warehouse(spark, data_dir).read_or_empty("configurations")
    return extraction.attach_prompt(
        uploads.select("upload_id", "kind"), configurations, defaults
    )


def decode_xml_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode XML uploads into text for model input."""
    return documents.decode_xml(read_uploads(spark, data_dir))


def nfe_xml_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the issuer tax ID, issue date and total from uploaded invoice XML."""
    return documents.read_nfe_fields(read_uploads(spark, data_dir)).drop("imagem_hash")


def model_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    model: Model | None = None,
    log_dir: str | None = None,
) -> DataFrame:
    """Send each supported upload and its prompt to a model, and return the expense fields.

    If no model is given, replay the responses logged in `log_dir` (default: `data_dir`).
    """
    model = resolve_model(spark, log_dir or data_dir, model, VISION)
    reader = build_document_reader(spark, data_dir, model)
    return extraction.extract_fields(read_uploads(spark, data_dir), reader).drop(
        "reply", "error"
    )


def ocr_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    ocr: Model | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Run OCR on receipt images, then extract the tax ID, date and amount with a text model."""
    return extraction.extract_with_ocr(
        read_uploads(spark, data_dir),
        resolve_model(spark, data_dir, ocr, OCR),
        resolve_model(spark, data_dir, model, CHAT),
    )


def record_model_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: Model,
    log_dir: str | None = None,
) -> DataFrame:
    """Record each upload's raw model response, reusing successful responses from the call log.

    The model returns the HTTP status and body. Every call, including failures, is appended to
    `model_replies` in the output directory, which is initialized from the log in `log_dir`
    (default: `data_dir`). A rerun with the same output directory retries only the failed calls.
    """
    output = Warehouse(spark, output_dir)
    table_name = "model_replies"
    output_exists = output.has(table_name)
    existing_log = (
        output if output_exists else Warehouse(spark, log_dir or data_dir)
    ).read_or_empty(table_name)
    readable_uploads = extraction.filter_readable_documents(
        read_uploads(spark, data_dir)
    ).drop("imagem_hash")
    first_reply_id = F.min("reply_id").alias("first")
    logged_reply_ids = (
        filter_successful_calls(existing_log, VISION)
        .groupBy("upload_id")
        .agg(first_reply_id)
    )
    upload_reply_ids = materialize(
        readable_uploads.select("upload_id").join(logged_reply_ids, "upload_id", "left")
    )

    pending_uploads = select_by_id(
        readable_uploads, upload_reply_ids.filter(isnull("first")), "upload_id"
    )
    max_reply_id = existing_log.agg(F.max("reply_id")).first()[0] or 0
    new_calls = call_log.log_new_calls(
        pending_uploads, build_document_reader(spark, data_dir, model), max_reply_id
    )
    output.append(
        table_name,
        (
            new_calls.select(*existing_log.columns)
            if output_exists
            else existing_log.unionByName(new_calls)
        ),
    )

    replayed = upload_reply_ids.filter(not_null("first")).select(
        "first", lit("replayed")
    )
    reply_sources = new_calls.select("reply_id", lit("called").alias("source")).union(
        replayed
    )
    responses = output.read(table_name).join(reply_sources, "reply_id")
    return responses.select("upload_id", "source", "reply_id", "http_status", "body")


def response_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the model's text from each logged response."""
    return call_log.extract_reply_texts(read_table(spark, data_dir, "model_replies"))


def parse_model_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse logged replies into expense records, writing failures to `rejected_replies`."""
    parsed = materialize(call_log.parse_replies(response_text(spark, data_dir)))
    rejected = parsed.filter(~col("parsed")).drop("parsed", *EXPENSE_FIELDS)
    Warehouse(spark, output_dir).overwrite("rejected_replies", rejected)
    return parsed.drop("service", "reply_text")


def model_call_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily calls, failures, repeated calls and token usage per external service."""
    return call_log.daily_call_report(read_table(spark, data_dir, "model_replies"))
