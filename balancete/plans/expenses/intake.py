"""Jobs that preview documents and ingest them into the register.

The ingestion jobs append to the register in `output_dir`, which is initialized from the one in
`data_dir` unless the two directories are the same. Entries are deduplicated against the register
by document hash, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.expenses import intake
from balancete.operators.expenses.changes import ADD, filter_by_operation
from balancete.plans.inputs import build_document_reader
from balancete.schemas import REGISTER_COLUMNS, REGISTER_TABLE
from balancete.services import Model
from balancete.session import run_concurrently
from balancete.sources.deliveries import read_uploads
from balancete.sources.tables import Warehouse, read_table


def _read_initial_register(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).read_or_empty(REGISTER_TABLE)


def _save_entries(
    output: Warehouse,
    data_dir: str,
    build_entries: Callable[[DataFrame], DataFrame],
    sequence: str = "upload_id",
    rejects_table: str = "rejected_uploads",
) -> DataFrame:
    """Deduplicate `build_entries(register)`, assign IDs, and write the new and rejected rows."""
    output_exists = output.has(REGISTER_TABLE)
    register = _read_initial_register(
        output.spark, output.folder if output_exists else data_dir
    )
    outcomes = intake.deduplicate_and_assign_ids(
        build_entries(register), register, sequence
    )
    new_rows = intake.to_register_rows(outcomes)
    run_concurrently(
        output.spark,
        lambda: output.append(
            REGISTER_TABLE, new_rows if output_exists else register.union(new_rows)
        ),
        lambda: output.overwrite(rejects_table, intake.rejected_entries(outcomes)),
    )
    return outcomes


def document_intake_check(
    spark: SparkSession, data_dir: str, *, model: Model | None = None
) -> DataFrame:
    """Preview uploads, reusing stored rows for known documents and extracting new ones."""
    uploads = read_uploads(spark, data_dir)
    register = _read_initial_register(spark, data_dir)
    return intake.preview_uploads(
        uploads, register, build_document_reader(spark, data_dir, model)
    )


def image_intake_check(
    spark: SparkSession, data_dir: str, *, model: Model | None = None
) -> DataFrame:
    """Preview image uploads only, running extraction even if they are already registered."""
    uploads = read_uploads(spark, data_dir)
    register = _read_initial_register(spark, data_dir)
    return intake.preview_images(
        uploads, register, build_document_reader(spark, data_dir, model)
    )


def document_intake_save(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: Model | None = None,
) -> DataFrame:
    """Extract fields from XML, image and PDF uploads with a model; save new entries as pending."""
    uploads = read_uploads(spark, data_dir)
    reader = build_document_reader(spark, data_dir, model)
    outcomes = _save_entries(
        Warehouse(spark, output_dir),
        data_dir,
        lambda register: intake.build_model_entries(uploads, register, reader),
    )
    return outcomes.select(
        "upload_id", "kind", "imagem_hash", "outcome", *intake.saved_values()
    )


def xml_intake_save(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse XML uploads without a model and save new entries as pending."""
    uploads = read_uploads(spark, data_dir)
    outcomes = _save_entries(
        Warehouse(spark, output_dir),
        data_dir,
        lambda register: intake.build_xml_entries(uploads, register),
    )
    return outcomes.select(
        "upload_id", "imagem_hash", "outcome", *intake.saved_values()
    )


def upload_review_register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: Model | None = None,
) -> DataFrame:
    """Preview each upload, validate it as a form, and save valid entries as processed."""
    uploads = read_uploads(spark, data_dir)
    reader = build_document_reader(spark, data_dir, model)
    outcomes = _save_entries(
        Warehouse(spark, output_dir),
        data_dir,
        lambda register: intake.build_preview_entries(
            intake.preview_uploads(uploads, register, reader)
        ),
    )
    return outcomes.select(
        "upload_id", "imagem_hash", "outcome", *intake.saved_values()
    )


def review_and_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate user-submitted forms and save valid entries as processed."""
    forms = intake.parse_forms(
        filter_by_operation(read_table(spark, data_dir, "api_requests"), ADD)
    )
    outcomes = _save_entries(
        Warehouse(spark, output_dir),
        data_dir,
        lambda register: intake.build_form_entries(forms, register),
        sequence="request_id",
        rejects_table="rejected_forms",
    )
    return outcomes.select(
        "request_id", "outcome", *intake.saved_values(REGISTER_COLUMNS)
    )
