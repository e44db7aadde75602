"""Determine which documents and forms are inserted into the expense register.

Each ingestion path produces entries: rows with the register's fields, a hash, and an `outcome`
that is null unless the entry has been rejected. `deduplicate_and_assign_ids` then flags duplicates
within the batch and assigns ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from balancete.functions.columns import not_null
from balancete.functions.dates import br_to_iso_date
from balancete.functions.documents import UNSUPPORTED
from balancete.functions.numbers import dot_decimal
from balancete.operators.expenses.documents import with_kind_and_hash, read_nfe_fields
from balancete.operators.expenses.extraction import DocumentReader, is_readable
from balancete.operators.expenses.register import deduplicate_by_hash
from balancete.operators.expenses.validation import form_reject_reason
from balancete.operators.keyed import select_by_id
from balancete.operators.ordering import assign_ids, highest_id
from balancete.operators.skew import skew_join
from balancete.schemas import (
    CHECKING,
    EDITABLE_FIELDS,
    EXPENSE_FIELDS,
    PENDING,
    PROCESSED,
    REGISTER_COLUMNS,
)
from balancete.session import materialize, run_concurrently
from balancete.sizes import fits_broadcast

SAVED = "saved"
DUPLICATE = "duplicate"
KNOWN = "known"
NEW = "new"
FAILED, NO_CONTENT = "failed", "no_content"


def _build_hash_lookup(register: DataFrame, fields: Sequence[str]) -> DataFrame:
    deduplicated = deduplicate_by_hash(register.select("imagem_hash", "id", *fields))
    return deduplicated.select("imagem_hash", struct("id", *fields).alias("stored"))


def _join_stored_rows(
    df: DataFrame, register: DataFrame, fields: Sequence[str] = ()
) -> DataFrame:
    """Add `stored`: a struct of the id and `fields` of the register row with the same hash.

    A large register is first filtered to the input hashes with a semi join, so that it is scanned
    but, for a small batch, not shuffled.
    """
    lookup = _build_hash_lookup(register, fields)
    if fits_broadcast(lookup):
        return df.join(lookup, "imagem_hash", "left")
    df = materialize(df)
    matched = register.join(
        df.select("imagem_hash").distinct(), "imagem_hash", "left_semi"
    )
    return skew_join(
        df, materialize(_build_hash_lookup(matched, fields)), ["imagem_hash"], "left"
    )


def _extract_new_documents(
    uploads: DataFrame,
    register: DataFrame,
    reader: DocumentReader,
    fields: Sequence[str] = (),
) -> DataFrame:
    """Add `stored`, `outcome` and `extracted`, skipping the model call for stored documents.

    If the register is too large to broadcast, the lookup runs without the document content, and
    only the new documents are read in a second scan. The content is never shuffled.
    """
    needs_extraction = is_readable() & isnull("stored")
    if fits_broadcast(_build_hash_lookup(register, fields)):
        documents = reader.read(
            _join_stored_rows(with_kind_and_hash(uploads), register, fields),
            needs_extraction,
        )
    else:
        hashes = _join_stored_rows(
            with_kind_and_hash(uploads).drop("content"), register, fields
        )
        new_uploads = with_kind_and_hash(
            select_by_id(uploads, hashes.filter(needs_extraction), "upload_id")
        )
        extractions = reader.read(new_uploads.drop("imagem_hash")).drop(
            "kind", "content_type"
        )
        documents = hashes.join(extractions, "upload_id", "left")
    outcome = (
        when(col("kind") == UNSUPPORTED, UNSUPPORTED)
        .when(isnull("imagem_hash"), NO_CONTENT)
        .when(not_null("stored"), KNOWN)
        .when(isnull("extracted"), FAILED)
        .otherwise(NEW)
    )
    return documents.withColumn("outcome", outcome)


def preview_uploads(
    uploads: DataFrame, register: DataFrame, reader: DocumentReader
) -> DataFrame:
    """Preview the stored row of each 'known' upload and the extracted fields of each 'new' one."""
    documents = _extract_new_documents(uploads, register, reader, EDITABLE_FIELDS)
    stored_row = col("stored").withField(
        "valor_total", dot_decimal("stored.valor_total")
    )
    new_row = struct(
        lit(None).alias("id"), "extracted.*", lit(CHECKING).alias("status")
    )
    preview = when(col("outcome") == KNOWN, stored_row).when(
        col("outcome") == NEW, new_row
    )
    return documents.withColumn("shown", preview).select(
        "upload_id", "kind", "imagem_hash", "outcome", "shown.*"
    )


def preview_images(
    uploads: DataFrame, register: DataFrame, reader: DocumentReader
) -> DataFrame:
    """Preview image uploads only. Known images are re-extracted but keep their stored status.

    The content type must start with 'image/' (case-sensitive). The output has no category.
    """
    is_image = coalesce(col("content_type").startswith("image/"), lit(False))
    documents = reader.read(with_kind_and_hash(uploads), is_image & is_readable())
    outcome = (
        when(~is_image, "not_image")
        .when(isnull("imagem_hash"), NO_CONTENT)
        .when(isnull("extracted"), FAILED)
        .when(not_null("stored"), KNOWN)
        .otherwise(NEW)
    )
    status = when(isnull("stored"), CHECKING).otherwise(col("stored.status"))
    return _join_stored_rows(documents, register, ["status"]).select(
        "upload_id",
        "imagem_hash",
        outcome.alias("outcome"),
        "extracted.cnpj",
        "extracted.data_emissao",
        "extracted.valor_total",
        when(not_null("extracted"), status).alias("status"),
    )


def build_model_entries(
    uploads: DataFrame, register: DataFrame, reader: DocumentReader
) -> DataFrame:
    """Build pending entries from model output. Failed ones keep the error or reply as `detail`."""
    documents = _extract_new_documents(uploads, register, reader)
    outcome = col("outcome")
    return documents.select(
        "upload_id",
        "kind",
        "imagem_hash",
        when(outcome == KNOWN, DUPLICATE)
        .when(outcome != NEW, outcome)
        .alias("outcome"),
        "extracted.*",
        lit(PENDING).alias("status"),
        when(outcome == FAILED, coalesce("error", "reply")).alias("detail"),
    )


def build_xml_entries(uploads: DataFrame, register: DataFrame) -> DataFrame:
    """Build pending, uncategorized entries by parsing the XML uploads."""
    outcome = when(~col("accepted"), "invalid_xml").when(not_null("stored"), DUPLICATE)
    return _join_stored_rows(materialize(read_nfe_fields(uploads)), register).select(
        "upload_id",
        "imagem_hash",
        outcome.alias("outcome"),
        lit("").alias("tipo_despesa"),
        "cnpj",
        "data_emissao",
        "valor_total",
        lit(PENDING).alias("status"),
    )


def _confirm_forms(forms: DataFrame, outcome: Column) -> DataFrame:
    """Add `outcome` and, where it is null, convert the date to ISO and mark the form processed."""
    is_valid = isnull("outcome")
    iso_date = when(is_valid, br_to_iso_date("data_emissao")).otherwise(
        col("data_emissao")
    )
    status = when(is_valid, PROCESSED).otherwise(col("status"))
    return forms.withColumn("outcome", outcome).withColumns(
        {"data_emissao": iso_date, "status": status}
    )


def parse_forms(add_requests: DataFrame) -> DataFrame:
    """Deduplicate the submitted forms and parse their amounts as numbers."""
    forms = add_requests.select(
        "request_id", *EDITABLE_FIELDS, "imagem_hash"
    ).distinct()
    return forms.withColumn("valor_total", dot_decimal("valor_total"))


def build_form_entries(forms: DataFrame, register: DataFrame) -> DataFrame:
    """Build processed entries from user-confirmed forms, as returned by `parse_forms`."""
    outcome = coalesce(form_reject_reason(), when(not_null("stored"), DUPLICATE))
    return _confirm_forms(_join_stored_rows(forms, register), outcome).drop("stored")


def build_preview_entries(previews: DataFrame) -> DataFrame:
    """Build processed entries from `preview_uploads`, treating each row as an unedited form."""
    preview_outcome = col("outcome")
    outcome = coalesce(
        when(~preview_outcome.isin(KNOWN, NEW), preview_outcome),
        form_reject_reason(),
        when(preview_outcome == KNOWN, DUPLICATE),
    )
    return _confirm_forms(previews.drop("id"), outcome)


def deduplicate_and_assign_ids(
    entries: DataFrame, register: DataFrame, order_col: str
) -> DataFrame:
    """Mark the first valid entry for each hash as saved and later ones as duplicates.

    Saved entries get an `id` that continues from the register's highest, ordered by `order_col`,
    which must be unique. A rejected entry never blocks a later one with the same hash. The result
    is materialized, so later changes to the register do not affect it.
    """
    entries, max_id = run_concurrently(
        entries.sparkSession,
        partial(materialize, entries),
        partial(highest_id, register),
    )
    valid_entries = entries.filter(isnull("outcome"))
    first_per_hash = valid_entries.groupBy("imagem_hash").agg(
        F.min(order_col).alias(order_col)
    )
    ids = assign_ids(first_per_hash.select(order_col), [order_col], max_id)
    outcome = coalesce("outcome", when(isnull("id"), DUPLICATE).otherwise(SAVED))
    return materialize(
        entries.join(ids, order_col, "left").withColumn("outcome", outcome)
    )


def to_register_rows(entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert the saved entries to the register's string-typed schema."""
    saved = entries.filter(col("outcome") == SAVED)
    return saved.withColumn("valor_total", col("valor_total").cast("string")).select(
        *REGISTER_COLUMNS, *extra_columns
    )


def rejected_entries(entries: DataFrame) -> DataFrame:
    """Return the entries that were not saved, with their input values and a `reject_reason`."""
    rejected = entries.filter(col("outcome") != SAVED).drop("id")
    return rejected.withColumnRenamed("outcome", "reject_reason")


def saved_values(
    columns: Sequence[str] = ("id", *EXPENSE_FIELDS, "status")
) -> list[Column]:
    """Return expressions for `columns` that are null unless the entry was saved."""
    is_saved = col("outcome") == SAVED
    return [when(is_saved, col(name)).alias(name) for name in columns]
