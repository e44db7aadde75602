"""Process the OCR text of receipts without calling an external model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from balancete.functions.columns import not_null
from balancete.functions.receipts import (
    expense_category,
    receipt_cnpj,
    receipt_date,
    receipt_total,
)
from balancete.functions.text import words
from balancete.operators.classifier import holdout_subset, fit_predict
from balancete.operators.expenses.documents import with_kind_and_hash
from balancete.operators.expenses.register import deduplicate_by_hash
from balancete.operators.keyed import first_per_key
from balancete.operators.similarity import find_similar_pairs
from balancete.schemas import PROCESSED
from balancete.services.recorded import OCR, filter_successful_calls


def extract_receipt_fields(call_log: DataFrame) -> DataFrame:
    """Extract the tax id, date and total from each OCR text. OCR errors are not corrected."""
    return filter_successful_calls(call_log, OCR).select(
        "reply_id",
        "upload_id",
        receipt_cnpj("body").alias("cnpj"),
        receipt_date("body").alias("data_emissao"),
        receipt_total("body").alias("valor_total"),
    )


def classify_receipts(
    call_log: DataFrame, keywords: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Categorize each OCR text by whole-word keyword matching, ignoring case and accents."""
    return (
        filter_successful_calls(call_log, OCR)
        .withColumn("words", words("body"))
        .select(
            "reply_id",
            "upload_id",
            expense_category("words", keywords).alias("tipo_despesa"),
        )
    )


def get_document_texts(uploads: DataFrame, call_log: DataFrame) -> DataFrame:
    """Return the `imagem_hash` and first OCR `text` of each distinct document."""
    calls_with_text = filter_successful_calls(call_log, OCR).filter(not_null("body"))
    ocr_results = calls_with_text.select("upload_id", "reply_id", "body")
    hashes = with_kind_and_hash(uploads.filter(not_null("content"))).select(
        "upload_id", "imagem_hash"
    )
    per_upload = first_per_key(ocr_results, ["upload_id"], ["reply_id"]).join(
        hashes, "upload_id"
    )
    per_document = first_per_key(
        per_upload.drop("upload_id"), ["imagem_hash"], ["reply_id"]
    )
    return per_document.select("imagem_hash", col("body").alias("text"))


def find_near_duplicates(
    texts: DataFrame, threshold: float, band_width: int
) -> DataFrame:
    """Find pairs of `get_document_texts` rows whose word similarity is at least `threshold`."""
    documents = texts.select(
        col("imagem_hash").alias("id"), words("text").alias("words")
    )
    return find_similar_pairs(documents, threshold, band_width).toDF(
        "hash_a", "hash_b", "similarity"
    )


def predict_categories(texts: DataFrame, register: DataFrame) -> DataFrame:
    """Predict a category for each `get_document_texts` row, training on user-confirmed labels."""
    confirmed = register.filter(
        (col("status") == PROCESSED) & (col("tipo_despesa") != "")
    )
    labels = deduplicate_by_hash(
        confirmed.select("imagem_hash", "id", col("tipo_despesa").alias("label"))
    )
    examples = texts.join(labels.drop("id"), "imagem_hash", "left").withColumn(
        "subset", holdout_subset("imagem_hash", "label")
    )
    return fit_predict(examples, "text").drop("text")
