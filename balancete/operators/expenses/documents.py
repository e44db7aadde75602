"""Preprocessing of uploaded documents before model inference."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, translate

from balancete.functions.columns import not_null
from balancete.functions.dates import iso_to_br_date
from balancete.functions.documents import XML, content_hash, decode_utf8, document_kind
from balancete.functions.nfe_xml import parse_nfe_elements
from balancete.functions.numbers import dot_decimal
from balancete.operators.skew import skew_join
from balancete.session import materialize


def with_kind_and_hash(uploads: DataFrame) -> DataFrame:
    """Derive each upload's `kind` from its content type and `imagem_hash` from its content."""
    return uploads.select(
        "upload_id",
        "content_type",
        "content",
        document_kind("content_type").alias("kind"),
        content_hash("content").alias("imagem_hash"),
    )


def scan_documents(uploads: DataFrame) -> DataFrame:
    """Return each upload's kind, size and hash, and the first upload id with the same content."""
    size = octet_length("content").cast("bigint").alias("size_bytes")
    metadata = materialize(
        with_kind_and_hash(uploads).select("upload_id", "kind", size, "imagem_hash")
    )
    first_uploads = metadata.groupBy("imagem_hash").agg(
        F.min("upload_id").alias("first_upload_id")
    )
    return skew_join(metadata, first_uploads, ["imagem_hash"], "left").select(
        *metadata.columns, "first_upload_id"
    )


def filter_xml_documents(uploads: DataFrame) -> DataFrame:
    """Return uploads that have an XML content type, with their kind and hash."""
    return with_kind_and_hash(uploads).filter(col("kind") == XML)


def decode_xml(uploads: DataFrame) -> DataFrame:
    """Decode each XML upload to model input text and count the bytes dropped in decoding."""
    dropped_bytes = (octet_length("content") - octet_length("xml_text")).cast("bigint")
    decoded = filter_xml_documents(uploads).withColumn(
        "xml_text", decode_utf8("content")
    )
    return decoded.select("upload_id", "xml_text", dropped_bytes.alias("dropped_bytes"))


def read_nfe_fields(uploads: DataFrame) -> DataFrame:
    """Parse issuer, issue date (dd/MM/yyyy) and total from XML uploads; `accepted` flags success."""
    parsed = filter_xml_documents(uploads).withColumn(
        "nfe", parse_nfe_elements("content")
    )
    return parsed.select(
        "upload_id",
        "imagem_hash",
        not_null("nfe").alias("accepted"),
        "nfe.cnpj",
        iso_to_br_date("nfe.issued_at").alias("data_emissao"),
        dot_decimal(translate("nfe.total", ",", ".")).alias("valor_total"),
    )
