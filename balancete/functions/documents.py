"""Classify, hash and decode uploaded documents using their content and MIME type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    decode,
    encode,
    is_valid_utf8,
    lower,
    md5,
    regexp_replace,
    when,
)

from balancete.functions.columns import ColumnOrName, as_column, built_once

XML = "xml"
IMAGE = "image"
PDF = "pdf"
UNSUPPORTED = "unsupported"

# Well-formed UTF-8 multi-byte sequences (RFC 3629, section 4).
_UTF8_SEQUENCE = (
    r"[\xC2-\xDF][\x80-\xBF]"
    r"|(?:\xE0[\xA0-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]|\xED[\x80-\x9F])[\x80-\xBF]"
    r"|(?:\xF0[\x90-\xBF]|[\xF1-\xF3][\x80-\xBF]|\xF4[\x80-\x8F])[\x80-\xBF]{2}"
)


@built_once
def document_kind(content_type: ColumnOrName) -> Column:
    """Classify a MIME type as 'xml', 'image', 'pdf' or 'unsupported', ignoring case."""
    mime = lower(content_type)
    return (
        when(mime.isin("text/xml", "application/xml"), XML)
        .when(mime.startswith("image/"), IMAGE)
        .when(mime == "application/pdf", PDF)
        .otherwise(UNSUPPORTED)
    )


def content_hash(content: ColumnOrName) -> Column:
    """Return the hex MD5 digest that identifies a document in the register."""
    return md5(content)


@built_once
def decode_utf8(content: ColumnOrName) -> Column:
    """Decode content as UTF-8, dropping invalid bytes.

    Malformed content is decoded as Latin-1, one character per byte, so a regex can match the
    invalid bytes. Stripping replacement characters instead would also drop those in the source.
    """
    text = as_column(content).cast("string")
    cleaned_latin1 = regexp_replace(
        decode(content, "ISO-8859-1"), rf"({_UTF8_SEQUENCE})|[\x80-\xFF]", "$1"
    )
    repaired = encode(cleaned_latin1, "ISO-8859-1").cast("string")
    return when(is_valid_utf8(text), text).otherwise(repaired)
