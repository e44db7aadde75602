"""Extract expense fields from documents with a model, optionally preceded by OCR."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    isnull,
    length,
    lit,
    lower,
    min_by,
    struct,
    when,
)

from balancete.functions.columns import not_null
from balancete.functions.documents import IMAGE, PDF, UNSUPPORTED, XML, decode_utf8
from balancete.functions.replies import expense_record
from balancete.functions.text import empty_to_null
from balancete.operators.expenses.documents import with_kind_and_hash
from balancete.schemas import CHECKING
from balancete.services import Model, as_service

_JSON_INSTRUCTION = (
    "Devolva um único objeto JSON, sem outro texto, com as chaves cnpj (do emitente, só dígitos), "
    "data (de emissão, DD/MM/AAAA) e valor (total, número com ponto decimal). "
    "Use null para o que não constar."
)
_CATEGORY_INSTRUCTION = (
    "Acrescente tipo_despesa (ALIMENTACAO, VEICULO ou ESCRITORIO) e explicacao (o motivo, em uma "
    "frase)."
)
DEFAULT_PROMPTS = {
    XML: f"Segue o XML de uma nota fiscal. {_JSON_INSTRUCTION} {_CATEGORY_INSTRUCTION}",
    IMAGE: f"Segue a foto de uma nota fiscal. {_JSON_INSTRUCTION} {_CATEGORY_INSTRUCTION}",
    PDF: f"Segue o PDF de uma nota fiscal. {_JSON_INSTRUCTION} {_CATEGORY_INSTRUCTION}",
}
OCR_PROMPT = f"O texto abaixo foi lido de uma nota fiscal e pode ter erros. {_JSON_INSTRUCTION}\n\n"

# Sampling parameters for OCR text: low temperature and enough tokens for one small JSON object.
OCR_TEMPERATURE = 0.3
OCR_MAX_TOKENS = 400


def attach_prompt(
    documents: DataFrame, configurations: DataFrame, defaults: Mapping[str, str]
) -> DataFrame:
    """Add `prompt_source` and `prompt`, using the first configuration or else the kind's default."""
    first_config = configurations.agg(min_by("prompt", "id").alias("first"))
    configured = first_config.select(empty_to_null("first")).scalar()
    default = coalesce(
        *[when(col("kind") == kind, text) for kind, text in defaults.items()]
    )
    return documents.withColumns(
        {
            "prompt_source": when(configured.isNull(), "default").otherwise(
                "configured"
            ),
            "prompt": coalesce(configured, default),
        }
    )


def is_readable() -> Column:
    """Check whether a row from `with_kind_and_hash` has a supported kind and non-null content."""
    return (col("kind") != UNSUPPORTED) & not_null("imagem_hash")


def _call_outcome() -> Column:
    return (
        when(not_null("error"), "no_reply")
        .when(isnull("extracted"), "bad_reply")
        .otherwise("ok")
    )


@dataclass(frozen=True)
class DocumentReader:
    """Extracts document fields by calling `model(prompt, content_type, text, content)`.

    XML is sent as decoded `text`; images and PDFs are sent as raw bytes in `content`.
    """

    model: Model
    configurations: DataFrame
    default_prompts: Mapping[str, str] = field(default_factory=DEFAULT_PROMPTS.copy)

    def ask(
        self,
        documents: DataFrame,
        condition: Column | None = None,
        reply_type: str = "string",
    ) -> DataFrame:
        """Call the model on `with_kind_and_hash` rows, replacing content with `reply` or `error`."""
        is_xml = col("kind") == XML
        request = {
            "prompt": col("prompt"),
            "content_type": lower("content_type"),
            "text": when(is_xml, decode_utf8("content")),
            "content": when(~is_xml, col("content")),
        }
        with_prompts = attach_prompt(
            documents, self.configurations, self.default_prompts
        )
        return as_service(self.model).ask(
            with_prompts,
            request,
            condition,
            reply_type,
            discard=["content", "prompt", "prompt_source"],
        )

    def read(self, documents: DataFrame, condition: Column | None = None) -> DataFrame:
        """Call `ask` and parse the reply's expense fields into the `extracted` struct.

        The struct is null if `condition` is not met, the call failed, or the reply is not a JSON
        object.
        """
        return self.ask(documents, condition).withColumn(
            "extracted", expense_record("reply")
        )


def filter_readable_documents(uploads: DataFrame) -> DataFrame:
    """Return supported uploads that have non-null content, with their kind and hash."""
    return with_kind_and_hash(uploads.filter(not_null("content"))).filter(
        col("kind") != UNSUPPORTED
    )


def extract_fields(uploads: DataFrame, reader: DocumentReader) -> DataFrame:
    """Extract fields from each readable upload; `outcome` is 'ok', 'bad_reply' or 'no_reply'."""
    responses = reader.read(filter_readable_documents(uploads)).withColumn(
        "outcome", _call_outcome()
    )
    return responses.select(
        "upload_id", "kind", "reply_id", "outcome", "extracted.*", "reply", "error"
    )


def extract_with_ocr(uploads: DataFrame, ocr: Model, model: Model) -> DataFrame:
    """Run `ocr(content, content_type)` on each image, then extract the fields with a chat model.

    The model is called as `model(messages, temperature, max_tokens)`. Images without text skip
    the model call and get the `outcome` 'no_text'.
    """
    images = with_kind_and_hash(uploads.filter(not_null("content"))).filter(
        col("kind") == IMAGE
    )
    ocr_request = {"content": col("content"), "content_type": lower("content_type")}
    ocr_texts = (
        as_service(ocr)
        .ask(images, ocr_request, discard=["content"])
        .select(
            "upload_id",
            col("reply").alias("ocr_text"),
            length("reply").alias("ocr_chars"),
        )
    )
    message = struct(
        lit("user").alias("role"), concat(lit(OCR_PROMPT), "ocr_text").alias("content")
    )
    chat_request = {
        "messages": array(message),
        "temperature": lit(OCR_TEMPERATURE),
        "max_tokens": lit(OCR_MAX_TOKENS),
    }
    responses = as_service(model).ask(
        ocr_texts, chat_request, not_null("ocr_text"), discard=["ocr_text"]
    )
    return responses.withColumn("extracted", expense_record("reply")).select(
        "upload_id",
        "ocr_chars",
        when(isnull("ocr_chars"), "no_text")
        .otherwise(_call_outcome())
        .alias("outcome"),
        "extracted.cnpj",
        "extracted.data_emissao",
        "extracted.valor_total",
        when(not_null("extracted"), CHECKING).alias("status"),
    )
