"""Service that replays logged responses to reprocess documents without paying for new calls."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from balancete.functions.columns import as_column
from balancete.functions.replies import blocks_text, first_choice_text
from balancete.operators.keyed import first_per_key
from balancete.services.base import Service
from balancete.sizes import repartition_if_small

VISION, CHAT, OCR = "vision", "chat", "ocr"
HTTP_OK = 200

# Maps each service in the call log to the parser that extracts text from its response body.
RESPONSE_PARSERS = {VISION: blocks_text, CHAT: first_choice_text, OCR: as_column}


@dataclass(frozen=True)
class RecordedService(Service):
    """Service that looks up responses by joining to `answers` on `key`.

    `answers` must have one row per key, with `reply_id` and `body` columns. `read_body` extracts
    the reply from a body and is evaluated only for rows that satisfy the `condition` of `ask`.
    """

    answers: DataFrame
    key: str
    read_body: Callable[[str], Column] = as_column

    def ask(
        self,
        df: DataFrame,
        request: Mapping[str, Column],
        condition: Column | None = None,
        reply_type: str = "string",
        discard: Sequence[str] = (),
    ) -> DataFrame:
        is_requested = lit(True) if condition is None else condition
        responses_df = self.answers.select(self.key, "reply_id", "body")
        joined_df = repartition_if_small(df, self.key).join(
            responses_df, self.key, "left"
        )
        return joined_df.withColumns(
            {
                "reply": when(is_requested, self.read_body("body").cast(reply_type)),
                "reply_id": when(is_requested, col("reply_id")),
                "error": when(
                    is_requested & col("reply_id").isNull(),
                    "no successful call is logged",
                ),
            }
        ).drop("body", *discard)


def filter_successful_calls(call_log: DataFrame, *services: str) -> DataFrame:
    """Filter the `model_replies` log to successful calls to any of the given services."""
    return call_log.filter(
        (col("http_status") == HTTP_OK) & col("service").isin(*services)
    )


def recorded_replies(call_log: DataFrame, service: str) -> RecordedService:
    """Build a service that replays the first successful logged call for each upload."""
    calls_df = filter_successful_calls(call_log, service).select(
        "upload_id", "reply_id", "body"
    )
    first_calls_df = first_per_key(calls_df, ["upload_id"], ["reply_id"])
    return RecordedService(first_calls_df, "upload_id", RESPONSE_PARSERS[service])
