"""Logging, reply parsing and usage reporting for external service calls."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_sum,
    when,
)

from balancete.functions.columns import not_null
from balancete.functions.replies import expense_record, total_tokens
from balancete.operators.expenses.extraction import DocumentReader
from balancete.operators.ordering import with_row_number
from balancete.operators.skew import skew_join
from balancete.services import LiveService, as_service
from balancete.services.recorded import (
    RESPONSE_PARSERS,
    CHAT,
    HTTP_OK,
    VISION,
    filter_successful_calls,
)


def extract_reply_texts(call_log: DataFrame) -> DataFrame:
    """Extract `reply_text` from successful model calls; null if the body is malformed or has none."""
    text_by_service = [
        when(col("service") == service, RESPONSE_PARSERS[service]("body"))
        for service in (VISION, CHAT)
    ]
    return filter_successful_calls(call_log, VISION, CHAT).select(
        "reply_id",
        "upload_id",
        "service",
        coalesce(*text_by_service).alias("reply_text"),
    )


def parse_replies(replies: DataFrame) -> DataFrame:
    """Add the expense fields in `reply_text` and a `parsed` flag, true if it is a JSON object."""
    records = replies.withColumn("record", expense_record("reply_text"))
    return records.select(
        *replies.columns, not_null("record").alias("parsed"), "record.*"
    )


def log_new_calls(
    documents: DataFrame, reader: DocumentReader, last_reply_id: int
) -> DataFrame:
    """Call the model once per document and return the new call log rows.

    The model must return the HTTP status and the raw body; both are null if it raises. Reply ids
    start at `last_reply_id + 1`, ordered by reply timestamp. Timestamps are in UTC.
    """
    service = as_service(reader.model)
    if not isinstance(service, LiveService):
        raise TypeError("only the calls of a live model can be logged")
    send = service.function

    def send_with_timestamp(**request: Any) -> tuple[int | None, str | None, datetime]:
        status, body = send(**request)
        return status, body, datetime.now(UTC)

    timestamped_reader = replace(
        reader, model=replace(service, function=send_with_timestamp)
    )
    reply_schema = "struct<http_status: int, body: string, replied_at: timestamp_ntz>"
    calls = timestamped_reader.ask(documents, reply_type=reply_schema).select(
        "upload_id", "reply.*"
    )
    fallback_timestamp = lit(f"{datetime.now(UTC):%Y-%m-%d %H:%M:%S.%f}").cast(
        "timestamp_ntz"
    )
    replied_at = coalesce("replied_at", fallback_timestamp)
    calls = calls.withColumns({"service": lit(VISION), "replied_at": replied_at})
    return with_row_number(
        calls, ["replied_at", "upload_id"], "reply_id", first=last_reply_id + 1
    )


def daily_call_report(call_log: DataFrame) -> DataFrame:
    """Aggregate calls, failures and token usage by service and day.

    For each upload and service, `retries` are preceded only by failures, and `wasted` calls come
    after a success. Both are derived from the first call and first success ids to avoid a sort.
    """
    succeeded = col("http_status").eqNullSafe(HTTP_OK)
    group_keys = ["upload_id", "service"]
    reply_id = col("reply_id")
    calls = call_log.select(
        *group_keys,
        reply_id,
        col("replied_at").cast("date").alias("call_day"),
        succeeded.alias("succeeded"),
        when(succeeded, total_tokens("body")).alias("tokens"),
    )
    first_reply_ids = calls.groupBy(*group_keys).agg(
        F.min(reply_id).alias("first_call"),
        F.min(when(col("succeeded"), reply_id)).alias("first_success"),
    )
    is_wasted = coalesce(reply_id > col("first_success"), lit(False))
    return (
        skew_join(calls, first_reply_ids, group_keys)
        .groupBy("service", "call_day")
        .agg(
            count("*").alias("calls"),
            count_distinct("upload_id").alias("upload_count"),
            count_if(~col("succeeded")).alias("failed"),
            count_if((reply_id > col("first_call")) & ~is_wasted).alias("retries"),
            count_if(is_wasted).alias("wasted"),
            try_sum(coalesce("tokens", lit(0))).alias("total_tokens"),
        )
    )
