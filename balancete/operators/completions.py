"""Batch inference for chat conversations and single prompts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    asc_nulls_last,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from balancete.functions.columns import not_null
from balancete.services import LiveService, Model, as_service

# Default sampling parameters for chat requests, and the reply used when a model returns no text.
DEFAULT_TEMPERATURE = 0.7
DEFAULT_MAX_TOKENS = 300
FALLBACK_REPLY = "Não foi possível gerar uma resposta para o prompt."


def complete_chats(
    turns: DataFrame,
    model: Model,
    temperature: float = DEFAULT_TEMPERATURE,
    max_tokens: int = DEFAULT_MAX_TOKENS,
) -> DataFrame:
    """Call `model(messages, temperature, max_tokens)` once per conversation, regardless of size.

    `messages` is a single-pass iterable of dicts with `role` and `content`, ordered by turn
    (nulls last), role and text. Messages are streamed from Spark's sort, which can spill to disk.
    """
    service = as_service(model)
    if not isinstance(service, LiveService):
        raise TypeError("conversations can be sent only to a live model")
    options = {"temperature": float(temperature), "max_tokens": max_tokens}
    responses = service.ask_in_groups(
        turns.filter(not_null("role", "text")),
        key="conv_id",
        order_by=[asc_nulls_last("turn"), "role", "text"],
        argument="messages",
        item=struct("role", col("text").alias("content")),
        options=options,
    )
    option_cols = [lit(value).alias(name) for name, value in options.items()]
    message_count = col("items").try_cast("int").alias("message_count")
    return responses.select("conv_id", message_count, *option_cols, "reply", "error")


def complete_prompts(
    prompts: DataFrame, model: Model, prompt_col: str = "text"
) -> DataFrame:
    """Call `model(prompt)` once per row and concatenate the text chunks it returns.

    The prompt column is replaced by `piece_count`, `reply` and `error`.
    """
    responses = as_service(model).ask(
        prompts,
        {"prompt": col(prompt_col)},
        reply_type="array<string>",
        discard=[prompt_col],
    )
    chunk_count = when(col("error").isNull(), coalesce(array_size("reply"), lit(0)))
    reply = when(chunk_count == 0, FALLBACK_REPLY).otherwise(array_join("reply", ""))
    passthrough_cols = [name for name in prompts.columns if name != prompt_col]
    return responses.select(
        *passthrough_cols,
        chunk_count.alias("piece_count"),
        reply.alias("reply"),
        "error",
    )
