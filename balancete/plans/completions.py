"""Batch inference jobs for a language model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from balancete.functions.columns import not_null
from balancete.operators import completions
from balancete.services import Model
from balancete.sources.tables import Warehouse, read_table


def chat_completions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: Model,
    temperature: float = completions.DEFAULT_TEMPERATURE,
    max_tokens: int = completions.DEFAULT_MAX_TOKENS,
) -> DataFrame:
    """Send each conversation to a model as one request.

    Replies and errors from failed calls are written to the `chat_replies` table.
    """
    turns = read_table(spark, data_dir, "conversations")
    replies = completions.complete_chats(turns, model, temperature, max_tokens)
    return Warehouse(spark, output_dir).overwrite("chat_replies", replies).drop("error")


def prompt_completions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model: Model,
) -> DataFrame:
    """Send each user message to a model as a separate request.

    Replies and errors from failed calls are written to the `prompt_replies` table.
    """
    turns = read_table(spark, data_dir, "conversations")
    prompts = turns.filter((col("role") == "user") & not_null("text")).drop("role")
    replies = completions.complete_prompts(prompts, model)
    return (
        Warehouse(spark, output_dir).overwrite("prompt_replies", replies).drop("error")
    )
