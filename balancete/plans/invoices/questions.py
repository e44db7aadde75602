"""Text-to-SQL jobs that answer natural-language questions about invoices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.invoices.questions import (
    answer_questions,
    build_sql_replay_service,
)
from balancete.plans.inputs import read_typed_invoice_tables, materialize_typed_tables
from balancete.plans.invoices.loading import load_invoice_archives
from balancete.services import Model
from balancete.sources.tables import Warehouse, read_table


def _answer(
    questions: DataFrame,
    tables: Mapping[str, DataFrame],
    model: Model | None,
    output: Warehouse,
) -> DataFrame:
    answers, question_log = answer_questions(
        questions, tables, model or build_sql_replay_service(questions)
    )
    output.overwrite("question_log", question_log)
    return answers


def answer_invoice_questions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    questions: DataFrame | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Generate SQL for each question with a model and run it against the typed invoice tables.

    `questions` defaults to the `analyst_questions` table, and the default model replays the SQL
    stored with the questions. `question_log` records each question's SQL, column names and any
    error. Raw tables are conformed once, before the first query.
    """
    if questions is None:
        questions = read_table(spark, data_dir, "analyst_questions")
    tables = materialize_typed_tables(
        Warehouse(spark, data_dir), read_typed_invoice_tables(spark, data_dir)
    )
    return _answer(questions, tables, model, Warehouse(spark, output_dir))


def invoice_archives_to_answers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    questions: DataFrame | None = None,
    model: Model | None = None,
) -> DataFrame:
    """Overwrite both invoice tables from the delivered archives and answer questions about them."""
    if questions is None:
        questions = read_table(spark, input_dir, "analyst_questions")
    output = Warehouse(spark, output_dir)
    load_invoice_archives(spark, input_dir, output.folder)
    return _answer(
        questions, read_typed_invoice_tables(spark, output.folder), model, output
    )
