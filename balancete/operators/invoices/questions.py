"""Text-to-SQL: a model generates SQL for each question, which is validated and run on Spark."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, Row
from pyspark.sql.functions import col, count, lit

from balancete.operators.readonly_sql import (
    QueryRejectedError,
    ReadOnlySql,
    refusing_faulty_query,
)
from balancete.services import Model, RecordedService, as_service
from balancete.session import run_concurrently, scratch_dir

ANSWERED = "answered"
OFF_TOPIC = "off_topic"
REFUSED = "refused"

FEW_SHOT_EXAMPLES = {
    "Quantas notas existem ao todo?": "SELECT count(*) AS notas FROM notas_fiscais_cabecalho",
    "Quantos itens tem cada nota?": (
        "SELECT chave_acesso, count(*) AS itens FROM notas_fiscais_itens GROUP BY chave_acesso"
    ),
    "Quanto vale, em média, um item vendido em Curitiba?": (
        "SELECT avg(item.valor_total) AS valor_medio FROM notas_fiscais_itens item "
        "JOIN notas_fiscais_cabecalho nota USING (chave_acesso) "
        "WHERE upper(nota.municipio_emitente) = upper('Curitiba')"
    ),
    "Quais são os três estados que mais faturam?": (
        "SELECT uf_emitente, sum(valor_nota_fiscal) AS faturamento FROM notas_fiscais_cabecalho "
        "GROUP BY uf_emitente ORDER BY faturamento DESC LIMIT 3"
    ),
}

_PROMPT_TEMPLATE = """\
Traduza a pergunta para uma única consulta de leitura em Spark SQL e responda somente com ela.
Se a pergunta não puder ser respondida com as tabelas abaixo, responda com um texto vazio.
Compare textos com upper() dos dois lados e dê um nome a cada coluna calculada.

Hoje é {today}.

Tabelas:
{tables}

Exemplos:
{examples}"""

_LOG_SCHEMA = pa.schema(
    {
        "question_id": pa.int64(),
        "question": pa.string(),
        "sql": pa.string(),
        "outcome": pa.string(),
        "error": pa.string(),
        "result_rows": pa.int64(),
        "result_columns": pa.list_(pa.string()),
    }
)


class _QueryAttempt(NamedTuple):
    question_id: int
    question: str
    sql: str | None
    outcome: str
    error: str | None = None
    result_rows: int = 0
    result_columns: list[str] | None = None


def build_sql_prompt(tables: Mapping[str, DataFrame], today: date) -> str:
    """Build the model instructions from the table schemas, current date and few-shot examples."""
    return _PROMPT_TEMPLATE.format(
        today=today.isoformat(),
        tables="\n".join(
            f"{name} ({table.schema.toDDL()})" for name, table in tables.items()
        ),
        examples="\n".join(
            f"-- {question}\n{sql}" for question, sql in FEW_SHOT_EXAMPLES.items()
        ),
    )


def build_sql_replay_service(questions: DataFrame) -> RecordedService:
    """Build a service that replays the recorded `model_sql` for each question."""
    responses = questions.selectExpr(
        "question_id", "question_id AS reply_id", "model_sql AS body"
    )
    return RecordedService(responses, "question_id")


def _format_answers(result: DataFrame) -> DataFrame:
    """Format each result row as a pipe-delimited `answer` string."""
    names = [f"c{index}" for index in range(len(result.columns))]
    values = ", ".join(f"coalesce(string({name}), 'NULL')" for name in names)
    return result.toDF(*names).selectExpr(f"concat_ws('|', {values}) AS answer")


def _try_run_query(sql: ReadOnlySql, folder: str, asked: Row) -> _QueryAttempt:
    """Run one question's SQL to completion, since some errors only surface at runtime.

    Cluster and storage failures are not query errors, so they propagate to the caller.
    """
    make_attempt = partial(
        _QueryAttempt, asked.question_id, asked.question, asked.reply
    )
    if asked.error:
        return make_attempt(REFUSED, asked.error)
    if not (asked.reply or "").strip():
        return make_attempt(OFF_TOPIC)
    observation = Observation()
    try:
        with refusing_faulty_query():
            result = sql.query(asked.reply)
            answer = _format_answers(result).observe(
                observation, count("*").alias("rows")
            )
            answer.write.parquet(f"{folder}/question_id={asked.question_id}")
    except QueryRejectedError as error:
        return make_attempt(REFUSED, str(error))
    return make_attempt(
        ANSWERED, result_rows=observation.get["rows"], result_columns=result.columns
    )


def answer_questions(
    questions: DataFrame,
    tables: Mapping[str, DataFrame],
    model: Model,
    today: date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Generate SQL with `model(question, instructions)` and run the queries that pass validation.

    Returns the answers and a log with each question's SQL and error. A question has one answer
    row per result row, or a single row with a null `answer` if there are no results. Only the
    questions and model responses are collected to the driver; query results stay distributed and
    are never sent to the model.
    """
    spark = questions.sparkSession
    instructions = lit(build_sql_prompt(tables, today or date.today()))
    responses = as_service(model).ask(
        questions.select("question_id", "question"),
        {"question": col("question"), "instructions": instructions},
    )
    folder = scratch_dir(spark)
    run_query = partial(_try_run_query, ReadOnlySql(spark, tables), folder)
    attempts = run_concurrently(
        spark, *[partial(run_query, row) for row in responses.collect()]
    )

    log = spark.createDataFrame(
        pa.Table.from_pylist([attempt._asdict() for attempt in attempts], _LOG_SCHEMA)
    )
    answers = log.filter(col("result_rows") == 0).select(
        "question_id", "outcome", lit(None).cast("string").alias("answer")
    )
    paths = [
        f"{folder}/question_id={attempt.question_id}"
        for attempt in attempts
        if attempt.result_rows
    ]
    if paths:
        reader = spark.read.schema("answer string, question_id bigint").option(
            "basePath", folder
        )
        results = reader.parquet(*paths).withColumn("outcome", lit(ANSWERED))
        answers = answers.unionByName(results)
    return answers, log
