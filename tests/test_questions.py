"""Tests for text-to-SQL question answering and read-only SQL validation."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError

from balancete import cli
from balancete.operators.invoices.questions import (
    answer_questions,
    build_sql_replay_service,
)
from balancete.operators.readonly_sql import QueryRejectedError, ReadOnlySql
from balancete.plans.adhoc import run_saved_queries, run_user_sql
from balancete.plans.invoices.questions import (
    answer_invoice_questions,
    invoice_archives_to_answers,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import write_input_files, build_header_csv, build_zip
from tests.support.tables import connect_duckdb, create_df, stored_rows


@pytest.fixture(scope="module")
def guarded(spark):
    spark.range(5).createOrReplaceTempView("salaries")
    return ReadOnlySql(spark, {"notes": spark.range(3)})


@pytest.mark.parametrize(
    "sql",
    [
        "select count(*) from NOTES;",
        "-- a comment\nSELECT count(*) FROM notes ; /* done; */ -- really\n",
        "SELECT count(*) FROM notes WHERE 'drop; --' <> 'x; -- y'",
        "WITH salaries AS (SELECT * FROM notes) SELECT count(*) FROM salaries",
        "(SELECT (SELECT count(*) FROM notes))",
        "SELECT max(n) FROM VALUES (3) AS fixed(n)",
    ],
)
def test_read_only_queries_run(guarded, sql):
    assert collect_rows(guarded.query(sql)) == [(3,)]


# These malicious SQL statements are synthetic test data.
@pytest.mark.parametrize(
    "sql",
    [
        "DROP VIEW notes",
        "SET spark.sql.ansi.enabled = false",
        "SELECT 1; DROP VIEW notes;",
        "BEGIN DROP VIEW notes; END",
        "EXECUTE IMMEDIATE 'DROP VIEW notes'",
        "WITH c AS (SELECT 1) INSERT OVERWRITE DIRECTORY '{folder}/leak' USING csv SELECT * FROM c",
        "FROM notes INSERT OVERWRITE DIRECTORY '{folder}/leak' USING csv SELECT *",
        "SELECT * FROM salaries",
        "SELECT * FROM notes WHERE id IN (SELECT id FROM IDENTIFIER('sal' || 'aries'))",
        "SELECT * FROM salaries, (WITH salaries AS (SELECT 1) SELECT * FROM salaries)",
        "SELECT * FROM text.`{folder}`",
        "SELECT nope FROM json.`{folder}`",
        "WITH c AS (SELECT (SELECT nope FROM json.`{folder}`)) SELECT * FROM c",
        "WITH c AS (SELECT 1) SELECT * FROM c, LATERAL (SELECT nope FROM json.`{folder}`)",
        "SELECT nope FROM IDENTIFIER('json.' || '`{folder}`')",
        "SELECT * FROM explode(array((SELECT nope FROM json.`{folder}`)))",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.home')",
        "SELECT (SELECT try_reflect('java.lang.System', 'getProperty', 'user.home')) FROM notes",
        "SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'getProperty', 'user.home')",
        "SELECT '${{env:HOME}}'",
        "SELECT TRANSFORM(id) USING 'cat' FROM notes",
        "SELECT missing FROM notes",
        "Não entendi.",
    ],
)
def test_unsafe_or_invalid_sql_is_rejected_before_execution(
    spark, guarded, tmp_path, jobs_of, sql
):
    def assert_rejected():
        with pytest.raises(QueryRejectedError) as exc_info:
            guarded.query(
                sql.format(
                    folder=write_input_files(tmp_path, {"a.json": b'{"secret": 1}'})
                )
            )
        assert "secret" not in str(exc_info.value)

    assert jobs_of(assert_rejected) == 0
    assert spark.table("notes").count() == 3
    assert not (tmp_path / "leak").exists()


def test_archives_to_answers_with_custom_model(spark, tmp_path, output_dir):
    today = date.today().isoformat()

    def fake_model(question, instructions):
        for fragment in (
            today,
            "valor_nota_fiscal DECIMAL(18,2)",
            "numero_produto INT",
            "GROUP BY",
        ):
            assert fragment in instructions
        if question == "timeout":
            raise TimeoutError
        return question

    questions = [
        "SELECT count(*) AS n, max(uf_emitente) AS n FROM notas_fiscais_cabecalho",
        "SELECT * FROM notas_fiscais_itens",
        "SELECT 1 / (count(*) - count(*)) FROM notas_fiscais_cabecalho",
        " \n",
        "timeout",
    ]
    questions_df = create_df(
        spark, "question_id bigint, question string", enumerate(questions)
    )
    other_answers = [
        (1, "answered", None),
        (2, "refused", None),
        (3, "off_topic", None),
        (4, "refused", None),
    ]
    archives_by_answer = {
        "2|NULL": build_zip({"Cabecalho.csv": build_header_csv({}, {})}),
        "0|NULL": b"no archive",
    }
    for expected_answer, archive in archives_by_answer.items():
        input_dir = write_input_files(tmp_path / "in", {"a.zip": archive})
        answers_df = invoice_archives_to_answers(
            spark, input_dir, output_dir, questions=questions_df, model=fake_model
        )
        assert_same_rows(answers_df, [(0, "answered", expected_answer), *other_answers])


def test_answer_questions_propagates_storage_errors(spark, tmp_path, monkeypatch):
    file_path = write_input_files(tmp_path, {"file": b"x"}) + "/file"
    monkeypatch.setattr(
        "balancete.operators.invoices.questions.scratch_dir", lambda _: file_path
    )
    schema = "question_id bigint, question string, model_sql string"
    questions_df = create_df(spark, schema, [(1, "?", "SELECT 1")])
    with pytest.raises(Py4JJavaError):
        answer_questions(questions_df, {}, build_sql_replay_service(questions_df))


def test_user_sql_exposes_each_hr_workbook_as_a_table(spark, folder_with):
    data_dir = folder_with(
        rh_ativos=[{"matricula": "1"}, {"matricula": "2"}],
        rh_ocorrencias=[
            {"matricula": "1", "planilha": "exterior"},
            {"matricula": "2", "planilha": "ferias"},
        ],
    )
    sql = "SELECT matricula FROM ativos ANTI JOIN exterior USING (matricula)"
    assert collect_rows(run_user_sql(spark, data_dir, sql=sql)) == [("2",)]


def test_saved_queries_write_results_or_are_rejected(spark, folder_with, output_dir):
    queries = [
        "SELECT matricula, empresa AS Matricula, 1.5 AS `Máx.; (R$)` FROM ativos;",
        "SELECT * FROM ativos WHERE false",
        "SELECT raise_error(matricula) IS NULL FROM ativos",
        "CREATE OR REPLACE TEMPORARY VIEW ativos AS SELECT 1",
        "-- to do",
        None,
    ]
    data_dir = folder_with(
        rh_ativos=[{"matricula": "7", "empresa": "A"}],
        analyst_sql=[{"query_id": n, "sql_text": sql} for n, sql in enumerate(queries)],
    )
    log_df = run_saved_queries(spark, data_dir, output_dir)
    assert_same_rows(
        collect_rows(log_df, "query_id", "outcome", "result_rows"),
        [
            (0, "stored", 1),
            (1, "stored", 0),
            *[(n, "refused", None) for n in range(2, 6)],
        ],
    )
    expected = [{"matricula": "7", "Matricula_": "A", "Máx.; (R$)": 1.5}]
    assert stored_rows(output_dir, "query_0") == expected
    cli.main(
        [
            "run_user_sql",
            data_dir,
            "--sql",
            queries[0],
            "--save",
            f"{output_dir}/one.parquet",
        ]
    )
    assert stored_rows(output_dir, "one") == expected


def test_sample_saved_queries_match_duckdb(spark, sample_dir, output_dir):
    log = run_saved_queries(spark, sample_dir, output_dir).collect()
    rejected_ids = {entry.query_id for entry in log if entry.outcome == "refused"}
    assert rejected_ids == {4, 7, 9, 11, 13, 15, 17, 19, 21, 24, 26, 28, 30}
    connection = connect_duckdb(sample_dir)
    connection.sql("FROM rh_ativos").create_view("ativos")
    for sheet in ("admissao_abril", "afastamentos", "desligados", "exterior", "ferias"):
        connection.sql(f"FROM rh_ocorrencias WHERE planilha = '{sheet}'").create_view(
            sheet
        )
    queries = {
        row["query_id"]: row["sql_text"]
        for row in stored_rows(sample_dir, "analyst_sql")
    }
    for query_id in (5, 8, 12, 14, 23, 25):
        actual = [
            tuple(row.values()) for row in stored_rows(output_dir, f"query_{query_id}")
        ]
        assert_same_rows(actual, connection.sql(queries[query_id]).fetchall())
