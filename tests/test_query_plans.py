"""Tests for physical plan properties whose performance impact is only visible at scale."""

import re

import pytest

from balancete import session
from balancete.catalog import jobs
from balancete.session import session_settings

JOBS = jobs()


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain_job(name, data_dir=tiny_dir, **options):
        with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            JOBS[name](spark, data_dir, **options).explain("formatted")
        return capsys.readouterr().out

    return explain_job


def steps(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("filter_ignore_case", 0),
        ("register_listing", 0),
        ("register_page", 0),
        ("leave_return_dates", 0),
        ("decode_xml_documents", 0),
        ("response_text", 0),
        ("text_invoice_fields", 0),
        ("classify_expense", 0),
        ("revenue_by_state", 1),
        ("top_states", 1),
        ("count_invoice_items", 1),
        ("validate_cnpj", 1),
        ("join_header_items", 2),
        ("supplier_concentration", 2),
        ("reconcile_invoice_totals", 3),
    ],
)
def test_jobs_avoid_python_udfs_and_extra_shuffles(plan_of, name, shuffles):
    operators = steps(plan_of(name))
    assert operators.count("Exchange") == shuffles
    assert not [
        op for op in operators if re.search("Python|Arrow|Broadcast|Cartesian", op)
    ]


def test_report_prunes_unused_columns(plan_of):
    assert "struct<uf_emitente:string,valor_nota_fiscal:string>" in plan_of(
        "revenue_by_state"
    )


def test_attach_prompt_prunes_content_column(plan_of):
    assert "content:binary" not in plan_of("attach_prompt")


def test_key_filter_is_pushed_down_to_loaded_tables(
    spark, plan_of, tiny_dir, output_dir
):
    JOBS["load_invoice_archives"](spark, tiny_dir, output_dir)
    plan = plan_of("count_invoice_items", output_dir, key="123")
    assert plan.count("EqualTo(chave_acesso,123)") == 2


@pytest.mark.parametrize(
    "name",
    [
        "document_intake_check",
        "document_intake_save",
        "upload_review_register",
        "intake_stream",
        "invoice_archive_stream",
    ],
)
def test_deduplication_does_not_shuffle_content_column(
    spark, tiny_dir, monkeypatch, name
):
    original_write = session._write_and_read
    exchanges = []

    def record_shuffles(df, *args):
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        exchanges.extend(re.findall(r"^\(\d+\) Exchange\nInput .*", plan, re.MULTILINE))
        return original_write(df, *args)

    monkeypatch.setattr(session, "_write_and_read", record_shuffles)
    monkeypatch.setattr("balancete.sizes._MIN_BYTES_PER_TASK", 2**60)
    options = (
        {} if name == "invoice_archive_stream" else {"model": lambda **request: "{}"}
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        session.materialize(JOBS[name](spark, tiny_dir, **options))
    assert exchanges and not [
        exchange for exchange in exchanges if "content#" in exchange
    ]
