"""Tests for report boundary conditions, with manually calculated expected results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from balancete.catalog import jobs
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def run(spark, folder_with):
    return lambda name, **tables: jobs()[name](spark, folder_with(**tables))


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


def test_access_key_audit(run):
    # The weighted digit sum is 179 and 179 mod 11 = 3, so the check digit is 11 - 3 = 8.
    base_key = (
        "35" + "2501" + "00000000000001" + "55" + "001" + "000000002" + "1" + "00000000"
    )
    valid_key = base_key + "8"
    invalid_key = base_key + "1"
    headers = table(
        "chave_acesso data_emissao cpf_cnpj_emitente serie numero",
        (valid_key, "31/01/2025 23:59:59", "00.000.000/0000-01", "1", "0002"),
        (valid_key, "2025-02-01", "***.2", "x", "3"),
        (valid_key, "2024-01-01", "2", "10", None),
        (invalid_key,),
        (base_key,),
        (None,),
    )
    findings = {
        "month_differs": 2,
        "number_differs": 1,
        "issuer_differs": 1,
        "series_differs": 1,
    }
    expected = [(valid_key, *finding) for finding in findings.items()]
    expected += [(invalid_key, "check_digit", 1), (base_key, "malformed", 1)]
    assert_same_rows(run("access_key_audit", nf_cabecalho=headers), expected)


def test_totals_are_reconciled_to_the_cent(run):
    headers = table(
        "chave_acesso valor_nota_fiscal", *zip("abcd", ["0.3", "1", "1", "1"])
    )
    items = table(
        "chave_acesso numero_produto valor_total",
        *[("a", "1", "0.1"), ("a", "1", "0.10"), ("a", "2", "0.2")],
        *[("b", "1", "1.005"), ("c", "1", "1"), ("c", "2", "nan"), ("e", "1", "2")],
    )
    result_df = run("reconcile_invoice_totals", nf_cabecalho=headers, nf_itens=items)
    assert_same_rows(
        collect_rows(result_df, "chave_acesso", "item_count", "difference", "finding"),
        [
            ("a", 2, 0, "balanced"),
            ("b", 1, Decimal("-0.01"), "differs"),
            ("c", 2, 0, "unreadable"),
            ("d", 0, None, "no_items"),
            ("e", 1, None, "no_header"),
        ],
    )


def test_price_outlier_threshold_of_5x_is_exclusive(run):
    prices = ["1.99", "2", "10", "10", "10", "11", "11", "11", "50", "50.01", "0"]
    rows = [(" café", "kg", price) for price in prices] + [
        ("chá", "kg", p) for p in prices[1:]
    ]
    items = table("descricao_produto unidade valor_unitario", *rows)
    assert_same_rows(
        run("unit_price_outliers", nf_itens=items).drop(
            "chave_acesso", "numero_produto"
        ),
        [("CAFÉ", "KG", Decimal(price), 10, 10) for price in ("1.99", "50.01")],
    )


def test_abc_classes_change_at_exactly_80_and_95_percent(run):
    amounts = [
        ("1", "79"),
        ("01", "1"),
        ("2", "15"),
        ("4", "2.5"),
        ("3", "2.5"),
        ("5", "-9"),
    ]
    headers = table("cpf_cnpj_emitente valor_nota_fiscal", *amounts)
    curve = run("issuer_abc_curve", nf_cabecalho=headers).collect()
    assert_same_rows(
        [
            (int(row.issuer), row.place, row.cumulative_revenue, row.abc_class)
            for row in curve
        ],
        [
            (1, 1, 80, "A"),
            (2, 2, 95, "B"),
            (3, 3, Decimal("97.5"), "C"),
            (4, 4, 100, "C"),
        ],
    )


def test_growth_requires_previous_month_revenue(run):
    dates = ["2024-12-31", "2025-01-01", "2025-03-01", "2025-04-01"]
    headers = table(
        "chave_acesso data_emissao valor_nota_fiscal",
        *zip("abcd", dates, ["4", "5", None, "1"]),
    )
    trend_df = run("monthly_revenue_trend", nf_cabecalho=headers).sort("issue_month")
    expected = [(4, None), (9, 0.25), (9, None), (10, None)]
    assert collect_rows(trend_df, "running_revenue", "growth") == expected


def test_interstate_flows_are_netted_against_reverse_flows(run):
    sales = [
        ("sp ", "RJ", "3"),
        ("SP", "SP", "1"),
        ("RJ", "SP", "5"),
        ("AM", "SP", None),
    ]
    headers = table(
        "uf_emitente uf_destinatario valor_nota_fiscal", *sales, ("SP", " ", "9")
    )
    assert_same_rows(
        run("interstate_flows", nf_cabecalho=headers).drop("invoice_count"),
        [
            ("SP", "RJ", 3, 0.75, -2),
            ("SP", "SP", 1, 0.25, 0),
            ("RJ", "SP", 5, 1.0, 2),
            ("AM", "SP", 0, None, 0),
        ],
    )


def test_expense_matching_prefers_non_cancelled_invoices(run):
    headers = table(
        "chave_acesso cpf_cnpj_emitente data_emissao valor_nota_fiscal evento_mais_recente",
        ("a", "191", "2025-01-01 23:59:59", "5", "Cancelamento"),
        ("b", "191", "2025-01-01", "5", None),
        ("c", "191", "2025-01-01", "6", "Cancelamento"),
    )
    register = table(
        "id cnpj data_emissao valor_total",
        (1, "00.000.000/0001-91", "01/01/2025", "5.00"),
        (2, "191", "2025-01-01", "6"),
        (3, "191", "2025-01-02", "5"),
        (4, "none", "2025-01-01", "5"),
    )
    assert_same_rows(
        run(
            "match_register_to_invoices",
            nf_cabecalho=headers,
            invoice_register=register,
        ),
        [
            (1, 2, "b", "matched"),
            (2, 1, "c", "cancelled"),
            (3, 0, None, "unmatched"),
            (4, 0, None, "incomplete"),
        ],
    )


def test_repeated_calls_are_detected_across_midnight(run):
    before_midnight = datetime(2025, 4, 1, 23, 59, 59)
    midnight = datetime(2025, 4, 2)
    usage = '{"usage": {"total_tokens": 7}}'
    calls = table(
        "reply_id upload_id service replied_at http_status body",
        (1, 1, "vision", before_midnight, None, usage),
        (2, 1, "vision", midnight, 200, usage),
        (3, 1, "vision", midnight, 500, usage),
        (4, 2, "vision", midnight, 200, usage[:-1]),
    )
    assert_same_rows(
        run("model_call_report", model_replies=calls).drop("service"),
        [(date(2025, 4, 1), 1, 1, 1, 0, 0, 0), (date(2025, 4, 2), 3, 2, 1, 1, 1, 7)],
    )


def test_history_ends_at_the_first_delete(run):
    requests = table(
        "request_id operacao id cnpj",
        *[(9, "update", 1, "too late"), (7, "delete", 1), (8, "delete", 1)],
        *[(5, "update", 1, None), (5, "update", 1, None), (6, "update", 3, "unknown")],
    )
    register = table("id cnpj", (1, "old"), (2, "untouched"))
    history_df = run(
        "register_history", invoice_register=register, api_requests=requests
    )
    assert_same_rows(
        collect_rows(
            history_df,
            "id",
            "version_no",
            "from_request",
            "to_request",
            "ended_by",
            "cnpj",
        ),
        [
            (1, 1, None, 5, "update", "old"),
            (1, 2, 5, 7, "delete", None),
            (2, 1, None, None, None, "untouched"),
        ],
    )
