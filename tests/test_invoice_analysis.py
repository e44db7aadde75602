"""Tests for invoice jobs with no SQL equivalent, and edge cases the sample data may not cover."""

import hashlib
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal

import numpy as np
import pytest

from balancete.plans.invoices import audit, billing, partners, products
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import stored_rows


@pytest.fixture(scope="module")
def headers(rough_dir):
    return [
        row
        | {
            "issuer": by_hand.tax_id(row["cpf_cnpj_emitente"]),
            "recipient": by_hand.tax_id(row["cnpj_destinatario"]),
            "amount": by_hand.number(row["valor_nota_fiscal"]),
        }
        for row in stored_rows(rough_dir, "nf_cabecalho")
    ]


def filter_sales(headers):
    return [
        row
        for row in headers
        if row["issuer"] and row["recipient"] not in (None, row["issuer"])
    ]


def test_supplier_groups(spark, rough_dir, headers):
    match_keys = defaultdict(set)
    for row in headers:
        if row["issuer"] and "*" not in row["cpf_cnpj_emitente"]:
            name = by_hand.strip_accents(
                (row["razao_social_emitente"] or "").upper()
            ).strip(" ")
            match_keys[row["issuer"]] |= {
                ("root", row["issuer"][:8]),
                ("name", name),
            } - {("name", "")}
    groups = []
    for issuer, issuer_keys in match_keys.items():
        linked = [group for group in groups if group[1] & issuer_keys]
        groups = [group for group in groups if group not in linked]
        groups.append(
            (
                {issuer}.union(*(group[0] for group in linked)),
                issuer_keys.union(*(group[1] for group in linked)),
            )
        )
    expected = [
        (issuer, min(group), len(group)) for group, _ in groups for issuer in group
    ]
    assert_same_rows(partners.supplier_groups(spark, rough_dir), expected)


def test_trade_network_rank(spark, rough_dir, headers):
    payments = Counter()
    for row in filter_sales(headers):
        if (row["amount"] or 0) > 0:
            payments[row["recipient"], row["issuer"]] += row["amount"]
    expected = by_hand.page_rank(payments, 20, 0.85)
    assert_same_rows(partners.trade_network_rank(spark, rough_dir), expected.items())


def test_supply_chain_reach(spark, rough_dir, headers):
    sales = sorted((row["issuer"], row["recipient"]) for row in filter_sales(headers))
    origin = Counter(seller for seller, _ in sales).most_common(1)[0][0]
    visited, frontier = {origin: (0, None)}, {origin}
    while frontier:
        previously_visited = set(visited)
        for seller, buyer in sales:
            if seller in frontier:
                visited.setdefault(buyer, (visited[seller][0] + 1, seller))
        frontier = set(visited) - previously_visited
    expected = [
        (company, *hops_and_parent) for company, hops_and_parent in visited.items()
    ]
    assert_same_rows(partners.supply_chain_reach(spark, rough_dir), expected)


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, folder_with):
    amounts = {
        "SP": [Decimal(n * n) / 100 - 5 for n in range(40_000)],
        None: [Decimal("9" * 16 + ".99")],
    }
    rows = [
        {"uf_emitente": state, "valor_nota_fiscal": str(amount)}
        for state, values in (amounts | {"RJ": ["nan"]}).items()
        for amount in values
    ]
    result = collect_rows(
        billing.approx_amount_quantiles(spark, folder_with(nf_cabecalho=rows))
    )
    assert {row[:2] for row in result} == {("SP", 40_000), (None, 1)}
    for state, count, *estimates in result:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            rank = bisect_right(amounts[state], estimate)
            assert rank > bisect_left(amounts[state], estimate)
            assert abs(rank - quantile * count) <= 0.002 * count + 1


def test_distinct_partner_estimates(spark, rough_dir):
    groups = defaultdict(list)
    for row in stored_rows(rough_dir, "nf_itens"):
        code = by_hand.text(row["codigo_ncm_sh"])
        issued_at = by_hand.parse_timestamp(row["data_emissao"])
        for period in (f"{issued_at:%Y-%m}", "all") if code and issued_at else ():
            parties = map(
                by_hand.tax_id, (row["cpf_cnpj_emitente"], row["cnpj_destinatario"])
            )
            groups[code, period].append((*parties, by_hand.text(row["chave_acesso"])))
    result = collect_rows(products.approx_distinct_partners(spark, rough_dir))
    assert {row[:3] for row in result} == {
        (*key, len(rows)) for key, rows in groups.items()
    }
    for code, period, _, *estimates in result:
        for estimate, values in zip(estimates, zip(*groups[code, period])):
            assert estimate == pytest.approx(len(set(values) - {None}), rel=0.05, abs=2)


def test_issuer_segments_have_low_within_cluster_variance(spark, rough_dir, headers):
    sales = defaultdict(list)
    for row in headers:
        if row["issuer"] and (row["amount"] or 0) > 0:
            states = [
                (row[name] or "").strip().upper()
                for name in ("uf_emitente", "uf_destinatario")
            ]
            sales[row["issuer"]].append(
                (float(row["amount"]), all(states) and len(set(states)) == 2)
            )
    result = collect_rows(partners.issuer_segments(spark, rough_dir))
    assert_same_rows(
        [row[:4] for row in result],
        [
            (issuer, len(rows), *np.mean(rows, axis=0).tolist())
            for issuer, rows in sales.items()
        ],
    )

    features = np.array([(np.log(row[1]), np.log(row[2]), row[3]) for row in result])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([row[4] for row in result])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.5 * (features**2).sum()


def test_product_code_classifier_trains_and_reports_accuracy(
    spark, sample_dir, output_dir
):
    code_counts = defaultdict(Counter)
    for row in stored_rows(sample_dir, "nf_itens"):
        if product := (row["descricao_produto"] or "").strip(" ").upper():
            code_counts[product].update(filter(by_hand.text, [row["codigo_ncm_sh"]]))
    expected = []
    for product, counts in code_counts.items():
        label = min(counts, key=lambda code: (-counts[code], code), default=None)
        is_holdout = hashlib.md5(product.encode()).hexdigest()[-1] in "0123"
        expected.append(
            (
                product,
                label,
                "unlabelled" if not label else "test" if is_holdout else "train",
            )
        )

    result = collect_rows(products.learn_product_code(spark, sample_dir, output_dir))
    assert_same_rows([row[:3] for row in result], expected)
    accuracy = np.mean(
        [
            label == predicted
            for _, label, subset, predicted in result
            if subset == "test"
        ]
    )
    assert accuracy >= 0.85
    assert stored_rows(output_dir, "product_codes_accuracy")[0][
        "accuracy"
    ] == pytest.approx(accuracy)


def test_number_gaps_within_and_between_blocks(spark, folder_with):
    numbers = [
        "1",
        "003",
        "3",
        "32767",
        "32768",
        "32770",
        " 999999999 ",
        "0000000002",
        "x",
    ]
    rows = [
        {"cpf_cnpj_emitente": "1", "serie": "01", "numero": number}
        for number in numbers
    ]
    gaps_df = audit.invoice_number_gaps(spark, folder_with(nf_cabecalho=rows))
    assert_same_rows(
        collect_rows(gaps_df, "first_missing", "last_missing"),
        [(2, 2), (4, 32766), (32769, 32769), (32771, 999999998)],
    )


def test_purchase_burst_spans_gap_of_exactly_one_day(spark, folder_with):
    timestamps = [
        "08/03/2025 12:00:00",
        "09/03/2025 12:00:00",
        "09/03/2025 12:00:00",
        "10/03/2025 12:00:01",
    ]
    parties = {"cpf_cnpj_emitente": "1", "cnpj_destinatario": "2"}
    rows = [
        parties | {"chave_acesso": str(key), "data_emissao": ts}
        for key, ts in enumerate(timestamps)
    ]
    bursts_df = audit.purchase_bursts(spark, folder_with(nf_cabecalho=rows * 2))
    assert collect_rows(bursts_df, "ended_at", "invoice_count", "total") == [
        (datetime(2025, 3, 9, 12), 3, None)
    ]


def test_item_totals_are_checked_at_full_precision(spark, folder_with):
    cases = {
        "exactly a cent off": ("1", "1.01", "1"),
        "a hair more": ("0.0001", "100.0000000001", "0"),
        "far too large": ("99999999999999.9999", "99999999999.9999999999", "1"),
        "negative and right": ("-2.5", "2", "-5"),
        "no total": ("1", "5", None),
    }
    columns = ("chave_acesso", "quantidade", "valor_unitario", "valor_total")
    items = [dict(zip(columns, (case, *values))) for case, values in cases.items()]
    audit_df = audit.item_consistency_audit(
        spark, folder_with(nf_cabecalho=[], nf_itens=items)
    )
    assert_same_rows(
        collect_rows(audit_df, "chave_acesso"), [("a hair more",), ("far too large",)]
    )


def test_aggregations_handle_empty_tables(spark, folder_with):
    data_dir = folder_with(nf_cabecalho=[], nf_itens=[])
    assert collect_rows(billing.count_invoices(spark, data_dir)) == [(0, 0, 0)]
    assert collect_rows(billing.revenue_rollup(spark, data_dir)) == [
        ("all", None, None, 0, None, None)
    ]
    profile = collect_rows(audit.invoice_column_profile(spark, data_dir))
    assert [row[2:] for row in profile] == [(0, 0, 0, 0, None)] * 48


def test_reports_filter_by_invoice_key_or_city(spark, folder_with):
    cities = {"a": "SÃO PAULO", "b": "SAO PAULO"}
    data_dir = folder_with(
        nf_cabecalho=[
            {"chave_acesso": key, "municipio_emitente": cities[key]} for key in cities
        ],
        nf_itens=[
            {"chave_acesso": key, "valor_total": str(n)} for n, key in enumerate("aab")
        ],
    )
    assert collect_rows(billing.count_invoice_items(spark, data_dir, key="a")) == [
        ("a", 1, 2, 2)
    ]
    assert collect_rows(billing.count_invoice_items(spark, data_dir, key="z")) == [
        ("z", 0, 0, 0)
    ]
    average_df = billing.avg_item_value_by_city(spark, data_dir, city="são paulo")
    assert collect_rows(average_df) == [("SÃO PAULO", 2, 0.5)]
