"""Tests for applying a request log to the invoice register and the configuration."""

import random
import re

import pytest

from balancete.plans.expenses import intake, register, validation
from balancete.schemas import EDITABLE_FIELDS, REGISTER_COLUMNS
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import stored_rows


def replay_requests(initial_rows, requests):
    """Apply requests in ID order and return the final register rows and rejected request IDs."""
    rows = {row["id"]: dict(row) for row in initial_rows}
    inserted = []
    rejected_ids = set()
    max_id = max(rows, default=0)
    for request_id, request in sorted(
        {row["request_id"]: row for row in requests}.items()
    ):
        existing_hashes = {
            row["imagem_hash"] for row in [*rows.values(), *inserted]
        } - {None}
        if (
            request["operacao"] == "add"
            and request["imagem_hash"] not in existing_hashes
        ):
            inserted.append(
                request | {"id": max_id + len(inserted) + 1, "status": "PROCESSADO"}
            )
        elif request["operacao"] == "add" or request["id"] not in rows:
            rejected_ids.add(request_id)
        elif request["operacao"] == "delete":
            del rows[request["id"]]
        else:
            rows[request["id"]] |= {name: request.get(name) for name in EDITABLE_FIELDS}
    return [
        tuple(map(row.get, REGISTER_COLUMNS)) for row in [*rows.values(), *inserted]
    ], rejected_ids


@pytest.mark.parametrize("stored_ids", [range(0), range(-3, 30)])
def test_apply_requests_matches_sequential_replay(
    spark, folder_with, output_dir, stored_ids
):
    rng = random.Random(6)
    hashes = [None, *"abcdefghijklmnopqrst"]
    initial_rows = [
        {"id": id_, "cnpj": "old", "imagem_hash": rng.choice(hashes)}
        for id_ in stored_ids
    ]
    requests = [
        {
            "request_id": request_id,
            "operacao": rng.choice(["add", "add", "update", "update", "delete"]),
            "id": rng.choice([None, *range(-3, 40)]),
            "cnpj": rng.choice([None, str(request_id)]),
            "imagem_hash": rng.choice(hashes),
        }
        for request_id in rng.sample(range(1000), 250)
    ]
    data_dir = folder_with(
        invoice_register=initial_rows, api_requests=requests + requests[:50]
    )
    expected, rejected_ids = replay_requests(initial_rows, requests)
    assert_same_rows(
        register.apply_register_requests(spark, data_dir, output_dir), expected
    )
    rejects = stored_rows(output_dir, "refused_requests")
    assert sorted(row["request_id"] for row in rejects) == sorted(rejected_ids)


def test_source_register_is_not_overwritten(spark, folder_with):
    data_dir = folder_with(invoice_register=[{"id": 1}], api_requests=[])
    with pytest.raises(ValueError, match="must differ"):
        register.apply_register_requests(spark, data_dir, data_dir)
    assert len(stored_rows(data_dir, "invoice_register")) == 1


def test_all_forms_are_split_by_validity_and_registration_is_idempotent(
    spark, tiny_dir, output_dir
):
    reasons = dict(
        collect_rows(validation.validate_invoices(spark, tiny_dir, output_dir))
    )
    for table, is_valid in (("valid_forms", True), ("invalid_forms", False)):
        expected = [
            request_id
            for request_id, reason in reasons.items()
            if (reason is None) == is_valid
        ]
        assert sorted(
            row["request_id"] for row in stored_rows(output_dir, table)
        ) == sorted(expected)
    saved_counts = [
        intake.review_and_register(spark, tiny_dir, output_dir)
        .filter("outcome = 'saved'")
        .count()
        for _ in range(2)
    ]
    assert saved_counts[0] > 0 == saved_counts[1]


def test_upsert_inserts_first_configuration(spark, folder_with, output_dir):
    prompts = {1: "first", 2: "", 3: None}
    requests = [
        {"request_id": n, "operacao": "configure", "prompt": p}
        for n, p in prompts.items()
    ]
    data_dir = folder_with(configurations=[], api_requests=requests * 2)
    assert collect_rows(register.upsert_configuration(spark, data_dir, output_dir)) == [
        (1, "", 2)
    ]
    assert [
        row["request_id"] for row in stored_rows(output_dir, "refused_configurations")
    ] == [3]


def test_pagination_returns_full_pages_despite_id_gaps(spark, folder_with):
    ids = list(range(-5, 70, 3))
    data_dir = folder_with(invoice_register=[{"id": id_} for id_ in reversed(ids)])
    pages = [
        [row.id for row in register.register_page(spark, data_dir, page=n).collect()]
        for n in (1, 3, 4)
    ]
    assert pages == [ids[:10], ids[20:], []]
    assert (-5,) in collect_rows(register.filter_odd_ids(spark, data_dir), "id")
    with pytest.raises(ValueError, match="page_size"):
        register.register_pages(spark, data_dir, page_size=0)


@pytest.mark.parametrize("page", [2, 11, 26, 27, 2**40])
def test_deep_pagination_keeps_sort_limit_bounded(
    spark, folder_with, monkeypatch, capsys, page
):
    monkeypatch.setattr("balancete.operators.ordering.MAX_SORTED_SKIP", 5)
    ids = [
        -(2**63),
        *range(0, 400, 2),
        *(3**n for n in range(6, 39)),
        *range(2**63 - 20, 2**63),
    ]
    data_dir = folder_with(invoice_register=[{"id": id_} for id_ in reversed(ids)])
    page_df = register.register_page(spark, data_dir, page=page)
    assert [row.id for row in page_df.collect()] == ids[(page - 1) * 10 : page * 10]
    page_df.explain()
    assert all(
        int(limit) <= 15
        for limit in re.findall(r"limit=(\d+)", capsys.readouterr().out)
    )
