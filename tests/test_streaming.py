"""Check that streaming results match batch results across micro-batches, restarts and replays."""

import os
import random
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from balancete.plans.expenses.register import register_listing
from balancete.plans.invoices.billing import count_invoices
from balancete.schemas import HEADER_TABLE, ITEM_TABLE, REGISTER_COLUMNS
from balancete.session import get_shared_dir
from balancete.sources.tables import Warehouse, read_table
from balancete.statements import load_statement
from balancete.streaming import batches
from balancete.streaming.batches import TriggerConfig
from balancete.streaming.daily_revenue import daily_revenue_stream
from balancete.streaming.header_items import header_item_stream
from balancete.streaming.intake import intake_stream
from balancete.streaming.invoice_archives import invoice_archive_stream
from balancete.streaming.register_changes import (
    StreamingRegister,
    register_changes_stream,
)
from balancete.streaming.state import BatchHistory, KeyIndex
from balancete.streaming.upload_traffic import upload_traffic_stream
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import (
    write_input_files,
    build_header_csv,
    build_item_csv,
    make_upload,
    build_zip,
)
from tests.support.tables import add_file, connect_duckdb, create_df, stored_rows


@pytest.fixture
def landing(tmp_path):
    return str(tmp_path / "landing")


@pytest.fixture
def crash_then_resume(monkeypatch):
    """Fail a stream after its first batch is written but before it commits, then restart it."""

    @contextmanager
    def fail_before_commit(spark):
        yield
        raise RuntimeError("stopped before the batch was committed")

    def run(job):
        with monkeypatch.context() as patch:
            patch.setattr(batches, "temporary_tables", fail_before_commit)
            with pytest.raises(StreamingQueryException, match="stopped"):
                job()
        return job()

    return run


def test_intake_stream_matches_batch_result(
    spark, sample_dir, landing, output_dir, crash_then_resume
):
    uploads = stored_rows(sample_dir, "uploads")
    random.Random(8).shuffle(uploads)
    job = partial(intake_stream, spark, sample_dir, output_dir, landing_dir=landing)
    add_file(landing, "uploads", uploads[:300] * 2)
    job()
    add_file(landing, "uploads", uploads[200:])
    inserted_rows = collect_rows(crash_then_resume(job))

    connection = connect_duckdb(sample_dir)
    expected_saved = connection.sql(load_statement("document_intake_save")).filter(
        "outcome = 'saved'"
    )
    assert_same_rows(
        [row[:1] for row in inserted_rows],
        expected_saved.select("imagem_hash").fetchall(),
    )
    assert_same_rows(
        [row[1:2] for row in inserted_rows], expected_saved.select("id").fetchall()
    )
    extractions = connection.sql(load_statement("model_extract")).filter(
        "outcome = 'ok'"
    )
    expected_fields = extractions.select(
        "upload_id, tipo_despesa, cnpj, data_emissao, valor_total, 'PENDENTE'"
    )
    assert {row[2:] for row in inserted_rows} <= set(expected_fields.fetchall())
    register_df = read_table(spark, output_dir, "invoice_register")
    assert register_df.columns == list(REGISTER_COLUMNS)
    assert register_df.count() == len(
        stored_rows(sample_dir, "invoice_register")
    ) + len(inserted_rows)
    rejected_ids = {
        row["upload_id"] for row in stored_rows(output_dir, "rejected_uploads")
    }
    assert rejected_ids | {row[2] for row in inserted_rows} == {
        row["upload_id"] for row in uploads
    }


def test_intake_stream_deduplicates_raw_files(spark, landing):
    write_input_files(
        Path(landing), {"a.png": b"one", "b.pdf": b"one", "_DSC1.jpg": b"two"}
    )
    inserted_df = intake_stream(
        spark,
        landing,
        model=lambda **request: "{}",
        pace=TriggerConfig(files_per_batch=1),
    )
    assert_same_rows(
        collect_rows(inserted_df, "id", "status"), [(1, "PENDENTE"), (2, "PENDENTE")]
    )


def test_register_stream_handles_late_and_invalid_changes(
    spark, folder_with, landing, output_dir, crash_then_resume
):
    def make_request(request_id, operation, record_id, cnpj=None):
        return {
            "request_id": request_id,
            "operacao": operation,
            "id": record_id,
            "cnpj": cnpj,
        }

    data_dir = folder_with(
        invoice_register=[
            {"id": n, "cnpj": "old", "imagem_hash": "h"} for n in range(5)
        ]
    )
    options = {"landing_dir": landing, "rows_per_range": 1}
    job = partial(register_changes_stream, spark, data_dir, output_dir, **options)
    initial_requests = [
        make_request(20, "update", 1, "new"),
        make_request(21, "delete", 2),
        make_request(22, "update", 3, "x"),
    ]
    add_file(
        landing, "api_requests", [*initial_requests, make_request(23, "update", 4, "x")]
    )
    assert job().count() == 4
    late_requests = [
        make_request(10, "update", 1, "late"),
        make_request(30, "update", 2, "revived"),
        make_request(11, "delete", 3),
    ]
    other_requests = [
        make_request(31, "update", 4),
        make_request(32, "update", 9),
        make_request(33, "delete", None),
    ]
    add_file(
        landing,
        "api_requests",
        [
            *late_requests,
            *other_requests,
            initial_requests[1],
            make_request(34, "add", 0),
        ],
    )

    result_df = crash_then_resume(job)
    assert_same_rows(
        collect_rows(result_df, "id", "cnpj", "imagem_hash", "last_request_id"),
        [(0, "old", "h", None), (1, "new", "h", 20), (4, None, "h", 31)],
    )
    rejected_changes = [
        (row["request_id"], row["reject_reason"])
        for row in stored_rows(output_dir, "refused_changes")
    ]
    assert_same_rows(
        rejected_changes,
        [(30, "already_deleted"), (32, "unknown_id"), (33, "missing_id")],
    )


def test_register_publishes_each_batch_and_rewrites_only_changed_ranges(
    spark, folder_with, landing, output_dir, monkeypatch
):
    data_dir = folder_with(invoice_register=[{"id": n} for n in range(40)])
    for request_id in (1, 2):
        delete_request = {
            "request_id": request_id,
            "operacao": "delete",
            "id": request_id,
        }
        add_file(landing, "api_requests", [delete_request])
    original_merge = StreamingRegister.merge
    row_counts = []
    files_by_batch = []

    def spy_merge(register, requests, batch_id):
        original_merge(register, requests, batch_id)
        row_counts.append(register_listing(spark, output_dir).count())
        files_by_batch.append(
            set(read_table(spark, output_dir, "invoice_register").inputFiles())
        )

    monkeypatch.setattr(StreamingRegister, "merge", spy_merge)
    register_changes_stream(
        spark,
        data_dir,
        output_dir,
        landing_dir=landing,
        rows_per_range=7,
        pace=TriggerConfig(1),
    )
    assert row_counts == [39, 38]
    assert (len(files_by_batch[1]), len(files_by_batch[1] - files_by_batch[0])) == (
        5,
        1,
    )


def test_state_file_reads_stay_bounded_and_temp_tables_are_removed(
    spark, landing, monkeypatch
):
    for i in range(30):
        header = {"chave_acesso": str(i % 20), "data_emissao": "2025-01-01"}
        add_file(landing, "nf_cabecalho", [header])
    original_before = BatchHistory.before
    file_counts = []

    def spy_before(history, batch_id):
        history_df = original_before(history, batch_id)
        file_counts.append(len(history_df.inputFiles()))
        return history_df

    monkeypatch.setattr(BatchHistory, "before", spy_before)
    scratch_dir = Path(urlsplit(get_shared_dir(spark)).path)
    tables_before = set(scratch_dir.glob("*/*"))
    totals_df = daily_revenue_stream(
        spark, landing, f"{landing}-output", pace=TriggerConfig(1)
    )
    assert collect_rows(totals_df, "invoice_count") == [(20,)]
    assert (len(file_counts), max(file_counts)) == (30, 4)
    assert set(scratch_dir.glob("*/*")) == tables_before


def test_key_lookup_prunes_unrelated_buckets(spark, output_dir, monkeypatch):
    def make_keys_df(*keys):
        return create_df(spark, "key bigint", [(key,) for key in keys])

    monkeypatch.setattr("balancete.streaming.state.ROWS_PER_BUCKET", 50)
    index = KeyIndex(Warehouse(spark, output_dir), "seen", "key bigint", "key")
    index.start_with(make_keys_df(*range(700)))
    for batch_id, batch_keys in enumerate([range(700, 900), [], [900]]):
        index.add(make_keys_df(*batch_keys), batch_id)
    assert index.find(make_keys_df(*range(1000)), 3).count() == 901
    assert (
        index.find(make_keys_df(900), 2).isEmpty()
        and index.find(make_keys_df(), 3).isEmpty()
    )

    bucket_files = list(Path(output_dir).glob("_state/seen/start/*/*.parquet"))
    unrelated_files = [
        path for path in bucket_files if 5 not in pq.read_table(path)["key"].to_pylist()
    ]
    assert len(unrelated_files) == 15
    for path in unrelated_files:
        path.write_bytes(b"spoilt for the test, so that reading this bucket fails")
    assert collect_rows(index.find(make_keys_df(5), 3)) == [(5,)]


def test_id_sequence_continues_after_batch_with_no_inserts(spark, folder_with, landing):
    data_dir = folder_with(invoice_register=[{"id": 41}])
    job = partial(
        intake_stream, spark, data_dir, f"{landing}-output", landing_dir=landing
    )
    for upload_id, content in enumerate([b"one", b"one", b"two"]):
        add_file(landing, "uploads", [make_upload(upload_id, content)])
        inserted_df = job(model=lambda **request: "{}")
    assert_same_rows(collect_rows(inserted_df, "upload_id", "id"), [(0, 42), (2, 43)])


def test_archive_stream_skips_duplicates_and_quarantines_invalid_files(
    spark, landing, output_dir, crash_then_resume
):
    header = {
        "chave_acesso": "a",
        "data_emissao": "31/01/2025",
        "valor_nota_fiscal": "2",
    }
    first_zip = build_zip({"Cabecalho.csv": build_header_csv(header)})
    second_zip = build_zip(
        {"Cabecalho.csv": build_header_csv(header), "Itens.csv": build_item_csv({})}
    )
    job = partial(invoice_archive_stream, spark, landing, output_dir)
    write_input_files(Path(landing), {"a.zip": first_zip, "copy of a.zip": first_zip})
    job()
    write_input_files(
        Path(landing),
        {"a again.zip": first_zip, "b.zip": second_zip, "c.zip": b"no archive"},
    )
    write_input_files(Path(landing), {".a.zip": first_zip, "empty.zip": b""})
    old_mtime = datetime(2001, 1, 1).timestamp()
    os.utime(Path(landing) / "b.zip", (old_mtime, old_mtime))
    assert_same_rows(
        crash_then_resume(job),
        [
            (HEADER_TABLE, datetime(2025, 1, 1).date(), 2, 1, 4),
            (ITEM_TABLE, None, 1, 0, None),
        ],
    )
    quarantined_files = [
        row["file_name"] for row in stored_rows(output_dir, "archive_quarantine")
    ]
    assert sorted(quarantined_files) == ["c.zip", "empty.zip"]
    assert collect_rows(count_invoices(spark, output_dir)) == [(2, 1, 0)]
    with pytest.raises(ValueError, match="belongs to a stream"):
        Warehouse(spark, output_dir).append(HEADER_TABLE, spark.range(1))


def test_daily_revenue_uses_latest_invoice_version(
    spark, landing, output_dir, crash_then_resume
):
    def make_header(access_key, event_day, amount, state="SP", event=None):
        return {
            "chave_acesso": access_key,
            "data_hora_evento": event_day and f"2025-01-0{event_day}",
            "evento_mais_recente": event,
            "valor_nota_fiscal": amount,
            "data_emissao": "2025-01-01 23:59:59",
            "uf_emitente": state,
        }

    job = partial(daily_revenue_stream, spark, landing, output_dir)
    initial_headers = [
        make_header("moved", 1, "1"),
        make_header("cancelled", 1, "10", "RJ"),
        make_header("late", 5, "100"),
    ]
    add_file(
        landing,
        "nf_cabecalho",
        [*initial_headers, make_header("revived", 1, "7", event="Cancelamento")],
    )
    assert_same_rows(job().drop("issue_day"), [("SP", 2, 101), ("RJ", 1, 10)])
    updated_headers = [
        make_header("moved", 2, None, None),
        make_header("cancelled", 2, "10", "RJ", "cancelamento x"),
    ]
    add_file(
        landing,
        "nf_cabecalho",
        [
            *initial_headers,
            *updated_headers,
            make_header("late", None, "5"),
            make_header("revived", 2, "7"),
        ],
    )
    assert_same_rows(
        crash_then_resume(job).drop("issue_day"), [("SP", 2, 107), (None, 1, 0)]
    )
    assert (
        sum(row["invoice_count"] for row in stored_rows(output_dir, "daily_revenue"))
        == 3
    )


def test_joins_headers_and_items_across_batches(
    spark, landing, output_dir, crash_then_resume
):
    def make_rows(*keys, issued_at="2025-01-31"):
        return [{"chave_acesso": key, "data_emissao": issued_at} for key in keys]

    job = partial(header_item_stream, spark, landing, output_dir)
    add_file(
        landing, "nf_cabecalho", make_rows("header first", "both", "other time", None)
    )
    add_file(landing, "nf_itens", make_rows("item first", "both", None))
    assert job().count() == 1
    add_file(
        landing,
        "nf_cabecalho",
        make_rows("item first", "both", issued_at="31/01/2025 00:00:00"),
    )
    add_file(
        landing,
        "nf_itens",
        make_rows("header first", "both")
        + make_rows("other time", issued_at="2025-01-30"),
    )
    pair_counts = Counter(row.chave_acesso for row in crash_then_resume(job).collect())
    assert pair_counts == {"header first": 1, "item first": 1, "both": 4}


def test_upload_traffic_windows_include_out_of_order_uploads(
    spark, landing, output_dir, crash_then_resume
):
    job = partial(upload_traffic_stream, spark, landing, output_dir)
    add_file(
        landing,
        "uploads",
        [make_upload(1, b"abc", received_at=datetime(2025, 3, 9, 7))],
    )
    job()
    add_file(
        landing,
        "uploads",
        [make_upload(2, None, received_at=datetime(2025, 3, 9, 6, 59, 59))],
    )
    expected = {1: (1, 0, 1), 7: (1, 3, 0)} | dict.fromkeys(range(2, 7), (2, 3, 1))
    assert_same_rows(
        crash_then_resume(job),
        [
            (datetime(2025, 3, 9, hour), "image", *counts)
            for hour, counts in expected.items()
        ],
    )
    assert len(stored_rows(output_dir, "upload_traffic")) == len(expected)


def test_streams_from_single_file_table(spark, folder_with):
    rows = [
        {"chave_acesso": "a", "data_emissao": "2025-01-01", "valor_nota_fiscal": "1.5"}
    ]
    totals_df = daily_revenue_stream(spark, folder_with(nf_cabecalho=rows))
    assert collect_rows(totals_df, "revenue") == [(Decimal("1.5"),)]
