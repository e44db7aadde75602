"""Test the recording of raw model responses, which avoids paying twice for the same document."""

from datetime import UTC, datetime
from functools import partial

from balancete.plans.expenses import documents
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import make_upload
from tests.support.models import respond_by_size
from tests.support.tables import stored_rows


def make_reply_row(reply_id, upload_id, status, body, service="vision"):
    columns = ("reply_id", "upload_id", "service", "replied_at", "http_status", "body")
    return dict(
        zip(columns, (reply_id, upload_id, service, datetime(2025, 4, 1), status, body))
    )


def test_only_documents_without_a_logged_success_are_sent(
    spark, folder_with, output_dir
):
    prior_replies = [
        make_reply_row(5, 1, 500, "down"),
        make_reply_row(7, 1, 200, "cut"),
        make_reply_row(9, 1, 200, "{}"),
    ]
    prior_replies.append(make_reply_row(40, 2, 200, "text", service="ocr"))
    uploads = [
        make_upload(1, b"a"),
        make_upload(2, b"a"),
        make_upload(3, b""),
        make_upload(4, b"7 bytes"),
    ]
    uploads += [
        make_upload(5, b"<a\xff/>", "text/xml"),
        make_upload(6, None),
        make_upload(7, b"a", "text/plain"),
    ]
    configurations = [{"id": 1, "prompt": "P"}]
    folder = folder_with(
        uploads=uploads, model_replies=prior_replies, configurations=configurations
    )
    run_job = partial(
        documents.record_model_replies, spark, folder, output_dir, model=respond_by_size
    )

    started_at = datetime.now(UTC).replace(tzinfo=None)
    assert_same_rows(
        run_job().drop("reply_id"),
        [
            (1, "replayed", 200, "cut"),
            (2, "called", *respond_by_size("P", "", None, b"a")),
            (3, "called", None, None),
            (4, "called", 429, "busy"),
            (5, "called", *respond_by_size("P", "", "<a/>", None)),
        ],
    )
    assert_same_rows(
        collect_rows(run_job().filter("source = 'called'"), "upload_id"), [(3,), (4,)]
    )

    log = sorted(
        stored_rows(output_dir, "model_replies"), key=lambda row: row["reply_id"]
    )
    assert log[:4] == prior_replies and [row["reply_id"] for row in log[4:]] == list(
        range(41, 47)
    )
    ended_at = datetime.now(UTC).replace(tzinfo=None)
    timestamps = [started_at, *(row["replied_at"] for row in log[4:]), ended_at]
    assert timestamps == sorted(timestamps)
    replayed = documents.model_extract(spark, folder, log_dir=output_dir).filter(
        "outcome = 'ok'"
    )
    assert_same_rows(collect_rows(replayed, "upload_id"), [(2,), (5,)])
    assert (
        sum(
            row.calls
            for row in documents.model_call_report(spark, output_dir).collect()
        )
        == 10
    )
