"""Test document extraction and registration. All documents and model replies are synthetic."""

import hashlib
import json
import uuid
from decimal import Decimal
from itertools import combinations
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pytest

from balancete.operators.expenses.extraction import DEFAULT_PROMPTS
from balancete.plans.expenses import documents, intake, receipts
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import write_input_files, make_upload
from tests.support.tables import stored_rows

VALID_FIELDS = {
    "cnpj": "11222333000181",
    "data": "04/03/2025",
    "valor": 9.5,
    "tipo_despesa": "X",
}


def md5(content):
    return None if content is None else hashlib.md5(content).hexdigest()


def read_xml_uploads(folder):
    rows = sorted(stored_rows(folder, "uploads"), key=lambda row: row["upload_id"])
    return [
        row
        for row in rows
        if (row["content_type"] or "").lower() in ("text/xml", "application/xml")
    ]


def parse_nfe_reference(content):
    try:
        document = minidom.parseString(content or b"")
    except ExpatError:
        return None
    if document.doctype:
        return None
    values = []
    for parent_tag, tag in (("emit", "CNPJ"), ("ide", "dhEmi"), ("ICMSTot", "vNF")):
        nodes = [
            node
            for node in document.getElementsByTagNameNS("*", tag)
            if node.parentNode.localName == parent_tag
        ]
        values.append(
            nodes[0].firstChild.data.strip() if nodes and nodes[0].firstChild else ""
        )
    date_parts = values[1].partition("T")[0].split("-")
    issue_date = (
        "/".join(date_parts[::-1]) if len(date_parts) == 3 else "-".join(date_parts)
    )
    return (
        values[0] or None,
        issue_date if values[1] else None,
        by_hand.number(values[2].replace(",", ".")),
    )


def test_sample_xml_matches_reference_parser(spark, sample_dir):
    expected_fields, expected_texts = [], []
    for row in read_xml_uploads(sample_dir):
        content = row["content"]
        parsed = parse_nfe_reference(row["content"])
        expected_fields.append(
            (row["upload_id"], bool(parsed), *(parsed or [None] * 3))
        )
        text = None if content is None else content.decode(errors="ignore")
        expected_texts.append(
            (
                row["upload_id"],
                text,
                None if text is None else len(content) - len(text.encode()),
            )
        )
    assert_same_rows(documents.nfe_xml_fields(spark, sample_dir), expected_fields)
    assert_same_rows(documents.decode_xml_documents(spark, sample_dir), expected_texts)


def test_xml_parsing_edge_cases(spark, folder_with):
    utf16 = "<?xml version='1.0' encoding='UTF-16'?><emit><CNPJ>é</CNPJ></emit>".encode(
        "utf-16"
    )
    cases = {
        b"<emit><CNPJ>\n 1 </CNPJ></emit>": (True, "1"),
        b"<a><dest><CNPJ>2</CNPJ></dest><emit><x><CNPJ>3</CNPJ></x></emit></a>": (
            True,
            None,
        ),
        b"<a><emit/><emit><CNPJ/></emit><emit><CNPJ>4</CNPJ></emit></a>": (True, None),
        b"<emit><CNPJ>1<!-- x --><![CDATA[2]]></CNPJ></emit><!-- end -->\n": (
            True,
            "12",
        ),
        utf16: (True, "é"),
        b"<?xml version='1.0' encoding='no-such'?><a/>": (False, None),
        b"<!DOCTYPE a><a/>": (False, None),
        b"<!DOCTYPE a [<!ENTITY e '1'>]><emit><CNPJ>&e;</CNPJ></emit>": (False, None),
        b"<a><![CDATA[<!DOCTYPE a>]]></a>": (True, None),
        b"<a/><a/>": (False, None),
        b"<a>\xe9</a>": (False, None),
    }
    folder = folder_with(
        uploads=[make_upload(n, content, "text/xml") for n, content in enumerate(cases)]
    )
    result = collect_rows(
        documents.nfe_xml_fields(spark, folder).orderBy("upload_id"), "accepted", "cnpj"
    )
    assert dict(zip(cases, result)) == cases


def test_xml_intake_saves_new_documents_and_is_idempotent(
    spark, sample_dir, output_dir
):
    register = stored_rows(sample_dir, "invoice_register")
    seen_hashes = {row["imagem_hash"] for row in register}
    last_id = max(row["id"] for row in register)
    expected = []
    for row in read_xml_uploads(sample_dir):
        digest = md5(row["content"])
        parsed = parse_nfe_reference(row["content"])
        if parsed and digest not in seen_hashes:
            seen_hashes.add(digest)
            last_id += 1
            expected.append(
                (row["upload_id"], digest, "saved", last_id, "", *parsed, "PENDENTE")
            )
        else:
            expected.append(
                (
                    row["upload_id"],
                    digest,
                    "duplicate" if parsed else "invalid_xml",
                    *[None] * 6,
                )
            )
    assert_same_rows(intake.xml_intake_save(spark, sample_dir, output_dir), expected)

    updated_register = stored_rows(output_dir, "invoice_register")
    assert len(updated_register) == len(register) + sum(
        row[2] == "saved" for row in expected
    )
    assert all(row in updated_register for row in register)
    assert (
        intake.xml_intake_save(spark, sample_dir, output_dir)
        .filter("outcome = 'saved'")
        .isEmpty()
    )
    assert len(stored_rows(output_dir, "invoice_register")) == len(updated_register)


def test_unparseable_replies_are_quarantined_with_raw_text(
    spark, folder_with, output_dir
):
    def make_reply(reply_id, text):
        body = json.dumps({"blocks": [{"text": text}]})
        return {
            "reply_id": reply_id,
            "service": "vision",
            "http_status": 200,
            "body": body,
        }

    folder = folder_with(model_replies=[make_reply(1, "{}"), make_reply(2, "ilegível")])
    parsed = documents.parse_model_json(spark, folder, output_dir)
    assert dict(collect_rows(parsed, "reply_id", "parsed")) == {1: True, 2: False}
    (rejected,) = stored_rows(output_dir, "rejected_replies")
    assert rejected["reply_text"] == "ilegível"


@pytest.fixture
def spy(tmp_path):
    """Return a fake model that logs each request to a file, and a function to read the logs."""
    log_dir = tmp_path / "calls"
    log_dir.mkdir()
    reply = json.dumps(VALID_FIELDS)

    def fake_model(**request):
        (log_dir / uuid.uuid4().hex).write_text(
            json.dumps(request, default=bytes.decode)
        )
        if request.get("content_type") == "image/gif":
            raise ConnectionError("the service is down")
        return (
            "illegible"
            if request.get("content") == b"blurred"
            else f"```json\n{reply}\n```"
        )

    return fake_model, lambda: [
        json.loads(path.read_text()) for path in log_dir.iterdir()
    ]


@pytest.mark.parametrize(
    ("job", "saved_as"),
    [
        (intake.document_intake_save, ("04/03/2025", "PENDENTE")),
        (intake.upload_review_register, ("2025-03-04", "PROCESSADO")),
    ],
)
def test_intake_with_live_model(spark, folder_with, output_dir, spy, job, saved_as):
    model, get_calls = spy
    cases = [
        (make_upload(1, b"receipt", "image/gif"), "failed"),
        (make_upload(2, b"<a>\xff</a>", "Text/XML"), "saved"),
        (make_upload(3, b"receipt", "application/pdf"), "saved"),
        (make_upload(4, b"receipt"), "duplicate"),
        (make_upload(5, b"known"), "duplicate"),
        (make_upload(6, b"blurred"), "failed"),
        (make_upload(7, None), "no_content"),
        (make_upload(8, b"known", "text/plain"), "unsupported"),
    ]
    existing_record = {
        "id": 40,
        "imagem_hash": md5(b"known"),
        "data_emissao": "01/01/2025",
        "valor_total": "1",
    }
    folder = folder_with(
        uploads=[row for row, _ in cases],
        invoice_register=[VALID_FIELDS | existing_record],
        configurations=[{"id": 2, "prompt": "later"}, {"id": 1, "prompt": "first"}],
    )
    result = job(spark, folder, output_dir, model=model).orderBy("upload_id")
    assert collect_rows(result, "outcome") == [(outcome,) for _, outcome in cases]
    saved_rows = collect_rows(
        result.filter("outcome = 'saved'"),
        "id",
        "valor_total",
        "data_emissao",
        "status",
    )
    assert saved_rows == [
        (41, Decimal("9.5"), *saved_as),
        (42, Decimal("9.5"), *saved_as),
    ]

    assert len(get_calls()) == 5
    assert {
        "prompt": "first",
        "content_type": "text/xml",
        "text": "<a></a>",
        "content": None,
    } in get_calls()
    assert {
        "prompt": "first",
        "content_type": "image/png",
        "text": None,
        "content": "receipt",
    } in get_calls()
    assert len(stored_rows(output_dir, "rejected_uploads")) == 6

    assert (
        job(spark, folder, output_dir, model=model)
        .filter("outcome = 'saved'")
        .isEmpty()
    )
    assert sorted(row["id"] for row in stored_rows(output_dir, "invoice_register")) == [
        40,
        41,
        42,
    ]


def test_raw_file_intake_creates_register_using_default_prompts(
    spark, tmp_path, output_dir, spy
):
    model, get_calls = spy
    folder = write_input_files(
        tmp_path / "in", {"a.PDF": b"one", "b.jpg": b"two", "c.txt": b"three"}
    )
    result = intake.document_intake_save(spark, folder, output_dir, model=model)
    assert_same_rows(collect_rows(result, "id"), [(1,), (2,), (None,)])
    prompts = {call["content_type"]: call["prompt"] for call in get_calls()}
    assert "PDF" in prompts["application/pdf"] and "foto" in prompts["image/jpeg"]


def test_intake_appends_to_register_when_output_dir_is_input_dir(spark, tmp_path):
    for name in ("a", "b"):
        folder = write_input_files(tmp_path, {f"{name}.xml": f"<{name}/>".encode()})
        result = intake.document_intake_save(
            spark, folder, folder, model=lambda **request: "{}"
        )
    assert_same_rows(
        collect_rows(result, "outcome", "id"), [("duplicate", None), ("saved", 2)]
    )
    assert len(stored_rows(folder, "invoice_register")) == 2


@pytest.mark.parametrize("first_rows", [[], [{"id": 1, "prompt": ""}], [{"id": 1}]])
def test_missing_prompt_uses_default_not_later_configuration(
    spark, folder_with, first_rows
):
    configurations = first_rows and [*first_rows, {"id": 2, "prompt": "later"}]
    folder = folder_with(uploads=[make_upload(1, None)], configurations=configurations)
    assert collect_rows(documents.attach_prompt(spark, folder)) == [
        (1, "image", "default", DEFAULT_PROMPTS["image"])
    ]


def test_prompt_includes_ocr_text(spark, folder_with, spy):
    model, get_calls = spy
    uploads = [
        make_upload(1, "texto lido é".encode()),
        make_upload(2, b"\xff"),
        make_upload(3, b""),
    ]
    result = documents.ocr_extract(
        spark,
        folder_with(uploads=uploads),
        ocr=lambda content, content_type: content.decode(),
        model=model,
    )
    assert_same_rows(
        collect_rows(result, "upload_id", "ocr_chars", "outcome", "status"),
        [
            (1, 12, "ok", "CHECKING"),
            (2, None, "no_text", None),
            (3, 0, "ok", "CHECKING"),
        ],
    )
    assert [(call["temperature"], call["max_tokens"]) for call in get_calls()] == [
        (0.3, 400)
    ] * 2
    assert any(
        call["messages"][0]["content"].endswith("texto lido é") for call in get_calls()
    )


@pytest.fixture(scope="module")
def receipt_texts(sample_dir):
    hashes = {
        row["upload_id"]: md5(row["content"])
        for row in stored_rows(sample_dir, "uploads")
    }
    text_by_hash = {}
    for reply in sorted(
        stored_rows(sample_dir, "model_replies"), key=lambda row: row["reply_id"]
    ):
        is_successful_ocr = reply["service"] == "ocr" and reply["http_status"] == 200
        if (
            is_successful_ocr
            and reply["body"] is not None
            and hashes.get(reply["upload_id"])
        ):
            text_by_hash.setdefault(hashes[reply["upload_id"]], reply["body"])
    return text_by_hash


def test_near_duplicates_against_brute_force_jaccard(spark, sample_dir, receipt_texts):
    word_sets = sorted(
        (digest, by_hand.words(text)) for digest, text in receipt_texts.items()
    )
    expected = {
        (hash_a, hash_b, len(words_a & words_b) / len(words_a | words_b))
        for (hash_a, words_a), (hash_b, words_b) in combinations(word_sets, 2)
        if words_a and len(words_a & words_b) >= 0.75 * len(words_a | words_b)
    }
    actual = collect_rows(receipts.near_duplicate_receipts(spark, sample_dir))
    assert len(set(actual)) == len(actual) >= 0.95 * len(expected) > 0
    assert {pair for pair in expected if pair[2] == 1} <= set(actual) <= expected


def test_expense_classifier_splits_data_and_meets_accuracy_target(
    spark, sample_dir, receipt_texts
):
    labels = {}
    for row in sorted(
        stored_rows(sample_dir, "invoice_register"), key=lambda row: row["id"]
    ):
        if row["status"] == "PROCESSADO" and row["tipo_despesa"]:
            labels.setdefault(row["imagem_hash"], row["tipo_despesa"])
    subsets = {
        digest: "test" if digest[-1] in "0123" else "train"
        for digest in labels
        if digest
    }
    result = collect_rows(receipts.learn_expense_category(spark, sample_dir))
    expected = [
        (digest, labels.get(digest), subsets.get(digest, "unlabelled"))
        for digest in receipt_texts
    ]
    assert_same_rows([row[:3] for row in result], expected)
    is_correct = [
        label == predicted for _, label, subset, predicted in result if subset == "test"
    ]
    assert sum(is_correct) >= 0.8 * len(is_correct)
