"""Test the requests sent by the built-in service clients. No network calls are made."""

import io
import json
import os
from decimal import Decimal

import pytest

from balancete.plans import live
from balancete.services import clients
from tests.support.compare import collect_rows
from tests.support.files import make_upload


def response(text):
    return json.dumps({"choices": [{"message": {"content": text}}]})


@pytest.fixture
def sent(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.StringIO(response("Claro:\n```sql\nSELECT 1\n```"))

    monkeypatch.setattr(clients, "urlopen", fake_urlopen)
    return requests


def test_chat_request_includes_api_key_and_sampling_options(monkeypatch, sent):
    # The API key and URL are dummy values.
    monkeypatch.setenv("MADE_UP_KEY", "not-a-real-key")
    api = clients.ChatApi(
        "https://model.example/v1/chat/completions", "small", "MADE_UP_KEY"
    )
    messages = [{"role": "user", "content": "oi"}]
    api.chat(messages, max_tokens=5)
    assert sent[0].get_header("Authorization") == "Bearer not-a-real-key"
    assert json.loads(sent[0].data) == {
        "model": "small",
        "messages": messages,
        "max_tokens": 5,
    }
    assert api.write_sql("pergunta", "regras").strip() == "SELECT 1"
    assert len(api.complete("oi")) == 1


def test_document_payload_depends_on_content_type(sent):
    api = clients.ChatApi("https://model.example", "vision")
    api.read_document("leia", "text/xml", "<a/>", None)
    api.read_document("leia", "image/png", None, b"abc")
    api.read_document("leia", "application/pdf", None, b"abc")
    xml, image, pdf = (
        json.loads(request.data)["messages"][0]["content"][1] for request in sent
    )
    assert xml["text"] == "<a/>"
    assert image["image_url"]["url"] == "data:image/png;base64,YWJj"
    assert pdf["file"]["file_data"] == "data:application/pdf;base64,YWJj"


def test_tesseract_receives_image_and_portuguese_language_option(tmp_path, monkeypatch):
    fake_tesseract = tmp_path / "tesseract"
    fake_tesseract.write_text('#!/bin/sh\ncat\necho " $4"\n')
    fake_tesseract.chmod(0o755)
    monkeypatch.setenv("PATH", str(tmp_path), prepend=os.pathsep)
    assert clients.tesseract(b"pixels", "image/png") == "pixels por\n"


def test_live_jobs_use_response_from_configured_url(spark, folder_with, tmp_path):
    response_file = tmp_path / "response.json"
    service_config = {"url": response_file.as_uri(), "model_name": "any"}
    folder = folder_with(
        uploads=[make_upload(1, b"pixels")],
        analyst_questions=[{"question_id": 1, "question": "Quantas?"}],
        nf_cabecalho=[{}, {}],
        nf_itens=[],
    )
    response_file.write_text(response('{"valor": 2.5}'))
    extractions = live.read_documents_with_live_models(spark, folder, **service_config)
    assert collect_rows(extractions, "outcome", "valor_total") == [
        ("ok", Decimal("2.5"))
    ]
    response_file.write_text(response("SELECT count(*) FROM notas_fiscais_cabecalho"))
    answers = live.answer_questions_with_live_model(spark, folder, **service_config)
    assert collect_rows(answers) == [(1, "answered", "2")]
