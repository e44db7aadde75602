"""Clients for a chat completions API and the Tesseract OCR engine."""

from __future__ import annotations

import base64
import json
import os
import re
import subprocess
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any
from urllib.request import Request, urlopen

OCR_TIMEOUT_SECONDS = 120

_SQL_FENCE = re.compile(r"```(?:sql)?(.*?)```", re.DOTALL | re.IGNORECASE)


@dataclass(frozen=True)
class ChatApi:
    """Client for the chat completions HTTP API that most vendors and model servers support.

    Each method serves one type of job. The API key is read on the executors from the environment
    variable named by `key_variable`, so it never appears in query plans or logs.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 120.0

    def chat(
        self, messages: Iterable[Mapping[str, Any]], **sampling_params: Any
    ) -> str | None:
        """Send a conversation to the model and return its reply."""
        body = json.dumps(
            {"model": self.model, "messages": list(messages), **sampling_params}
        )
        request = Request(self.url, body.encode(), {"Content-Type": "application/json"})
        if self.key_variable:
            api_key = os.environ[self.key_variable]
            request.add_unredirected_header("Authorization", f"Bearer {api_key}")
        with urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["choices"][0]["message"]["content"]

    def complete(self, prompt: str) -> list[str]:
        """Return the reply to a single prompt as a list with at most one element."""
        reply = self.chat([{"role": "user", "content": prompt}])
        return [reply] if reply else []

    def write_sql(self, question: str, instructions: str) -> str:
        """Generate SQL for a question, stripping any Markdown code fence from the reply."""
        messages = [
            {"role": "system", "content": instructions},
            {"role": "user", "content": question},
        ]
        reply = self.chat(messages, temperature=0) or ""
        fence_match = _SQL_FENCE.search(reply)
        return fence_match[1] if fence_match else reply

    def read_document(
        self, prompt: str, content_type: str, text: str | None, content: bytes | None
    ) -> str | None:
        """Send a prompt with XML text, an image or a PDF attached, and return the reply."""
        data_url = (
            f"data:{content_type};base64,{base64.b64encode(content or b'').decode()}"
        )
        if text is not None:
            document = {"type": "text", "text": text}
        elif content_type.startswith("image/"):
            document = {"type": "image_url", "image_url": {"url": data_url}}
        else:
            document = {
                "type": "file",
                "file": {"filename": "document.pdf", "file_data": data_url},
            }
        parts = [{"type": "text", "text": prompt}, document]
        return self.chat([{"role": "user", "content": parts}], temperature=0)


def tesseract(content: bytes, content_type: str) -> str:
    """Extract Portuguese text from an image. Requires the `tesseract` binary on every executor."""
    result = subprocess.run(
        ["tesseract", "stdin", "stdout", "-l", "por"],
        input=content,
        capture_output=True,
        check=True,
        timeout=OCR_TIMEOUT_SECONDS,
    )
    return result.stdout.decode()
