"""Model stubs that derive responses from their inputs so tests can verify each request."""

from __future__ import annotations

import hashlib
import json
import sys
from collections.abc import Iterable, Mapping

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def transcript_digest(
    messages: Iterable[Mapping[str, str]], temperature: float, max_tokens: int
) -> str:
    """Return the MD5 of the transcript so tests can verify message content and order."""
    transcript = "\n".join(
        f"{message['role']}:{message['content']}" for message in messages
    )
    return hashlib.md5(transcript.encode(), usedforsecurity=False).hexdigest()


def lines_after_first(prompt: str) -> list[str]:
    """Return each line after the first as a separate chunk; a one-line prompt produces none."""
    return prompt.split("\n")[1:]


def respond_by_size(
    prompt: str, content_type: str, text: str | None, content: bytes | None
) -> tuple[int, str]:
    """Simulate an HTTP response based on the payload size.

    Raise TimeoutError for an empty payload and return 429 if its size is a multiple of 7.
    Otherwise, return 200 with the MD5 of the prompt and payload as the response ID.
    """
    payload = content if text is None else text.encode()
    if not payload:
        raise TimeoutError
    if len(payload) % 7 == 0:
        return 429, "busy"
    digest = hashlib.md5(prompt.encode() + payload, usedforsecurity=False).hexdigest()
    body = {
        "id": digest,
        "blocks": [{"text": "{}"}],
        "usage": {"total_tokens": len(payload)},
    }
    return 200, json.dumps(body, separators=(",", ":"))


# Arguments that make each job's output match its reference SQL.
MODEL_STUBS = {
    "attach_prompt": {
        "default_prompts": {kind: f"default:{kind}" for kind in ("xml", "image", "pdf")}
    },
    "chat_completions": {"model": transcript_digest},
    "prompt_completions": {"model": lines_after_first},
    "record_model_replies": {"model": respond_by_size},
}
