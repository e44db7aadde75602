"""Tests for calling user-supplied models. All conversations are synthetic."""

import threading

import pytest
from pyspark.sql.functions import col, isnotnull

from balancete.operators.completions import (
    FALLBACK_REPLY,
    complete_chats,
    complete_prompts,
)
from balancete.services import LiveService
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import create_df

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


@pytest.mark.parametrize("concurrency", [1, 3])
def test_failed_conversation_does_not_affect_others(spark, concurrency):
    def model(messages, temperature, max_tokens):
        first = next(iter(messages))["content"]
        if first == "fail":
            raise TimeoutError("too slow")
        rest = messages[1:] if isinstance(messages, list) else messages
        return (
            first
            + "".join(msg["content"] for msg in rest)
            + f"@{temperature}/{max_tokens}"
        )

    turns = [
        (1, None, "user", "d"),
        (1, 2, "user", "c"),
        (1, 2, "assistant", "b"),
        (1, 1, "user", "a"),
    ]
    turns += [(2, 1, "user", "fail"), (2, 2, "user", "unread"), (4, 1, None, "no role")]
    replies_df = complete_chats(
        create_df(spark, TURN_SCHEMA, turns), LiveService(model, concurrency), 0.2, 9
    )
    assert_same_rows(
        collect_rows(replies_df, "conv_id", "message_count", "reply", "error"),
        [
            (1, 4, "abcd@0.2/9", None),
            (2, 2, None, "TimeoutError: too slow"),
        ],
    )


def test_long_conversation_is_streamed_in_order(spark):
    def model(messages, temperature, max_tokens):
        assert not isinstance(messages, list)
        return str(all(int(msg["content"]) == i for i, msg in enumerate(messages)))

    turns_df = spark.range(50_000).selectExpr(
        "1 conv_id", "id turn", "'user' role", "string(id) text"
    )
    assert collect_rows(complete_chats(turns_df, model), "message_count", "reply") == [
        (50_000, "True")
    ]


def test_concatenates_reply_chunks_and_reports_invalid_reply_type(spark):
    responses = {"two": [" a", "b "], "empty piece": [""], "none": [], "wrong type": 5}
    replies_df = complete_prompts(
        create_df(spark, "text string", zip(responses)),
        lambda prompt: responses[prompt],
    )
    assert_same_rows(
        replies_df.withColumn("error", isnotnull("error")),
        [
            (2, " ab ", False),
            (1, "", False),
            (0, FALLBACK_REPLY, False),
            (None, None, True),
        ],
    )


def test_failed_calls_are_retried(spark):
    calls = []

    def flaky_model(number):
        calls.append(number)
        if calls.count(number) <= number:
            raise ConnectionError
        return "done"

    service = LiveService(flaky_model, attempts=3, pause_seconds=0.001)
    replies_df = service.ask(spark.range(4), {"number": col("id")})
    assert dict(collect_rows(replies_df, "id", "reply")) == {
        0: "done",
        1: "done",
        2: "done",
        3: None,
    }


def test_calls_within_a_task_run_concurrently(spark):
    shared_state = {}

    def wait_at_barrier(number):
        shared_state.setdefault("barrier", threading.Barrier(4)).wait(timeout=30)
        return "met"

    replies_df = LiveService(wait_at_barrier, concurrency=4, tasks=1).ask(
        spark.range(8), {"number": col("id")}
    )
    assert collect_rows(replies_df, "reply") == [("met",)] * 8
