"""Service that calls a user-supplied function, such as a model client, on the executors."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, struct, when
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from balancete.functions.columns import ColumnOrName
from balancete.services.base import Service
from balancete.session import materialize

_RESPONSES_PER_BATCH = 1000


@dataclass(frozen=True)
class LiveService(Service):
    """Service that calls `function` with each request as keyword arguments.

    Each task runs up to `concurrency` calls at a time; setting `tasks` caps the total at
    `tasks * concurrency`. A call that raises is tried up to `attempts` times with exponential
    backoff. Replies are materialized eagerly, so only a lost task repeats a completed call.
    """

    function: Callable[..., Any]
    concurrency: int = 1
    tasks: int | None = None
    attempts: int = 1
    pause_seconds: float = 1.0

    def __post_init__(self) -> None:
        if self.concurrency < 1 or self.attempts < 1:
            raise ValueError("concurrency and attempts must be at least 1")

    def ask(
        self,
        df: DataFrame,
        request: Mapping[str, Column],
        condition: Column | None = None,
        reply_type: str = "string",
        discard: Sequence[str] = (),
    ) -> DataFrame:
        arguments = struct(*[value.alias(name) for name, value in request.items()])
        if condition is not None:
            arguments = when(condition, arguments)
        if self.tasks:
            df = df.repartition(self.tasks)
        responses_df = df.withColumn("_answer", self._caller(reply_type)(arguments))
        materialized_df = materialize(
            responses_df.select("*", "_answer.*").drop("_answer", *discard)
        )
        return materialized_df.withColumn("reply_id", lit(None).cast("bigint"))

    def ask_in_groups(
        self,
        df: DataFrame,
        key: str,
        order_by: Sequence[ColumnOrName],
        argument: str,
        item: Column,
        options: Mapping[str, Any],
    ) -> DataFrame:
        """Make one call per `key`, passing the group's ordered `item` values as `argument`.

        Returns the key, the item count (`items`), `reply` and `error`. Items are streamed to the
        function unless concurrency or retries are enabled, in which case they are buffered first.
        """
        response_type = StructType.fromDDL("reply string, error string")
        schema = StructType([df.schema[key], *response_type]).add("items", "long")
        arrow_schema = to_arrow_schema(schema)
        call_with_retries = self._guarded(response_type)
        concurrency = self.concurrency
        can_stream = self.concurrency == self.attempts == 1

        def process_group(group: tuple[Any, Iterator[dict]]) -> dict[str, Any]:
            group_stats = {key: group[0], "items": 0}

            def iter_items() -> Iterator[Any]:
                for row in group[1]:
                    group_stats["items"] += 1
                    yield row["item"]

            response = call_with_retries(
                {
                    argument: iter_items() if can_stream else list(iter_items()),
                    **options,
                }
            )
            group_stats["items"] += sum(1 for _ in group[1])
            return group_stats | response

        def iter_responses(groups: Iterator[tuple]) -> Iterator[dict[str, Any]]:
            if concurrency == 1:
                yield from map(process_group, groups)
                return
            buffered_groups = (
                (group_key, iter(list(rows))) for group_key, rows in groups
            )
            with ThreadPoolExecutor(concurrency) as pool:
                while pending_groups := list(islice(buffered_groups, 4 * concurrency)):
                    yield from pool.map(process_group, pending_groups)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sorted_rows = (row for batch in batches for row in batch.to_pylist())
            responses = iter_responses(groupby(sorted_rows, itemgetter("key")))
            while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
                yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

        partitioned_df = (
            df.repartition(self.tasks, key) if self.tasks else df.repartition(key)
        )
        sorted_df = partitioned_df.sortWithinPartitions(key, *order_by)
        requests_df = sorted_df.select(col(key).alias("key"), item.alias("item"))
        return materialize(requests_df.mapInArrow(process_partition, schema))

    def _guarded(
        self, response_type: StructType
    ) -> Callable[[dict | None], dict[str, Any]]:
        """Wrap `function` with retries so that it returns a `reply` or an `error`."""
        arrow_type = to_arrow_type(response_type)
        function = self.function
        delays = [
            0.0,
            *(self.pause_seconds * 2**retry for retry in range(self.attempts - 1)),
        ]

        def call_with_retries(arguments: dict[str, Any] | None) -> dict[str, Any]:
            if arguments is None:
                return {}
            for delay in delays:
                if delay:
                    time.sleep(delay)
                try:
                    # Convert here so that a reply of the wrong type becomes a row-level error.
                    reply = pa.scalar(function(**arguments), arrow_type["reply"].type)
                    return {"reply": reply.as_py()}
                except Exception as error:
                    error_message = f"{type(error).__name__}: {error}"
            return {"error": error_message.encode(errors="replace").decode()}

        return call_with_retries

    def _caller(self, reply_type: str) -> Callable[[Column], Column]:
        response_type = StructType.fromDDL(f"reply {reply_type}, error string")
        arrow_type = to_arrow_type(response_type)
        call_with_retries = self._guarded(response_type)
        concurrency = self.concurrency

        def call_batch(requests: pa.Array) -> pa.Array:
            with ThreadPoolExecutor(concurrency) as pool:
                map_fn = pool.map if concurrency > 1 else map
                return pa.array(
                    list(map_fn(call_with_retries, requests.to_pylist())), arrow_type
                )

        return arrow_udf(call_batch, response_type).asNondeterministic()


Model = Service | Callable[..., Any]


def as_service(model: Model) -> Service:
    """Return `model` if it is already a `Service`; otherwise wrap it in a `LiveService`."""
    return model if isinstance(model, Service) else LiveService(model)
