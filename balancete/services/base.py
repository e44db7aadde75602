"""Common interface for the external services that jobs call."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame


class Service(ABC):
    """Base class for services that handle one request per row."""

    @abstractmethod
    def ask(
        self,
        df: DataFrame,
        request: Mapping[str, Column],
        condition: Column | None = None,
        reply_type: str = "string",
        discard: Sequence[str] = (),
    ) -> DataFrame:
        """Call the service for each row and add `reply`, `reply_id` and `error` columns.

        `request` maps argument names to columns. Rows that do not satisfy `condition` skip the
        call and get nulls. A failed call sets `error` and never fails the job. `reply_id` is set
        only for logged responses. The columns in `discard`, typically large ones, are dropped.
        """
