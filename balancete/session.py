"""Spark session setup and shared scratch storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from balancete.sources.filesystem import remove_scratch_dir

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8

# Small row groups let one task's output, such as the rows of a huge archive, be read in parallel.
_ROW_GROUP_BYTES = 8 << 20

# The scratch storage that `materialize` writes to inside a `temporary_tables` block.
_current_scratch: ContextVar[Scratch | None] = ContextVar("scratch", default=None)

# Results do not depend on these settings; jobs work with any session.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative and streaming jobs repeat the same stages, so they can reuse generated code.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every column expression triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("balancete")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override session settings inside a `with` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a session on a single machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="balancete-"))
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/balancete-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def _write_and_read(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.parquet(path, partitionBy=partition_by)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized_df.select(*rows.columns) if partition_by else materialized_df


class Scratch:
    """Context manager that stores intermediate tables in a unique directory, deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = scratch_dir(spark)
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_: object) -> None:
        remove_scratch_dir(self._spark, self._folder)

    def store(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        replacing: DataFrame | None = None,
    ) -> DataFrame:
        """Materialize `rows`, then delete `replacing` if it is an earlier result of this method."""
        path = f"{self._folder}/{uuid.uuid4().hex}"
        materialized_df = _write_and_read(rows, path, partition_by)
        self._tables.append((materialized_df, path))
        for table, old_path in self._tables:
            if table is replacing:
                remove_scratch_dir(self._spark, old_path)
        return materialized_df


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every table that `materialize` wrote inside the `with` block."""
    with Scratch(spark) as scratch:
        token = _current_scratch.set(scratch)
        try:
            yield
        finally:
            _current_scratch.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing it to Parquet in the shared directory and reading it back.

    The table survives executor loss, enables column pruning downstream, and gives Spark accurate
    size statistics.
    """
    scratch = _current_scratch.get()
    return (
        scratch.store(rows)
        if scratch
        else _write_and_read(rows, scratch_dir(rows.sparkSession))
    )


def materialize_observed(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and also return the `metrics` aggregates, computed in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
