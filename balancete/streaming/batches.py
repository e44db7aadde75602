"""Micro-batch processing helpers, with idempotent writes that make batch replays safe."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from balancete.schemas import TABLE_SCHEMAS
from balancete.session import session_settings, temporary_tables
from balancete.sources.deliveries import (
    BINARY_FILE_SCHEMA,
    identify_files,
    list_skipped_deliveries,
    exclude_table_files,
)
from balancete.sources.filesystem import is_file, path_exists
from balancete.sources.overlooked import LISTING_SCHEMA, read_listed_files
from balancete.sources.tables import (
    CHECKPOINT_FOLDER,
    STATE_FOLDER,
    Warehouse,
    empty_table,
    overwrite_path,
)

BEFORE_FIRST_BATCH = -1
SWEEP_INTERVAL_SECONDS = 30


@dataclass(frozen=True)
class TriggerConfig:
    """Batch size and trigger interval for a streaming query.

    If `every` is set, e.g. to '1 minute', the query runs until it is stopped. Otherwise it
    terminates after processing all files available at startup.
    """

    files_per_batch: int = 1000
    every: str | None = None


def _create_stream_reader(
    spark: SparkSession, schema: str, pace: TriggerConfig
) -> DataStreamReader:
    # By default, Spark ignores files more than a week older than the latest one it has seen.
    options = {"maxFilesPerTrigger": pace.files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schema).options(**options)


def read_table_stream(
    spark: SparkSession, folder: str, name: str, pace: TriggerConfig
) -> DataFrame:
    """Read a Parquet table as a stream, using its declared schema."""
    path = Warehouse(spark, folder).path(name)
    if is_file(spark, path):
        # The file source requires a directory or glob, so match a single file with a glob.
        path = path.removesuffix("parquet") + "{parquet}"
    return _create_stream_reader(spark, TABLE_SCHEMAS[name], pace).parquet(path)


@dataclass(frozen=True)
class FileStream:
    """A stream of the files arriving in a folder and its subfolders.

    Spark's file source skips empty and hidden files, so `sweep` records them in a state table
    that is read as a second streaming source.
    """

    folder: str
    output: Warehouse
    name: str

    def sweep(self) -> None:
        """Record newly arrived empty and hidden files in the state table."""
        spark = self.output.spark
        state = self.output.subfolder(STATE_FOLDER)
        listing = list_skipped_deliveries(spark, self.folder)
        if not state.has(self.name):
            state.append(self.name, spark.createDataFrame(listing, LISTING_SCHEMA))
        elif listing:
            known_df = state.read(self.name, LISTING_SCHEMA)
            new_df = spark.createDataFrame(listing).join(
                known_df, ["path", "length"], "left_anti"
            )
            if not new_df.isEmpty():
                state.append(self.name, new_df)

    def rows(self, pace: TriggerConfig) -> DataFrame:
        """Return a streaming DataFrame with each file's `file_id`, `file_name` and `content`."""
        self.sweep()
        spark = self.output.spark
        state_path = self.output.subfolder(STATE_FOLDER).path(self.name)
        reader = _create_stream_reader(spark, BINARY_FILE_SCHEMA, pace)
        files_df = reader.load(self.folder, "binaryFile", recursiveFileLookup=True)
        skipped_df = read_listed_files(
            _create_stream_reader(spark, LISTING_SCHEMA, pace).parquet(state_path)
        )
        return identify_files(
            exclude_table_files(files_df, self.folder).union(skipped_df)
        )


def run_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output: Warehouse,
    name: str,
    pace: TriggerConfig,
    output_mode: str = "append",
    settings: Mapping[str, str] | None = None,
    files: FileStream | None = None,
) -> None:
    """Run a `foreachBatch` query, applying any session `settings` to this query only.

    The checkpoint is stored with the output tables, since neither is usable without the other.
    Temporary tables are dropped after each batch. If the stream reads from `files`, that source
    is polled for empty and hidden files while the query runs.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(output.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch_with_cleanup)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{output.folder}/{CHECKPOINT_FOLDER}/{name}")
        .trigger(**trigger)
    )
    with session_settings(stream_df.sparkSession, settings or {}):
        query = writer.start()
    try:
        while not query.awaitTermination(SWEEP_INTERVAL_SECONDS):
            if files and pace.every:
                files.sweep()
    finally:
        query.stop()


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by micro-batch ID.

    Writes are idempotent: a batch replayed after a restart overwrites its own partition.
    """

    warehouse: Warehouse
    name: str
    schema: str

    def _partition(self, batch_id: int) -> str:
        return f"{self.warehouse.path(self.name)}/batch_id={batch_id}"

    def _read_partition(self, batch_id: int) -> DataFrame:
        return self.warehouse.spark.read.schema(self.schema).parquet(
            self._partition(batch_id)
        )

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Overwrite the batch's partition and read it back."""
        overwrite_path(df, self._partition(batch_id))
        return self._read_partition(batch_id)

    def write_once(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Like `write`, but reuse the partition if an earlier attempt already committed it."""
        if path_exists(self.warehouse.spark, f"{self._partition(batch_id)}/_SUCCESS"):
            return self._read_partition(batch_id)
        return self.write(df, batch_id)

    def read(self) -> DataFrame:
        """Read all batches, including the `batch_id` partition column."""
        schema = f"{self.schema}, batch_id bigint"
        if not self.warehouse.has(self.name):
            return empty_table(self.warehouse.spark, schema)
        return self.warehouse.read(self.name, schema)
