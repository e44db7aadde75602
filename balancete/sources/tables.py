"""Read and write Parquet tables stored as `<name>.parquet` under a common folder."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from balancete.schemas import TABLE_SCHEMAS
from balancete.session import run_concurrently, scratch_dir
from balancete.sources.filesystem import (
    is_file,
    glob_paths,
    path_exists,
    rename,
    is_same_path,
)

log = logging.getLogger(__name__)

# Writes are staged in the spare folder, which holds the table's previous version between writes.
# The transit folder temporarily holds the old version while the two are swapped.
SPARE_FOLDER = "_spare"
TRANSIT_FOLDER = "_transit"

# Folders for streaming checkpoints and state.
CHECKPOINT_FOLDER = "_checkpoints"
STATE_FOLDER = "_state"

WORK_FOLDERS = (SPARE_FOLDER, TRANSIT_FOLDER, CHECKPOINT_FOLDER, STATE_FOLDER)


class Warehouse:
    """A folder of Parquet tables that supports a single writer at a time.

    If `folder` is omitted, a new scratch directory in the session's shared folder is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/") if folder else scratch_dir(spark)

    def apart_from(self, input_dir: str) -> Warehouse:
        """Validate that the folder is not `input_dir`, so a failed run cannot corrupt the input."""
        if is_same_path(self.spark, self.folder, str(input_dir)):
            raise ValueError(
                f"the output folder must differ from the input folder {input_dir}"
            )
        return self

    def subfolder(self, name: str) -> Warehouse:
        """Return a warehouse rooted at the given subfolder."""
        return Warehouse(self.spark, f"{self.folder}/{name}")

    def path(self, name: str) -> str:
        """Return the table's storage path."""
        return f"{self.folder}/{name}.parquet"

    def _stored_at(self, name: str) -> str | None:
        """Locate the table, falling back to the transit folder in case a swap was interrupted."""
        paths = (self.path(name), self.subfolder(TRANSIT_FOLDER).path(name))
        return next((path for path in paths if path_exists(self.spark, path)), None)

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._stored_at(name) is not None

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the current table, inferring the schema only if none is given or declared.

        Raises `ValueError` if the table contains only another writer's uncommitted output.
        """
        if not schema and name in TABLE_SCHEMAS:
            declared_schema = StructType.fromDDL(TABLE_SCHEMAS[name])
            df = self.read(name, declared_schema)
            return df.drop(*set(df.columns) - set(declared_schema.names))
        path = self._stored_at(name) or self.path(name)
        if not is_file(self.spark, path) and path_exists(
            self.spark, f"{path}/_temporary"
        ):
            if not glob_paths(self.spark, f"{path}/[!_.]*"):
                raise ValueError(
                    f"{path} is unfinished: its writer has failed or is still running"
                )
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            path
        )

    def read_or_empty(self, name: str) -> DataFrame:
        """Read a table with a declared schema, or return an empty DataFrame if it is missing."""
        return (
            self.read(name)
            if self.has(name)
            else empty_table(self.spark, TABLE_SCHEMAS[name])
        )

    def _places(self, name: str, partition_suffix: str = "") -> list[str]:
        warehouses = (
            self,
            self.subfolder(SPARE_FOLDER),
            self.subfolder(TRANSIT_FOLDER),
        )
        return [warehouse.path(name) + partition_suffix for warehouse in warehouses]

    def _move(self, source: str, target: str) -> None:
        if path_exists(self.spark, source):
            rename(self.spark, source, target)

    def _swap(self, name: str, partition_suffix: str = "") -> None:
        current, spare, transit = self._places(name, partition_suffix)
        self._move(current, transit)
        self._move(spare, current)
        self._move(transit, spare)

    def _settle(self, name: str, partition_suffix: str = "") -> None:
        """Roll back an interrupted swap, or complete it if the new version is already in place."""
        current, spare, transit = self._places(name, partition_suffix)
        if path_exists(self.spark, transit):
            rename(
                self.spark,
                transit,
                spare if path_exists(self.spark, current) else current,
            )

    def overwrite(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table and read it back. A failed write leaves the old data intact."""
        self._settle(name)
        overwrite_path(df, self.subfolder(SPARE_FOLDER).path(name), partition_by)
        self._swap(name)
        log.info("wrote %s", self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def overwrite_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_column: str,
        partition_values: Iterable[int],
    ) -> None:
        """Overwrite the given partitions, each with the same guarantees as `overwrite`.

        If interrupted, `settle_partitions` must run before the table is read or written again.
        """
        overwrite_path(df, self.subfolder(SPARE_FOLDER).path(name), partition_column)
        for value in partition_values:
            self._swap(name, f"/{partition_column}={value}")

    def settle_partitions(self, name: str) -> None:
        """Recover any partition left in the transit folder by an interrupted write."""
        for path in glob_paths(
            self.spark, f"{self.subfolder(TRANSIT_FOLDER).path(name)}/*=*"
        ):
            self._settle(name, f"/{path.rpartition('/')[2]}")

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently and read them back."""
        writes = [partial(self.overwrite, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def append(self, name: str, df: DataFrame) -> int:
        """Append to the table and return the number of rows written.

        A new table is written to a staging path first, so an interrupted run never leaves a
        partial table that the next run would treat as complete.
        """
        if glob_paths(self.spark, f"{self.path(name)}/*=*"):
            raise ValueError(
                f"{self.path(name)} belongs to a stream; added rows would stay unseen"
            )
        observation = Observation()
        observed_df = df.observe(observation, count("*").alias("rows"))
        if self.has(name):
            self._settle(name)
            observed_df.write.parquet(self.path(name), "append")
        else:
            self.overwrite(name, observed_df)
        log.info("added %d rows to %s", observation.get["rows"], self.path(name))
        return observation.get["rows"]


def overwrite_path(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Overwrite all data at `path` and write a `_SUCCESS` marker, regardless of session config."""
    writer = df.write.option("partitionOverwriteMode", "static")
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.parquet(path, "overwrite", partition_by)


def with_unique_column_names(df: DataFrame) -> DataFrame:
    """Append underscores to duplicate column names, which are valid in queries but not in files."""
    unique_names: dict[str, str] = {}
    for name in df.columns:
        while name.lower() in unique_names:
            name += "_"
        unique_names[name.lower()] = name
    return df.toDF(*unique_names.values())


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from `data_dir`."""
    return Warehouse(spark, data_dir).read(name)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from the query plan."""
    null_struct = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(0).select(null_struct).select("row.*").limit(0)
