"""Read delivered files as rows of `file_id`, `file_name` and `content`.

Deliveries are either raw files in a directory or rows of an `inbox_files` table. The table scales
better to millions of small files.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    shiftrightunsigned,
    substring_index,
    try_element_at,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from balancete.schemas import TABLE_SCHEMAS
from balancete.sizes import repartition_if_small
from balancete.sources.filesystem import qualify_path
from balancete.sources.overlooked import list_skipped_files, read_listed_files
from balancete.sources.tables import WORK_FOLDERS, Warehouse

INBOX_TABLE = "inbox_files"
FILE_COLUMNS = "file_id bigint, file_name string"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
ROWS_PER_BATCH = 4096

# MIME types of expense documents delivered as raw files, by file extension.
CONTENT_TYPES = {
    "xml": "application/xml",
    "pdf": "application/pdf",
    "png": "image/png",
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "tif": "image/tiff",
    "tiff": "image/tiff",
    "webp": "image/webp",
}

_ID_PREFIX = r"\A(-?\d{1,19})__"


def identify_files(files: DataFrame) -> DataFrame:
    """Derive `file_id` and `file_name` for a batch or streaming `binaryFile` source.

    A file named `17__notas.zip` gets ID 17 and the name `notas.zip`. Without such a prefix, the
    ID is a hash of the path.
    """
    base_name = substring_index("path", "/", -1)
    prefix_id = regexp_extract(base_name, _ID_PREFIX, 1).try_cast("bigint")
    return files.select(
        coalesce(prefix_id, shiftrightunsigned(xxhash64("path"), 1)).alias("file_id"),
        regexp_replace(base_name, _ID_PREFIX, "").alias("file_name"),
        "content",
    )


def filter_by_feed(inbox: DataFrame, *feeds: str) -> DataFrame:
    """Filter an inbox table to the files from the given feeds."""
    return inbox.where(col("feed").isin(*feeds)).select(
        "file_id", "file_name", "content"
    )


def _build_table_path_pattern(spark: SparkSession, folder: str) -> str:
    """Build a regex for the paths under `folder` that belong to tables rather than deliveries."""
    file_pattern = rf"(?:{'|'.join(TABLE_SCHEMAS)})\.parquet$"
    dir_pattern = rf"(?:.*/)?(?:[^/]*\.parquet|{'|'.join(WORK_FOLDERS)})/"
    return f"^{re.escape(qualify_path(spark, folder))}/(?:{file_pattern}|{dir_pattern})"


def exclude_table_files(files: DataFrame, folder: str) -> DataFrame:
    """Drop table files from a `binaryFile` source over `folder` and select `path` and `content`."""
    is_table = col("path").rlike(_build_table_path_pattern(files.sparkSession, folder))
    return files.where(~is_table).select("path", "content")


def list_skipped_deliveries(spark: SparkSession, folder: str) -> pa.Table:
    """List the `path` and `length` of delivered files that a `binaryFile` source would skip."""
    is_table = re.compile(_build_table_path_pattern(spark, folder)).search
    file_sizes = {
        path: size
        for path, size in list_skipped_files(spark, folder)
        if not is_table(path)
    }
    columns = [
        pa.array(list(file_sizes), pa.string()),
        pa.array(list(file_sizes.values()), pa.int64()),
    ]
    return pa.table(columns, names=["path", "length"])


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all non-table files under `folder`, including empty and hidden ones."""
    reader = spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    files = exclude_table_files(reader.load(folder, recursiveFileLookup=True), folder)
    if skipped_files := list_skipped_deliveries(spark, folder):
        skipped_df = spark.createDataFrame(skipped_files).repartition(
            spark.sparkContext.defaultParallelism
        )
        files = files.union(read_listed_files(skipped_df))
    return identify_files(files)


def read_deliveries(spark: SparkSession, folder: str, *feeds: str) -> DataFrame:
    """Read the given feeds from the inbox table in `folder`, or all raw files if it is absent."""
    warehouse = Warehouse(spark, folder)
    if not warehouse.has(INBOX_TABLE):
        return read_files(spark, warehouse.folder)
    return repartition_if_small(filter_by_feed(warehouse.read(INBOX_TABLE), *feeds))


def read_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Read expense documents from the `uploads` table in `folder`, or raw files if it is absent."""
    warehouse = Warehouse(spark, folder)
    if warehouse.has("uploads"):
        return warehouse.read("uploads")
    return files_as_uploads(read_files(spark, warehouse.folder))


def files_as_uploads(files: DataFrame) -> DataFrame:
    """Convert raw files to uploads, inferring the content type from the file extension."""
    return files.withColumnRenamed("file_id", "upload_id").withColumn(
        "content_type", _infer_content_type(col("file_name"))
    )


def _infer_content_type(file_name: Column) -> Column:
    content_type_map = create_map(
        *[lit(part) for pair in CONTENT_TYPES.items() for part in pair]
    )
    return try_element_at(content_type_map, lower(substring_index(file_name, ".", -1)))


def decode_files(
    files: DataFrame, decode: Callable[[str, bytes], Iterable[tuple]], columns_ddl: str
) -> DataFrame:
    """Decode each file into rows by calling `decode(file_name, content)` on the executors.

    The result has `file_id`, `file_name` and the columns in `columns_ddl`. Rows are emitted in
    small batches, so a file's decompressed content never has to fit in memory.
    """
    schema = StructType.fromDDL(f"{FILE_COLUMNS}, {columns_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (file["file_id"], file["file_name"], *row)
            for batch in batches
            for file in batch.to_pylist()
            for row in decode(file["file_name"], file["content"] or b"")
        )
        while chunk := list(islice(rows, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return files.select("file_id", "file_name", "content").mapInArrow(
        decode_partition, schema
    )
