"""List and read the empty and hidden files that Spark's file sources skip.

A delivery such as `_DSC0001.jpg` must be loaded or rejected like any other, so these files are
listed separately and read on the executors through Arrow's file systems.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from balancete.sources.filesystem import list_files_recursive, qualify_path

LISTING_SCHEMA = "path string, length bigint"


def arrow_location(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI (not percent-encoded) to an Arrow file system and path."""
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + path.lstrip("/")
    authority, _, path = path.removeprefix("//").partition("/")
    filesystem, root = fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}/"
    )
    return filesystem, f"{root.rstrip('/')}/{path}"


def _list_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return file sizes keyed by relative path.

    Tries Arrow first because it needs a single call, whereas Hadoop needs several per file.
    """
    try:
        filesystem, root = arrow_location(folder)
        file_infos = filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        return {
            info.path[len(root) + 1 :]: info.size for info in file_infos if info.is_file
        }
    except (pa.ArrowException, OSError):
        return {
            path[len(folder) + 1 :]: size
            for path, size in list_files_recursive(spark, folder)
        }


def _is_hidden(name: str) -> bool:
    """Apply Spark's hidden-file rule, which exempts partition folders and Parquet summary files."""
    if name.startswith(("_metadata", "_common_metadata")):
        return False
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def list_skipped_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Yield the path and size of each empty or hidden file.

    Hadoop checksum files and in-progress copies are excluded.
    """
    folder = qualify_path(spark, folder)
    sizes = _list_file_sizes(spark, folder)
    for path, size in sizes.items():
        parent, separator, name = path.rpartition("/")
        is_checksum = (
            name == f".{name[1:-4]}.crc" and parent + separator + name[1:-4] in sizes
        )
        if not is_checksum and not name.endswith("._COPYING_"):
            if size == 0 or any(map(_is_hidden, path.split("/"))):
                yield f"{folder}/{path}", size


def read_listed_files(listing_df: DataFrame) -> DataFrame:
    """Return the `path` and `content` of each listed file, with null content if the read fails."""

    def read_file(path: str) -> bytes | None:
        try:
            filesystem, location = arrow_location(path)
            with filesystem.open_input_file(location) as file:
                return file.read()
        except (pa.ArrowException, OSError):
            return None

    @arrow_udf("binary")
    def read_contents(paths: pa.Array, lengths: pa.Array) -> pa.Array:
        files = zip(paths.to_pylist(), lengths.to_pylist())
        return pa.array(
            [read_file(path) if length else b"" for path, length in files], pa.binary()
        )

    return listing_df.select("path", read_contents("path", "length").alias("content"))
