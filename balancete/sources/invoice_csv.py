"""Parse standalone or zipped invoice CSV files into string records.

Spark's CSV source cannot read archives, and it matches columns by position, whereas column order
varies between deliveries. Records are therefore parsed on the executors and cast later with Spark
expressions. For bulk exports with a single layout, `scan_csv` is faster.
"""

from __future__ import annotations

import codecs
import csv
import io
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from operator import itemgetter
from typing import IO, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count_if, get, isnull, when

from balancete.functions.columns import not_null
from balancete.functions.text import has_text
from balancete.schemas import (
    HEADER_TABLE,
    INVOICE_SOURCE_NAMES,
    INVOICE_COLUMNS,
    ITEM_TABLE,
)
from balancete.session import materialize
from balancete.sources.archives import (
    ARCHIVE_ERRORS,
    UNREADABLE_ARCHIVE,
    open_archive,
    read_blocks,
    route_by_name,
)
from balancete.sources.deliveries import FILE_COLUMNS, decode_files

TABLE_BY_ROUTE = {"headers": HEADER_TABLE, "items": ITEM_TABLE}
MALFORMED_RECORD = "malformed_record"

_MAX_FIELD_CHARACTERS = 2**31 - 1
_FIELD_COLUMNS = [f"field_{i}" for i in range(max(map(len, INVOICE_COLUMNS.values())))]
_RECORD_COLUMNS = (
    "member string, table_name string, record_no bigint, fields array<string>, "
    "reject_reason string, detail string"
)
RECORD_SCHEMA = f"{FILE_COLUMNS}, {_RECORD_COLUMNS}"


class _Record(NamedTuple):
    """A CSV record, or a file-level status row when `record_no` is None."""

    member: str | None = None
    table_name: str | None = None
    record_no: int | None = None
    fields: Sequence[str] | None = None
    reject_reason: str | None = None
    detail: str | None = None


def _find_utf8_error(stream: IO[bytes]) -> str | None:
    try:
        for _ in codecs.iterdecode(read_blocks(stream), "utf-8"):
            pass
    except UnicodeDecodeError as error:
        return error.reason
    return None


def _read_csv(
    open_file: Callable[[], IO[bytes]], member: str | None, table: str
) -> Iterator[_Record]:
    if error := _find_utf8_error(open_file()):
        yield _Record(member, table, reject_reason="not_utf8", detail=error)
        return

    csv.field_size_limit(_MAX_FIELD_CHARACTERS)
    with io.TextIOWrapper(open_file(), encoding="utf-8-sig", newline="") as text_stream:
        records = filter(None, csv.reader(text_stream))
        header_row = next(records, [])
        required_columns = [
            INVOICE_SOURCE_NAMES[column] for column in INVOICE_COLUMNS[table]
        ]
        if missing := [
            column for column in required_columns if column not in header_row
        ]:
            yield _Record(
                member,
                table,
                reject_reason="missing_caption",
                detail=", ".join(missing),
            )
            return

        yield _Record(member, table)
        select_fields = itemgetter(*map(header_row.index, required_columns))
        for record_no, fields in enumerate(records, 1):
            if len(fields) == len(header_row):
                yield _Record(member, table, record_no, select_fields(fields))
            else:
                detail = f"{len(fields)} fields instead of {len(header_row)}"
                yield _Record(
                    member, table, record_no, fields, "wrong_field_count", detail
                )


def _read_archive(
    file_name: str, content: bytes, tables: Sequence[str]
) -> Iterator[_Record]:
    try:
        archive, members = open_archive(content)
    except ARCHIVE_ERRORS as error:
        yield _Record(reject_reason=UNREADABLE_ARCHIVE, detail=str(error))
        return
    for member in members:
        if (table := TABLE_BY_ROUTE.get(member.route)) in tables:
            yield from _read_csv(
                partial(archive.open, member.entry), member.name, table
            )


def _read_loose_file(file_name: str, content: bytes) -> Iterator[_Record]:
    if table := TABLE_BY_ROUTE.get(route_by_name(file_name)):
        yield from _read_csv(partial(io.BytesIO, content), None, table)
    else:
        yield _Record()


def parse_archive_records(
    archives_df: DataFrame, tables: Sequence[str] = (HEADER_TABLE, ITEM_TABLE)
) -> DataFrame:
    """Parse the invoice header and item files at the top level of each ZIP archive.

    For valid records, `fields` follows the column order of `table_name`. Rows with a null
    `record_no` report the status of a member or archive. Rejected rows have a `reject_reason`.
    """
    return decode_files(
        archives_df, partial(_read_archive, tables=tables), _RECORD_COLUMNS
    )


def parse_csv_records(files_df: DataFrame) -> DataFrame:
    """Parse standalone CSV files into the same schema as `parse_archive_records`.

    Each file produces one status row with a null `record_no`.
    """
    return decode_files(files_df, _read_loose_file, _RECORD_COLUMNS)


def reject_missing_keys(df: DataFrame) -> DataFrame:
    """Reject records with a blank access key (the first field), keeping any existing reason."""
    key_error = when(not_null("record_no") & ~has_text(get("fields", 0)), "missing_key")
    return df.withColumn("reject_reason", coalesce("reject_reason", key_error))


def materialize_records(df: DataFrame) -> DataFrame:
    """Materialize the records so that files are parsed only once for all outputs.

    Fields are flattened into columns because arrays are slow to read. Only rejected rows keep
    the `fields` array.
    """
    field_exprs = [
        f"get(fields, {i}) AS {name}" for i, name in enumerate(_FIELD_COLUMNS)
    ]
    rejected_fields = when(not_null("reject_reason"), col("fields"))
    return materialize(
        df.selectExpr("*", *field_exprs).withColumn("fields", rejected_fields)
    )


def get_valid_records(df: DataFrame, table: str) -> DataFrame:
    """Return a table's valid records as named string columns, followed by `file_id`.

    Expects the output of `materialize_records`.
    """
    columns = [
        f"{field} AS {name}"
        for field, name in zip(_FIELD_COLUMNS, INVOICE_COLUMNS[table])
    ]
    is_valid = not_null("record_no") & isnull("reject_reason")
    return df.filter(is_valid & (col("table_name") == table)).selectExpr(
        *columns, "file_id"
    )


def get_rejected_records(df: DataFrame) -> DataFrame:
    """Return the rejected archives, members and records with their reject reasons."""
    return df.filter(not_null("reject_reason")).drop(*_FIELD_COLUMNS)


def build_file_report(df: DataFrame) -> DataFrame:
    """Report the table, `outcome`, and loaded and rejected row counts of each standalone file."""
    is_record = not_null("record_no")
    is_rejected = not_null("reject_reason")
    outcome = (
        when(isnull("table_name"), "ignored")
        .when(bool_or(is_rejected & ~is_record), "rejected")
        .otherwise("loaded")
    )
    return df.groupBy("file_id", "table_name").agg(
        outcome.alias("outcome"),
        count_if(is_record & ~is_rejected).alias("rows_loaded"),
        count_if(is_record & is_rejected).alias("rows_rejected"),
    )


def _has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Check whether any line ends inside a quoted value, using a splittable text scan."""
    closed_fields_pattern = r'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+'
    unclosed_quote_pattern = rf'\A\uFEFF?{closed_fields_pattern}"(?:[^"]++|"")*+\z'
    return (
        not spark.read.text(path)
        .filter(col("value").rlike(unclosed_quote_pattern))
        .isEmpty()
    )


def scan_csv(
    spark: SparkSession, path: str, table: str, multi_line: bool | None
) -> DataFrame:
    """Read a table's columns as strings from CSV files of any size with the same header row.

    Uses Spark's native CSV source, which splits a file across tasks unless values contain line
    breaks. These are detected automatically when `multi_line` is None. Records with the wrong
    field count keep their raw text in `malformed_record`. Raises `ValueError` if a required
    column is missing.
    """
    if multi_line is None:
        multi_line = _has_quoted_line_breaks(spark, path)
    options = {
        "header": True,
        "escape": '"',
        "multiLine": multi_line,
        "enforceSchema": False,
    }
    source_schema = spark.read.csv(path, **options).schema
    column_mapping = {
        INVOICE_SOURCE_NAMES[name]: name for name in INVOICE_COLUMNS[table]
    }
    if missing := [
        column for column in column_mapping if column not in source_schema.names
    ]:
        raise ValueError(f"{path} lacks the captions {', '.join(missing)}")
    schema = source_schema.add(MALFORMED_RECORD, "string")
    # Spark only validates a record's field count when column pruning is disabled.
    reader = spark.read.option("columnPruning", False)
    df = reader.csv(path, schema, columnNameOfCorruptRecord=MALFORMED_RECORD, **options)
    return df.withColumnsRenamed(column_mapping).select(
        *column_mapping.values(), MALFORMED_RECORD
    )
