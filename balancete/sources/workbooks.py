"""Parse standalone or zipped Excel workbooks into sheet rows. Workbooks are read in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, bool_and, col, get, isnull

from balancete.sources.archives import ARCHIVE_ERRORS, UNREADABLE_ARCHIVE, open_archive
from balancete.sources.deliveries import decode_files
from balancete.sources.xlsx import WORKBOOK_ERRORS, SheetNotFoundError, sheet_rows

_ROW_COLUMNS = "member string, row_no int, cells array<string>, reject_reason string, detail string"


class _SheetRow(NamedTuple):
    """A sheet row, or a file-level status row when `row_no` is None."""

    member: str | None = None
    row_no: int | None = None
    cells: list[str | None] | None = None
    reject_reason: str | None = None
    detail: str | None = None


def _read_workbook(
    read_bytes: Callable[[], bytes], member: str | None, sheet_name: str | None
) -> Iterator[_SheetRow]:
    """Yield a workbook's rows as they are parsed, followed by its status row."""
    try:
        for row in sheet_rows(read_bytes(), sheet_name):
            yield _SheetRow(member, *row)
    except SheetNotFoundError:
        yield _SheetRow(member, reject_reason="missing_sheet", detail=sheet_name)
    except WORKBOOK_ERRORS as error:
        yield _SheetRow(member, reject_reason="unreadable_workbook", detail=str(error))
    else:
        yield _SheetRow(member)


def _read_loose_file(
    file_name: str, content: bytes, sheet_name: str | None
) -> Iterator[_SheetRow]:
    return _read_workbook(lambda: content, None, sheet_name)


def _read_archive(file_name: str, content: bytes) -> Iterator[_SheetRow]:
    try:
        archive, members = open_archive(content)
    except ARCHIVE_ERRORS as error:
        yield _SheetRow(reject_reason=UNREADABLE_ARCHIVE, detail=str(error))
        return
    yield _SheetRow()
    # Deduplicate members by name, keeping the last one, as extracting to disk would.
    workbooks = {
        member.name: member.entry for member in members if member.route == "workbook"
    }
    for name, entry in workbooks.items():
        yield from _read_workbook(partial(archive.read, entry), name, None)


def parse_workbook_rows(
    files_df: DataFrame, sheet_name: str | None = None
) -> DataFrame:
    """Parse the non-empty rows of the named sheet (by default the first) in each workbook.

    `cells` holds string values starting at column A, with null for empty cells. Each workbook
    also produces a status row with a null `row_no` and, if unreadable, a `reject_reason`.
    Rows parsed before an error are still returned, so callers must check `is_readable`.
    """
    return decode_files(
        files_df, partial(_read_loose_file, sheet_name=sheet_name), _ROW_COLUMNS
    )


def parse_archived_workbook_rows(archives_df: DataFrame) -> DataFrame:
    """Parse the top-level workbooks in each archive, skipping the denylisted workbook.

    The output matches `parse_workbook_rows`, plus one status row per archive with a null `member`.
    """
    return decode_files(archives_df, _read_archive, _ROW_COLUMNS)


def is_readable() -> Column:
    """Return an aggregate that is true if none of a workbook's rows has a `reject_reason`."""
    return bool_and(isnull("reject_reason"))


def get_rejected_workbooks(df: DataFrame) -> DataFrame:
    """Return the rejected archives and workbooks with their reject reasons."""
    return df.filter(col("reject_reason").isNotNull()).drop("row_no", "cells")


def get_cell_by_header(header: str, headers_column: str) -> Column:
    """Return the cell at the position of `header` in `headers_column`, or null if not found."""
    return get("cells", array_position(headers_column, header).cast("int") - 1).alias(
        header
    )
