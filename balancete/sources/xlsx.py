"""Parse the cell values of an XLSX sheet as strings. Runs on executors, once per workbook."""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import date, timedelta
from decimal import Decimal
from typing import IO
from xml.etree.ElementTree import Element, ParseError, fromstring, iterparse

from balancete.sources.archives import ARCHIVE_ERRORS

WORKBOOK_ERRORS = (*ARCHIVE_ERRORS, ParseError, LookupError, ArithmeticError)

# IDs of the built-in date number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 36, *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CONTROL = re.compile(r"_x(00[01][0-9A-F]|005F)_")
_COLUMN_LETTERS = re.compile(r"[A-Z]{0,3}")


class SheetNotFoundError(LookupError):
    """Raised when the workbook does not contain the requested sheet."""


def _iter_elements(stream: IO[bytes], tag_name: str) -> Iterator[Element]:
    """Yield matching XML elements incrementally, discarding each after use to limit memory."""
    ancestors: list[Element] = []
    with stream:
        for event, element in iterparse(stream, ("start", "end")):
            if event == "start":
                ancestors.append(element)
                continue
            ancestors.pop()
            if ancestors and element.tag.rpartition("}")[2] == tag_name:
                yield element
                ancestors[-1].clear()


def _parse_rich_text(holder: Element) -> str:
    runs = holder.findall("{*}t") + holder.findall("{*}r/{*}t")
    text = "".join(run.text or "" for run in runs)
    return _ESCAPED_CONTROL.sub(lambda match: chr(int(match[1], 16)), text)


def _format_number(raw_value: str) -> str:
    if raw_value.isdigit():
        return str(int(raw_value))
    return format(Decimal(repr(float(raw_value) + 0.0)).normalize(), "f")


def _is_date_format(format_code: str) -> bool:
    symbols = set(_FORMAT_LITERALS.sub("", format_code).lower())
    return bool(symbols & set("dy")) or ("m" in symbols and not symbols & set("hs"))


def _parse_column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference (3 for 'C7'), or 0 if it is empty."""
    letters = _COLUMN_LETTERS.match(cell_ref)[0]
    return sum((ord(letter) - 64) * 26**i for i, letter in enumerate(reversed(letters)))


class _Workbook:
    def __init__(self, content: bytes) -> None:
        self.package = zipfile.ZipFile(io.BytesIO(content))
        self.book = fromstring(self.package.read("xl/workbook.xml"))
        self.strings = list(
            map(
                _parse_rich_text,
                _iter_elements(self._part("xl/sharedStrings.xml"), "si"),
            )
        )
        self.date_styles = self._date_styles()
        date1904_flags = {
            props.get("date1904") for props in self.book.findall("{*}workbookPr")
        }
        self.day_zero = (
            date(1904, 1, 1) if date1904_flags & {"1", "true"} else date(1899, 12, 30)
        )

    def _part(self, name: str) -> IO[bytes]:
        """Open an optional package part, or return a placeholder XML stream if it is missing."""
        exists = name in self.package.namelist()
        return self.package.open(name) if exists else io.BytesIO(b"<none/>")

    def _date_styles(self) -> set[int]:
        styles = fromstring(self._part("xl/styles.xml").read())
        is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for fmt in styles.findall("{*}numFmts/{*}numFmt"):
            is_date[int(fmt.attrib["numFmtId"])] = _is_date_format(
                fmt.get("formatCode", "")
            )
        format_ids = [
            int(style.get("numFmtId", 0))
            for style in styles.findall("{*}cellXfs/{*}xf")
        ]
        return {
            index
            for index, format_id in enumerate(format_ids)
            if is_date.get(format_id)
        }

    def sheet_part(self, sheet_name: str | None) -> str:
        """Return the package path of the named sheet, or of the first if `sheet_name` is None."""
        relationships = fromstring(self.package.read("xl/_rels/workbook.xml.rels"))
        targets = {rel.attrib["Id"]: rel.attrib["Target"] for rel in relationships}
        for sheet in self.book.findall("{*}sheets/{*}sheet"):
            if sheet_name in (None, sheet.get("name")):
                rel_ids = [value for key, value in sheet.items() if key.endswith("}id")]
                return posixpath.normpath(posixpath.join("/xl", targets[rel_ids[0]]))[
                    1:
                ]
        raise SheetNotFoundError(sheet_name)

    def cell_text(self, cell: Element) -> str | None:
        """Convert a string, shared string, boolean, ISO date or numeric cell to text."""
        cell_type = cell.get("t", "n")
        namespace = cell.tag.removesuffix("c")
        if cell_type == "inlineStr":
            return "".join(map(_parse_rich_text, cell.findall(namespace + "is")))
        raw_value = cell.findtext(namespace + "v")
        if not raw_value:
            return None
        if cell_type == "s":
            return self.strings[int(raw_value)]
        if cell_type == "b":
            return "TRUE" if raw_value == "1" else "FALSE"
        if cell_type == "d":
            return raw_value.partition("T")[0]
        if cell_type != "n":
            return raw_value
        max_date_serial = (date.max - self.day_zero).days
        if (
            int(cell.get("s", 0)) in self.date_styles
            and 0 <= float(raw_value) <= max_date_serial
        ):
            return (self.day_zero + timedelta(days=float(raw_value))).isoformat()
        return _format_number(raw_value)

    def row_cells(self, row: Element) -> list[str | None]:
        """Return a row's values by column position, with None for the empty cells XLSX omits."""
        values, column_no = {}, 0
        for cell in row.findall(row.tag.removesuffix("row") + "c"):
            column_no = _parse_column_number(cell.get("r", "")) or column_no + 1
            if text := self.cell_text(cell):
                values[column_no] = text
        return [values.get(i + 1) for i in range(max(values, default=0))]


def sheet_rows(
    content: bytes, sheet_name: str | None
) -> Iterator[tuple[int, list[str | None]]]:
    """Yield the row number and cells of each non-empty row, omitting trailing empty cells.

    Reads the first sheet if `sheet_name` is None. Integers are formatted as plain digits and dates
    as yyyy-MM-dd. Formulas yield their cached value. Raises one of `WORKBOOK_ERRORS` on failure.
    """
    workbook = _Workbook(content)
    row_no = 0
    for row in _iter_elements(
        workbook.package.open(workbook.sheet_part(sheet_name)), "row"
    ):
        row_no = int(row.get("r", row_no + 1))
        if not 0 < row_no < 2**31:
            raise ValueError(f"impossible row number {row_no}")
        if cells := workbook.row_cells(row):
            yield row_no, cells
