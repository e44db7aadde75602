"""Builders for CSV, ZIP and XLSX test input files."""

import csv
import io
import zipfile
from datetime import date, datetime
from xml.sax.saxutils import escape

from balancete.schemas import HEADER_COLUMNS, INVOICE_SOURCE_NAMES, ITEM_COLUMNS

SHEET_NAMESPACE = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
LINK_NAMESPACE = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

STYLES = f"""<styleSheet xmlns="{SHEET_NAMESPACE}">
<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0.00 &quot;dias&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>
</styleSheet>"""


class RawCell(str):
    """Raw XML for a cell element's attributes and content, inserted verbatim."""


def build_zip(members):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content)
    return buffer.getvalue()


def build_csv(columns, rows):
    buffer = io.StringIO()
    writer = csv.writer(buffer)
    writer.writerow([INVOICE_SOURCE_NAMES.get(column, column) for column in columns])
    writer.writerows([row.get(column, "") for column in columns] for row in rows)
    return buffer.getvalue().encode()


def build_header_csv(*rows):
    return build_csv(HEADER_COLUMNS, rows)


def build_item_csv(*rows):
    return build_csv(ITEM_COLUMNS, rows)


def _build_cell_xml(value):
    if isinstance(value, RawCell):
        return value
    if isinstance(value, str):
        return f't="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is>'
    if isinstance(value, date):
        return f's="1"><v>{(value - date(1899, 12, 30)).days}</v>'
    return f"><v>{value}</v>"


def _build_sheet_xml(rows):
    row_elements = []
    for row_number, row in enumerate(rows, 1):
        cells = [
            f'<c r="{chr(65 + column)}{row_number}" {_build_cell_xml(value)}</c>'
            for column, value in enumerate(row)
            if value is not None
        ]
        row_elements.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    data = "".join(row_elements)
    return f'<worksheet xmlns="{SHEET_NAMESPACE}"><sheetData>{data}</sheetData></worksheet>'


def workbook(rows=None, options="", **sheets):
    """Build an XLSX workbook from the named sheets, or with `rows` as its only sheet."""
    sheets = sheets or {"Planilha1": rows}
    sheets_xml = "".join(f'<sheet name="{name}" r:id="{name}"/>' for name in sheets)
    rels_xml = "".join(
        f'<Relationship Id="{name}" Target="worksheets/{name}.xml"/>' for name in sheets
    )
    return build_zip(
        {
            "xl/workbook.xml": f'<workbook xmlns="{SHEET_NAMESPACE}" xmlns:r="{LINK_NAMESPACE}">'
            f"{options}<sheets>{sheets_xml}</sheets></workbook>",
            "xl/_rels/workbook.xml.rels": f"<Relationships>{rels_xml}</Relationships>",
            "xl/styles.xml": STYLES,
            **{
                f"xl/worksheets/{name}.xml": _build_sheet_xml(rows)
                for name, rows in sheets.items()
            },
        }
    )


def write_input_files(input_dir, files):
    input_dir.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (input_dir / name).write_bytes(content)
    return str(input_dir)


def make_upload(
    upload_id, content, content_type="image/png", received_at=datetime(2025, 4, 1)
):
    return {
        "upload_id": upload_id,
        "received_at": received_at,
        "content_type": content_type,
        "content": content,
    }
