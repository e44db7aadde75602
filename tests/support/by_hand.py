"""Slow, single-process reference implementations of job logic that SQL cannot express."""

import csv
import html
import io
import re
import unicodedata
import zipfile
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

from balancete.schemas import (
    HEADER_TABLE,
    INVOICE_SOURCE_NAMES,
    INVOICE_COLUMNS,
    ITEM_TABLE,
)
from tests.support.tables import stored_rows


def text(value):
    return value if value and value.strip(" ") else None


def number(value, scale=2, precision=18):
    value = (value or "").strip(" ")
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value, re.ASCII):
        return None
    limit = 10 ** (precision - scale)
    if Decimal(value).copy_abs() >= limit:
        return None
    rounded = Decimal(value).quantize(
        Decimal(10) ** -scale, ROUND_HALF_UP, Context(prec=50)
    )
    return rounded if abs(rounded) < limit else None


def parse_timestamp(value):
    value = (value or "").strip(" ")
    if re.fullmatch(
        r"(\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4})( \d\d:\d\d:[0-5]\d)?", value, re.ASCII
    ):
        date_format = "%d/%m/%Y" if "/" in value else "%Y-%m-%d"
        try:
            return datetime.strptime(value, date_format + " %H:%M:%S" * (" " in value))
        except ValueError:
            return None
    return None


def tax_id(value):
    digits = re.sub("[^0-9]", "", value or "")
    return digits.zfill(14) if digits else None


def strip_accents(value):
    return "".join(
        c
        for c in unicodedata.normalize("NFD", value)
        if unicodedata.category(c) != "Mn"
    )


def words(value):
    return frozenset(re.findall("[A-Z0-9]+", strip_accents(value.upper())))


def clean_name(value):
    return re.sub(
        "[^A-Za-z0-9_]", "", strip_accents("_".join(value.strip().split(" ")))
    ).lower()


def read_feed_files(data_dir, feed):
    files = [row for row in stored_rows(data_dir, "inbox_files") if row["feed"] == feed]
    return sorted((row["file_id"], row["file_name"], row["content"]) for row in files)


def unzip(content):
    """Return a dict of member names to bytes, or None if the archive is corrupt."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            return {
                name: archive.read(name)
                for name in archive.namelist()
                if name[-1] != "/"
            }
    except zipfile.BadZipFile:
        return None


def resolve_table_name(file_name):
    if file_name.endswith("Cabecalho.csv"):
        return HEADER_TABLE
    return ITEM_TABLE if file_name.endswith("Itens.csv") else None


def read_csv(content, table):
    """Return (valid records as dicts, malformed record count), or None if the file is rejected."""
    try:
        lines = io.StringIO(content.decode("utf-8-sig"), newline="")
    except UnicodeDecodeError:
        return None
    headers, *records = [record for record in csv.reader(lines) if record] or [[]]
    required_headers = {
        column: INVOICE_SOURCE_NAMES[column] for column in INVOICE_COLUMNS[table]
    }
    if not set(required_headers.values()) <= set(headers):
        return None
    valid_records = [
        {
            column: record[headers.index(header)]
            for column, header in required_headers.items()
        }
        for record in records
        if len(record) == len(headers)
    ]
    return valid_records, len(records) - len(valid_records)


def read_archived_records(data_dir, deduplicate=False):
    """Return the raw header and item records from the invoice archives, tagged with file ID."""
    tables = {HEADER_TABLE: [], ITEM_TABLE: []}
    seen = set()
    for file_id, _, content in read_feed_files(data_dir, "nf_zip"):
        if deduplicate and content in seen:
            continue
        seen.add(content)
        for name, member in (unzip(content) or {}).items():
            table = None if "/" in name else resolve_table_name(name)
            if table and (parsed := read_csv(member, table)):
                tables[table] += [record | {"file_id": file_id} for record in parsed[0]]
    return tables


def read_sheet(content, sheet_name=None):
    """Return cells as {(row, column): text}. Regex parsing suffices for the sample workbooks."""
    parts = {name: part.decode() for name, part in (unzip(content) or {}).items()}
    sheets = dict(
        re.findall(
            r'<sheet name="(.*?)".*?r:id="(.*?)"', parts.get("xl/workbook.xml", "")
        )
    )
    rel_id = sheets.get(sheet_name) if sheet_name else next(iter(sheets.values()), None)
    if rel_id is None:
        return None
    target = re.search(
        rf'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
    )[1]
    shared_strings = re.findall(
        r"<t\b.*?>(.*?)</t>", parts["xl/sharedStrings.xml"], re.DOTALL
    )
    cells = {}
    pattern = r'<c r="([A-Z])(\d+)"(.*?)>.*?<(?:v|t)\b.*?>(.*?)</'
    for letter, row, attributes, value in re.findall(
        pattern, parts[f"xl/{target}"], re.DOTALL
    ):
        if 't="s"' in attributes:
            value = shared_strings[int(value)]
        elif ' s="' in attributes:
            value = str(date(1899, 12, 30) + timedelta(int(value)))
        elif not attributes:
            value = repr(float(value)).removesuffix(".0")
        if value:
            cells[int(row), ord(letter) - 65] = html.unescape(value)
    return cells


def read_payroll_workbooks(data_dir):
    """Yield (file ID, member, table name, column names, data cells) for each valid HR workbook."""
    for file_id, _, content in read_feed_files(data_dir, "rh_zip"):
        for member, workbook in (unzip(content) or {}).items():
            table = clean_name(member.removesuffix(".xlsx"))
            is_data_file = member.endswith(".xlsx") and not member.endswith(
                "VR MENSAL 05.2025.xlsx"
            )
            cells = (
                read_sheet(workbook)
                if is_data_file and table and "/" not in member
                else None
            )
            if cells is None:
                continue
            header_row = 2 if member.endswith("Base dias uteis.xlsx") else 1
            width = max((c + 1 for row, c in cells if row >= header_row), default=0)
            names = [
                clean_name(cells.get((header_row, c), "")) or f"unnamed_{c}"
                for c in range(width)
            ]
            for column, name in enumerate(names):
                if name == "file_id" or name in names[:column]:
                    candidates = (f"{name}_{suffix}" for suffix in range(2, width + 3))
                    names[column] = next(
                        candidate for candidate in candidates if candidate not in names
                    )
            data = {
                position: value
                for position, value in cells.items()
                if position[0] > header_row
            }
            yield file_id, member, table, names, data


def page_rank(weights, iterations, damping):
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += float(weight)
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(
            score for node, score in scores.items() if node not in out_weights
        )
        next_scores = dict.fromkeys(
            nodes, (1 - damping + damping * dangling_mass) / len(nodes)
        )
        for (source, target), weight in weights.items():
            next_scores[target] += (
                damping * scores[source] * float(weight) / out_weights[source]
            )
        scores = next_scores
    return scores
