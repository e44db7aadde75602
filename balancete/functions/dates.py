"""Parse and format Brazilian (dd/MM/yyyy) and ISO (yyyy-MM-dd) dates.

All functions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    trim,
    trunc,
    when,
)

from balancete.functions.columns import ColumnOrName, as_column, built_once
from balancete.functions.text import matches

_ISO_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_BR_DATE_PATTERN = r"\d\d/\d\d/(?!0000)\d{4}"
_OPTIONAL_TIME_PATTERN = r"(?: (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
_FORM_DATE_PATTERN = r"(?:[0-2]\d|3[01])/(?:0\d|1[0-2])/\d{4}"


def _br_date_to_iso(text: ColumnOrName) -> Column:
    return regexp_replace(text, r"\A(\d\d)/(\d\d)/(\d{4})", "$3-$2-$1")


def _normalize_to_iso(text: ColumnOrName, suffix: str) -> Column:
    trimmed = trim(text)
    return when(matches(trimmed, _ISO_DATE_PATTERN + suffix), trimmed).when(
        matches(trimmed, _BR_DATE_PATTERN + suffix), _br_date_to_iso(trimmed)
    )


@built_once
def parse_date(text: ColumnOrName) -> Column:
    """Parse a Brazilian or ISO date, returning null for other formats and invalid dates."""
    return _normalize_to_iso(text, "").try_cast("date")


@built_once
def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a Brazilian or ISO date, optionally followed by HH:mm:ss, as `timestamp_ntz`."""
    return _normalize_to_iso(text, _OPTIONAL_TIME_PATTERN).try_cast("timestamp_ntz")


def br_to_iso_date(text: ColumnOrName) -> Column:
    """Reformat a dd/MM/yyyy string as yyyy-MM-dd, validating only the format."""
    return when(matches(text, _FORM_DATE_PATTERN), _br_date_to_iso(text))


def iso_to_br_date(text: ColumnOrName) -> Column:
    """Drop any time after 'T' and reformat Y-M-D as D/M/Y; other formats pass through."""
    date_text = substring_index(as_column(text).cast("string"), "T", 1)
    return regexp_replace(date_text, r"\A([^-]*)-([^-]*)-([^-]*)\z", "$3/$2/$1")


def is_valid_br_date(text: ColumnOrName) -> Column:
    """Check for a valid date in strict dd/MM/yyyy format with a year of at least 100."""
    return coalesce(F.year(br_to_iso_date(text).try_cast("date")) >= 100, lit(False))


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or `timestamp_ntz` to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")


@built_once
def leave_return_date(note: ColumnOrName, year: int) -> Column:
    """Parse the trailing dd/MM of a note like 'retorno em 09/05' as a date in `year`, or null."""
    day_month = regexp_extract(trim(note), r"(?is)\Aretorno.*(\d\d/\d\d)\z", 1)
    return parse_date(concat(day_month, lit(f"/{year:04d}")))
