"""Clean and compare text."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

from balancete.functions.columns import ColumnOrName, as_column


def _build_accent_table() -> tuple[str, str]:
    """Return aligned strings of accented Latin, Greek and Cyrillic letters and their base forms."""
    base_by_letter = {}
    for letter in map(chr, [*range(0x00C0, 0x0500), *range(0x1E00, 0x2000)]):
        base, *marks = unicodedata.normalize("NFD", letter)
        if marks:
            base_by_letter[letter] = base
    return "".join(base_by_letter), "".join(base_by_letter.values())


_ACCENTED, _UNACCENTED = _build_accent_table()


def matches(text: ColumnOrName, pattern: str) -> Column:
    """Check for a full regex match. Unlike `$`, this does not allow a trailing newline."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def has_text(text: ColumnOrName) -> Column:
    """Check that the text is not null, empty or only spaces. Never returns null."""
    return as_column(text).isNotNull() & (trim(text) != "")


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace empty or space-only strings with null."""
    return when(trim(text) != "", as_column(text))


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def upper_trim(text: ColumnOrName) -> Column:
    """Trim and uppercase text for use as a match key, keeping accents. Return null if blank."""
    return upper(trim(blank_to_null(text)))


def equals_ignore_case(text: ColumnOrName, value: str) -> Column:
    """Compare after Unicode uppercasing. Accents and surrounding spaces are significant."""
    return upper(text) == upper(lit(value))


def strip_accents(text: ColumnOrName) -> Column:
    """Remove accents, handling both precomposed characters and combining marks."""
    return regexp_replace(translate(text, _ACCENTED, _UNACCENTED), r"\p{Mn}+", "")


def upper_unaccent(text: ColumnOrName) -> Column:
    """Convert text to uppercase and remove accents."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, upper(text)).otherwise(strip_accents(upper(text)))


def upper_unaccent_trim(text: ColumnOrName) -> Column:
    """Return an uppercase, unaccented, trimmed match key, or null if the result is empty."""
    return empty_to_null(trim(upper_unaccent(text)))


def words(text: ColumnOrName) -> Column:
    """Return the distinct ASCII alphanumeric tokens after uppercasing and removing accents."""
    return array_distinct(regexp_extract_all(upper_unaccent(text), lit("[A-Z0-9]+"), 0))


def digits(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII digits."""
    return regexp_replace(text, r"\D+", "")


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes only spaces."""
    space = r"\p{IsWhite_Space}"
    return regexp_replace(text, rf"\A{space}+|(?<!{space}){space}++\z", "")


def sanitize_name(text: ColumnOrName) -> Column:
    """A table or column name made from a caption: 'ADMISSÃO ABRIL' gives 'admissao_abril'."""
    underscored = translate(strip_whitespace(text), " ", "_")
    return lower(regexp_replace(strip_accents(underscored), r"\W+", ""))
