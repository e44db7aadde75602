"""Extract fields from receipt OCR text using regexes and keywords, without a model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    lit,
    regexp_extract_all,
    regexp_substr,
    translate,
    try_element_at,
    when,
)

from balancete.functions.columns import ColumnOrName
from balancete.functions.numbers import MONEY
from balancete.functions.text import digits, words

# Keywords for each expense category. Categories are listed in order of precedence.
EXPENSE_KEYWORDS = {
    "Alimentação": ("ALIMENTACAO", "RESTAURANTE", "REFEICAO"),
    "Aluguel": ("ALUGUEL",),
    "Combustível": ("COMBUSTIVEL", "GASOLINA", "ETANOL", "DIESEL", "GNV"),
    "Energia": ("ENERGIA", "ELETRICA"),
    "Escritório": ("ESCRITORIO", "PAPELARIA"),
    "Internet": ("INTERNET",),
    "Telefone": ("TELEFONE", "TELEFONIA", "CELULAR", "OI", "CLARO", "TIM"),
}

# The CNPJ (company tax id) label and its common OCR misreadings.
CNPJ_LABELS = ("CNPJ", "NPJ", "IPJ", "PJ", "P")

_LABELLED_CNPJ = (
    rf"(?i)(?<![a-z])(?:{'|'.join(CNPJ_LABELS)}) *+: *+((?:[./-]*+\d){{14}}[\d./-]*)"
)
_DATE = r"(?<!\d)\d\d/\d\d/\d{4}(?!\d)"
_LABELLED_TOTAL = (
    r"(?i)(?<![a-z])TOTAL(?:[ :]|R\$)*+((?:\d{1,3}(?:\.\d{3})++|\d++),\d\d)(?!\d)"
)


def receipt_cnpj(text: ColumnOrName) -> Column:
    """Extract the digits of the first labelled CNPJ with at least 14 digits, without validation."""
    return digits(regexp_substr(text, lit(_LABELLED_CNPJ)))


def receipt_date(text: ColumnOrName) -> Column:
    """Extract the first dd/MM/yyyy substring, without validating the date."""
    return regexp_substr(text, lit(_DATE))


def receipt_total(text: ColumnOrName) -> Column:
    """Extract the last amount labelled TOTAL, since subtotals precede the amount due."""
    amounts = regexp_extract_all(text, lit(_LABELLED_TOTAL), 1)
    return translate(try_element_at(amounts, lit(-1)), ",.", ".").try_cast(MONEY)


def expense_category(
    receipt_words: ColumnOrName,
    keywords: Mapping[str, Sequence[str]] = EXPENSE_KEYWORDS,
) -> Column:
    """Return the first category with a keyword in the receipt's `words`, or an empty string."""
    category_matches = [
        when(arrays_overlap(receipt_words, words(lit(" ".join(terms)))), category)
        for category, terms in keywords.items()
    ]
    return coalesce(*category_matches, lit(""))
