"""Test column functions on edge cases, and against Python references on generated input."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from balancete.functions import (
    dates,
    documents,
    numbers,
    receipts,
    replies,
    tax_ids,
    text,
)
from tests.support import by_hand
from tests.support.tables import create_df

batch_test_settings = settings(
    max_examples=8,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


def batch_strategy(element_strategy):
    return st.lists(element_strategy, min_size=60, max_size=120)


def apply(spark, function, values, value_type="string"):
    df = create_df(spark, f"position int, value {value_type}", enumerate(values))
    return [
        result
        for _, result in sorted(df.select("position", function("value")).collect())
    ]


def assert_cases(spark, function, cases, value_type="string"):
    assert dict(zip(cases, apply(spark, function, cases, value_type))) == cases


def test_dot_decimal(spark):
    valid = {
        " 12.5 ": "12.50",
        "-0.005": "-0.01",
        "1.005": "1.01",
        "+.5": "0.50",
        "7.": "7.00",
        "1.5e3": "1500.00",
        "25E-1": "2.50",
        "1e-99999999": "0",
        "0e999": "0",
        "9999999999999999.994": "9999999999999999.99",
        "0." + "0" * 60 + "1": "0",
    }
    invalid = [
        "1.234,56",
        "12,5",
        "nan",
        "Infinity",
        "12d",
        "1e",
        ".",
        "",
        "5\n",
        "١٢",
        None,
    ]
    out_of_range = ["9999999999999999.995", "1e16", "1e999", "1e99999999999"]
    cases = {raw: Decimal(value) for raw, value in valid.items()}
    assert_cases(
        spark, numbers.dot_decimal, cases | dict.fromkeys(invalid + out_of_range)
    )


@batch_test_settings
@given(
    batch_strategy(
        st.text("0123456789.-+e ,", max_size=8) | st.decimals(places=4).map(str)
    )
)
def test_dot_decimal_matches_python_reference(spark, values):
    assert apply(spark, numbers.dot_decimal, values) == [
        by_hand.number(raw) for raw in values
    ]


def test_plain_integer(spark):
    cases = {
        " 007 ": 7,
        "-1": None,
        "+1": None,
        "1.0": None,
        "2147483648": None,
        "": None,
    }
    assert_cases(spark, numbers.plain_integer, cases)


def test_format_brl(spark):
    cases = {"1234567.885": "R$_1.234.567,89", "-5": "-R$_5,00", "-0.001": "R$_0,00"}
    cases = {
        Decimal(raw): formatted.replace("_", "\N{NO-BREAK SPACE}")
        for raw, formatted in cases.items()
    }
    assert_cases(spark, numbers.format_brl, cases | {None: None}, "decimal(20,3)")


def test_parse_timestamp(spark):
    cases = {
        " 2024-06-01 06:29:01 ": datetime(2024, 6, 1, 6, 29, 1),
        "29/02/2024": datetime(2024, 2, 29),
        # This time falls in a daylight saving gap in the test session's time zone.
        "09/03/2025 02:30:00": datetime(2025, 3, 9, 2, 30),
        "1582-10-10": datetime(1582, 10, 10),
    }
    invalid = ["2025-02-29", "2024-6-1", "2024-06-01T06:29:01", "2024-06-01 24:00:00"]
    invalid += ["2024-06-01 06:29", "0000-01-01", "2024-06-01\n", "today", "", None]
    assert_cases(spark, dates.parse_timestamp, cases | dict.fromkeys(invalid))


def test_parse_date_rejects_time_component(spark):
    assert_cases(
        spark,
        dates.parse_date,
        {"04/03/2025": date(2025, 3, 4), "2025-03-04 10:00:00": None},
    )


def test_date_conversion_between_br_and_iso(spark):
    to_iso = {"31/02/2025": "2025-02-31", "00/00/2025": "2025-00-00"}
    assert_cases(
        spark,
        dates.br_to_iso_date,
        to_iso | dict.fromkeys(["1/2/2025", "32/01/2025", None]),
    )
    to_br = {
        "2024-01-31T23:30:00-03:00": "31/01/2024",
        "31/01/2024": "31/01/2024",
        "1-2": "1-2",
    }
    assert_cases(spark, dates.iso_to_br_date, to_br)


def test_is_valid_br_date(spark):
    invalid = [
        "31/02/2025",
        "00/01/2024",
        "1/2/2025",
        "01/01/0099",
        " 01/01/2025",
        None,
    ]
    valid = {"29/02/2024": True, "01/01/0100": True}
    assert_cases(spark, dates.is_valid_br_date, valid | dict.fromkeys(invalid, False))


def test_leave_return_date(spark):
    cases = {
        " RETORNO 09/05 ": date(2025, 5, 9),
        "retorno de 01/05\npara 11/06": date(2025, 6, 11),
    }
    invalid = [
        "retorno em 5/5",
        "retorno 31/04",
        "aguarda retorno 02/05",
        "retorno 02/05/2025",
        None,
    ]
    assert_cases(
        spark,
        lambda note: dates.leave_return_date(note, 2025),
        cases | dict.fromkeys(invalid),
    )


def test_tax_id(spark):
    cases = {
        "1.91": "00000000000191",
        "1" * 15: "1" * 15,
        "***": None,
        "": None,
        None: None,
    }
    assert_cases(spark, tax_ids.tax_id, cases)


def test_is_valid_cnpj(spark):
    invalid = [
        "11222333000182",
        "1" * 14,
        "0" * 14,
        "1222333000181",
        "112223330001810",
        "",
        None,
    ]
    valid = {"11.222.333/0001-81": True, "00000000000191": True}
    assert_cases(spark, tax_ids.is_valid_cnpj, valid | dict.fromkeys(invalid, False))


@batch_test_settings
@given(st.integers(1, 10**12 - 1))
def test_exactly_one_pair_of_check_digits_is_valid(spark, base):
    assert (
        sum(
            apply(
                spark, tax_ids.is_valid_cnpj, [f"{base:012}{n:02}" for n in range(100)]
            )
        )
        == 1
    )


def test_sanitize_name(spark):
    cases = {
        "\tADMISSÃO ABRIL\n": "admissao_abril",
        "NCM/SH": "ncmsh",
        "a  b": "a__b",
        "???": "",
    }
    assert_cases(spark, text.sanitize_name, cases)


@batch_test_settings
@given(
    batch_strategy(
        st.text(st.characters(min_codepoint=0x20, max_codepoint=0x344), max_size=12)
    )
)
def test_sanitize_name_and_words_match_python_reference(spark, values):
    assert apply(spark, text.sanitize_name, values) == [
        by_hand.clean_name(raw) for raw in values
    ]
    assert list(map(set, apply(spark, text.words, values))) == list(
        map(by_hand.words, values)
    )


def test_document_kind(spark):
    cases = {"IMAGE/PNG": "image", "text/xml": "xml", "application/PDF": "pdf"}
    unsupported = ["text/plain", "text/xml; charset=utf-8", " image/png", None]
    assert_cases(
        spark,
        documents.document_kind,
        cases | dict.fromkeys(unsupported, "unsupported"),
    )


@batch_test_settings
@given(
    batch_strategy(
        st.lists(
            st.binary(max_size=3) | st.text(max_size=2).map(str.encode), max_size=6
        )
    )
)
def test_decode_utf8_drops_only_invalid_bytes(spark, chunk_lists):
    # Synthetic, deliberately invalid UTF-8 sequences.
    values = [
        b"a\xffb",
        b"\xef\xbf\xbd\xff",
        b"\xed\xa0\x80",
        b"\xc0\x80",
        b"\xf4\x90\x80\x80",
    ]
    values += [b"".join(chunks) for chunks in chunk_lists]
    expected = [value.decode(errors="ignore") for value in values]
    assert apply(spark, documents.decode_utf8, values, "binary") == expected


def test_extracts_text_and_token_usage_from_responses(spark):
    # Synthetic service responses.
    block_cases = {
        '{"blocks": [{"text": " a\\n"}, {"image": 1}, 7, {"text": 5}, '
        '{"text": "\\u00e9\\t"}]}': "a\né",
        '{"blocks": [{"text": " "}]}': None,
        '{"blocks": []}': None,
        '{"blocks": [{"text": "a", "n": 1, "n": 2}, "{\\"text\\": \\"b\\"}", {"text": {}}]}': "a",
        '{"blocks": "text"}': None,
        '{"blocks": [{"text": "a"}], "usage": {': None,
        '{"blocks": [{"text": "a"}]} more': None,
        '[{"blocks": [{"text": "a"}]}]': None,
        None: None,
    }
    assert_cases(spark, replies.blocks_text, block_cases)
    choice_cases = {
        '{"choices": [{"message": {"content": " a "}}, {"message": {"content": "b"}}]}': "a",
        '{"choices": [{"message": {"content": null}}, {"message": {"content": "b"}}]}': None,
        '{"choices": []}': None,
    }
    assert_cases(spark, replies.first_choice_text, choice_cases)
    token_cases = {
        '{"usage": {"total_tokens": 12}}': 12,
        '{"usage": {"total_tokens": 12}': None,
    }
    assert_cases(
        spark,
        replies.total_tokens,
        token_cases | {'{"usage": {"total_tokens": "x"}}': None},
    )


def test_expense_record(spark):
    # Synthetic model replies.
    cases = {
        "{}": ("", None, None, None),
        '{"tipo_despesa": null, "cnpj": 191, "data": ["a", 1]}': (
            None,
            "191",
            '["a",1]',
            None,
        ),
        'Veja:\n```json\n{"valor": 1.005}\n```\n```json\n{}': (
            "",
            None,
            None,
            Decimal("1.01"),
        ),
        '```json {"valor": " -1e2 ", "tipo_despesa": " x"}': (
            " x",
            None,
            None,
            Decimal("-100"),
        ),
        '{"valor": 1234567890123456.785}': (
            "",
            None,
            None,
            Decimal("1234567890123456.79"),
        ),
        '{"valor": "12,5", "cnpj": "a", "cnpj": "b"}': ("", "b", None, None),
        '{"valor": true}': ("", None, None, None),
        '{"valor": 1.0049999999999999e0}': ("", None, None, Decimal("1.00")),
        '{"valor": 1234567890123456785e-3}': (
            "",
            None,
            None,
            Decimal("1234567890123456.79"),
        ),
        '{"cnpj": 11222333000181.0}': ("", "11222333000181.0", None, None),
        '{"data": [1e2, "3"]}': ("", None, '[1e2,"3"]', None),
        '{"valor": {"a": 1, "a": 2}, "cnpj": "\\"1\\" 2"}': ("", '"1" 2', None, None),
    }
    invalid = [
        "oops",
        "{'valor': 1}",
        "[{}]",
        '{"valor": 1',
        "{} thanks",
        "{}{}",
        "{},{}",
        "{}]}",
    ]
    invalid += [
        '{"valor": NaN}',
        '{"valor": 01}',
        '{"valor": 1.}',
        "{1: 2}",
        '{"valor": 1}],"x":[1',
        '{"valor": 1}],"complete":true} junk',
        '{"valor": 1}],"seal":""} junk',
        '{"a": 1,}',
        '{"cnpj": "a\nb"}',
        "```JSON\n{}```",
        "null",
        "",
        None,
    ]
    assert_cases(spark, replies.expense_record, cases | dict.fromkeys(invalid))


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            receipts.receipt_cnpj,
            {
                "CEP: 11222333000181 p : 123\nipj:11.222.333/0001-81": "11222333000181",
                "CNPJ: 112223330001819": "112223330001819",
                "CNPJ: 11.222.333/OOO1-81": None,
                "CNPJ 11222333000181": None,
            },
        ),
        (
            receipts.receipt_date,
            {"101/02/2025 99/99/2025 01/01/2025": "99/99/2025", "": None},
        ),
        (
            receipts.receipt_total,
            {
                "TOTAL 1,00\ntotal: R$ 1.234,56\n"
                "SUBTOTAL 9,00\nTOTAL DE ITENS 3": Decimal("1234.56"),
                "TOTAL 2,00 TOTAL 1,234": Decimal("2.00"),
                "TOTAL 12.34,56": None,
                "TOTAL 1,00 TOTAL " + "9" * 17 + ",00": None,
                "x" * 100_000 + " TOTAL" + " " * 100_000 + "3,50": Decimal("3.50"),
            },
        ),
    ],
)
def test_receipt_patterns(spark, function, cases):
    # Synthetic receipt text, including OCR errors.
    assert_cases(spark, function, cases | {None: None})


def test_expense_category(spark):
    cases = {
        "Recarga tim, refeição": "Alimentação",
        "OI-FIBRA": "Telefone",
        "oito timbrados": "",
    }
    assert_cases(
        spark,
        lambda body: receipts.expense_category(text.words(body)),
        cases | {None: ""},
    )
    custom_keywords = {"Viagem": ["pedágio"]}
    assert_cases(
        spark,
        lambda body: receipts.expense_category(text.words(body), custom_keywords),
        {"PEDAGIO": "Viagem"},
    )
