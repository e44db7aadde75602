"""Tests for archive, CSV and workbook ingestion, using reference parsers and synthetic files."""

import hashlib
from decimal import Decimal

import pytest

from balancete.plans.invoices import billing, loading
from balancete.schemas import HEADER_COLUMNS, HEADER_TABLE, ITEM_COLUMNS, ITEM_TABLE
from balancete.session import session_settings
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import (
    RawCell,
    build_csv,
    write_input_files,
    build_header_csv,
    build_item_csv,
    workbook,
    build_zip,
)
from tests.support.tables import stored_rows

SIMPLE_CAPTIONS = ["cnpj", "razao_social", "num_fiscal", "cpf_cnpj_cliente", "valor"]


def test_sample_manifest_matches_reference(spark, sample_dir):
    expected = []
    for feed in ("nf_zip", "rh_zip"):
        for file_id, _, content in by_hand.read_feed_files(sample_dir, feed):
            members = by_hand.unzip(content)
            expected += [(file_id, None, None, None)] if members is None else []
            for name, member in (members or {}).items():
                expected.append(
                    (file_id, name, len(member), hashlib.md5(member).hexdigest())
                )
    assert_same_rows(
        loading.archive_manifest(spark, sample_dir).drop("route"), expected
    )


def test_manifest_routes(spark, tmp_path):
    routes = {
        "old/1_Itens.csv": "nested",
        "1_Cabecalho.csv": "headers",
        "1_Itens.csv": "items",
        "1_itens.csv": "ignored",
        "Cópia VR MENSAL 05.2025.xlsx": "denied",
        "FÉRIAS.xlsx": "workbook",
    }
    archive = build_zip(dict.fromkeys(routes, b"some bytes") | {"old/": b""})
    # Synthetic test data: the second archive has a deliberately corrupted member.
    files = {
        "1__a b.zip": archive,
        "2__b.zip": archive.replace(b"some bytes", b"SOME bytes", 1),
    }
    manifest_df = loading.archive_manifest(spark, write_input_files(tmp_path, files))
    expected = [(1, *route) for route in routes.items()] + [(2, None, "unreadable")]
    assert_same_rows(collect_rows(manifest_df, "file_id", "member", "route"), expected)


def test_sample_archives_match_reference(spark, sample_dir):
    expected = [
        (
            table,
            record["file_id"],
            by_hand.text(record["chave_acesso"]),
            by_hand.parse_timestamp(record["data_emissao"]),
            by_hand.text(record["cpf_cnpj_emitente"]),
            by_hand.text(record["razao_social_emitente"]),
            int(record["numero_produto"]) if record.get("numero_produto") else None,
            by_hand.text(record.get("descricao_produto")),
            by_hand.number(record.get("valor_nota_fiscal", record.get("valor_total"))),
        )
        for table, records in by_hand.read_archived_records(sample_dir).items()
        for record in records
    ]
    assert_same_rows(loading.load_invoice_archives(spark, sample_dir), expected)


def test_archive_load_preserves_special_chars_and_quarantines_bad_data(
    spark, tmp_path, output_dir
):
    description = ' a, "b"\\\r\nc ' + "x" * 200_000
    header = {"chave_acesso": "007", "valor_nota_fiscal": "1.005", "uf_emitente": "SP"}
    # The malformed members and the truncated archive are synthetic test data.
    archive = build_zip(
        {
            "1_Cabecalho.csv": b"\xef\xbb\xbf"
            + build_csv([*HEADER_COLUMNS[::-1], "EXTRA"], [header]),
            "1_Itens.csv": b"\n"
            + build_item_csv({"descricao_produto": description})
            + b"\n\ntoo,few\n",
            "2_Cabecalho.csv": build_header_csv(header) + "não".encode("latin-1"),
            "3_Cabecalho.csv": build_csv(HEADER_COLUMNS[1:], [header]),
            "4_Cabecalho.csv": b"",
            "old/1_Cabecalho.csv": build_header_csv(header),
        }
    )
    input_dir = write_input_files(
        tmp_path / "in", {"1__a.zip": archive, "2__cut.zip": archive[:-30]}
    )

    for _ in range(2):
        loaded_df = loading.load_invoice_archives(spark, input_dir, output_dir)
        assert_same_rows(
            collect_rows(
                loaded_df, "file_id", "chave_acesso", "descricao_produto", "valor"
            ),
            [(1, "007", None, Decimal("1.01")), (1, None, description, None)],
        )
    assert list(stored_rows(output_dir, HEADER_TABLE)[0]) == [
        *HEADER_COLUMNS,
        "file_id",
    ]
    assert list(stored_rows(output_dir, ITEM_TABLE)[0]) == [*ITEM_COLUMNS, "file_id"]
    rejects = stored_rows(output_dir, "archive_quarantine")
    assert_same_rows(
        [(row["member"], row["reject_reason"]) for row in rejects],
        [
            (None, "unreadable_archive"),
            ("1_Itens.csv", "wrong_field_count"),
            ("2_Cabecalho.csv", "not_utf8"),
            ("3_Cabecalho.csv", "missing_caption"),
            ("4_Cabecalho.csv", "missing_caption"),
        ],
    )
    amount = Decimal("1.01")
    assert collect_rows(billing.revenue_by_state(spark, output_dir)) == [
        ("SP", amount, amount)
    ]


def test_sample_csvs_are_appended_to_existing_tables(spark, sample_dir, output_dir):
    row_counts = {
        HEADER_TABLE: loading.conform_headers(spark, sample_dir, output_dir).count(),
        ITEM_TABLE: 0,
    }
    reports = []
    for file_id, name, content in by_hand.read_feed_files(sample_dir, "nf_csv"):
        table = by_hand.resolve_table_name(name)
        if parsed := table and by_hand.read_csv(content, table):
            reports.append((file_id, table, "loaded", len(parsed[0]), parsed[1]))
            row_counts[table] += len(parsed[0])
        else:
            reports.append((file_id, table, "rejected" if table else "ignored", 0, 0))
    expected = [(*report, row_counts.get(report[1])) for report in reports]
    assert_same_rows(
        loading.append_invoice_csvs(spark, sample_dir, output_dir), expected
    )


def test_repeated_append_does_not_deduplicate(spark, tmp_path, output_dir):
    files = {
        "1__Itens.csv": build_item_csv({}, {}) + b"x\n",
        "2__Cabecalho.csv": build_header_csv(),
        "3__a": b"?",
    }
    input_dir = write_input_files(tmp_path / "in", files)
    loading.append_invoice_csvs(spark, input_dir, output_dir)
    assert_same_rows(
        loading.append_invoice_csvs(spark, input_dir, output_dir),
        [
            (1, ITEM_TABLE, "loaded", 2, 1, 4),
            (2, HEADER_TABLE, "loaded", 0, 0, 0),
            (3, None, "ignored", 0, 0, None),
        ],
    )


def test_sample_simple_invoices_match_reference(spark, sample_dir):
    expected = []
    for file_id, _, content in by_hand.read_feed_files(sample_dir, "nf_xlsx"):
        cells = by_hand.read_sheet(content, "Planilha1") or {}
        columns = {text: column for (row, column), text in cells.items() if row == 1}
        if columns.keys() >= set(SIMPLE_CAPTIONS):
            for row in sorted({row for row, _ in cells if row > 1}):
                *text_fields, amount = [
                    cells.get((row, columns[name])) for name in SIMPLE_CAPTIONS
                ]
                expected.append(
                    (len(expected) + 1, file_id, *text_fields, by_hand.number(amount))
                )
    assert expected
    assert_same_rows(loading.load_simple_invoices(spark, sample_dir), expected)


def test_simple_invoice_ids_continue_and_bad_workbooks_are_quarantined(
    spark, tmp_path, output_dir
):
    rows = [
        ["obs", *SIMPLE_CAPTIONS[::-1]],
        [
            None,
            RawCell("><f>1+1</f><v>2.675</v>"),
            None,
            "1.0",
            " A ",
            RawCell("><v>1.1222E+13</v>"),
        ],
        [""],
        ["only a note"],
    ]
    files = {
        "1__good.xlsx": workbook(Capa=[["x"]], Planilha1=rows),
        "2__no_sheet.xlsx": workbook(Outra=rows),
        "3__no_column.xlsx": workbook([SIMPLE_CAPTIONS[1:], ["x"]]),
        "4__empty.xlsx": workbook([]),
        "5__text.xlsx": b"not a workbook",
    }
    input_dir = write_input_files(tmp_path / "in", files)
    loading.load_simple_invoices(spark, input_dir, output_dir)
    invoice_row = ("11222000000000", " A ", "1.0", None, Decimal("2.68"))
    null_row = (None,) * 5
    assert_same_rows(
        loading.load_simple_invoices(spark, input_dir, output_dir),
        [
            (1, 1, *invoice_row),
            (2, 1, *null_row),
            (3, 1, *invoice_row),
            (4, 1, *null_row),
        ],
    )
    rejects = stored_rows(output_dir, "workbook_quarantine")
    assert {row["file_id"]: row["reject_reason"] for row in rejects} == {
        2: "missing_sheet",
        3: "missing_caption",
        4: "missing_caption",
        5: "unreadable_workbook",
    }


def version(key, day, amount):
    event_time = day and f"2025-01-{day:02}"
    return {
        "chave_acesso": key,
        "data_hora_evento": event_time,
        "valor_nota_fiscal": amount,
    }


def test_merge_ignores_stale_updates(spark, folder_with, tmp_path, output_dir):
    existing_rows = [
        version(key, 5, "1") for key in ("kept", "later", "same", "earlier", "no_time")
    ]
    data_dir = folder_with(
        nf_cabecalho=[*existing_rows, version("first_time", None, "1")]
    )
    updates_csv = build_header_csv(
        version("later", 6, ""),
        version("later", 4, "2"),
        version("same", 5, "2"),
        version("earlier", 4, "2"),
        version("no_time", None, "2"),
        version("first_time", 1, "2"),
        version("new", None, "2"),
        version(" ", 9, "2"),
    )
    archive_dir = write_input_files(
        tmp_path / "in", {"a.zip": build_zip({"Cabecalho.csv": updates_csv})}
    )

    merged_df = loading.merge_invoice_deliveries(
        spark, data_dir, output_dir, archive_dir=archive_dir
    )
    assert_same_rows(
        collect_rows(merged_df, "chave_acesso", "outcome", "valor_nota_fiscal"),
        [("kept", "kept", 1), ("later", "updated", None), ("first_time", "updated", 2)]
        + [("same", "stale", 1), ("earlier", "stale", 1), ("no_time", "stale", 1)]
        + [("new", "inserted", 2)],
    )
    assert [
        row["reject_reason"] for row in stored_rows(output_dir, "merge_quarantine")
    ] == ["missing_key"]

    rerun_df = loading.merge_invoice_deliveries(
        spark, output_dir, archive_dir=archive_dir
    )
    assert_same_rows(rerun_df.drop("outcome"), merged_df.drop("outcome").collect())
    with pytest.raises(ValueError, match="must differ"):
        loading.merge_invoice_deliveries(spark, output_dir, f"file:{output_dir}/")


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_dump_maps_columns_by_name(spark, tmp_path, output_dir, multi_line):
    issuer_name = ' A, "B"\\ ' + "\nC" * multi_line
    row = {
        "chave_acesso": "007",
        "razao_social_emitente": issuer_name,
        "valor_nota_fiscal": "1e1",
    }
    dump = build_csv(["EXTRA", *HEADER_COLUMNS[::-1]], [row]) + b"too,few\r\n"
    input_dir = write_input_files(tmp_path / "in", {"a.csv": dump})
    loaded_df = loading.load_csv_dump(spark, input_dir, output_dir, table=HEADER_TABLE)
    assert collect_rows(loaded_df, *row) == [("007", issuer_name, 10)]
    assert len(stored_rows(output_dir, "dump_quarantine")) == 1
    with pytest.raises(ValueError, match="CFOP"):
        loading.load_csv_dump(spark, input_dir, output_dir)


def test_large_csv_dump_is_split_into_partitions(spark, tmp_path):
    rows = [
        {"chave_acesso": str(n), "razao_social_emitente": 'A, "B"'} for n in range(3000)
    ]
    input_dir = write_input_files(tmp_path, {"a.csv": build_csv(HEADER_COLUMNS, rows)})
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        loaded_df = loading.load_csv_dump(spark, input_dir, table=HEADER_TABLE)
    assert loaded_df.count() == 3000 and len(loaded_df.inputFiles()) > 3


def test_csv_dump_field_count_check_includes_unused_columns(
    spark, tmp_path, output_dir
):
    dump = build_csv([*HEADER_COLUMNS, "EXTRA"], [{"chave_acesso": "good"}])
    short_line = b"short" + b"," * (len(HEADER_COLUMNS) - 1)
    long_line = b"long" + b"," * 30
    for lines, rejected_keys in (
        ([short_line, long_line], ["long", "short"]),
        ([], []),
    ):
        input_dir = write_input_files(
            tmp_path / "in", {"a.csv": dump + b"\r\n".join(lines)}
        )
        loaded_df = loading.load_csv_dump(
            spark, input_dir, output_dir, table=HEADER_TABLE
        )
        assert collect_rows(loaded_df, "chave_acesso") == [("good",)]
        rejects = stored_rows(output_dir, "dump_quarantine")
        assert sorted(row["chave_acesso"] for row in rejects) == rejected_keys
