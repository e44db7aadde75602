"""Tests for payroll workbook ingestion, voucher rule boundary cases and the CSV export."""

import csv
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from balancete.plans.adhoc import run_user_sql
from balancete.plans.vouchers import roster, workbooks
from balancete.sources.xlsx import sheet_rows
from balancete.statements import load_statement
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import RawCell, write_input_files, workbook, build_zip
from tests.support.tables import connect_duckdb, stored_rows

UNION = "SINDPD SP - Capital"
UNION_BASES = [
    {
        "planilha": "base_dias_uteis",
        "sindicato": UNION.lower() + " ",
        "dias_uteis": "22",
    },
    {"planilha": "base_dias_uteis", "sindicato": UNION, "dias_uteis": "9"},
    {"planilha": "base_sindicato_x_valor", "estado": "SÃO PAULO", "valor": "37.505"},
]


def make_employee(matricula, **overrides):
    return {
        "matricula": matricula,
        "titulo_do_cargo": "Analista",
        "sindicato": UNION,
    } | overrides


def make_occurrence(matricula, sheet, **values):
    return {"matricula": matricula, "planilha": sheet} | values


def read_exported_rows(output_dir):
    (export_dir,) = Path(output_dir).glob("ListaAtivosVR_*")
    assert re.fullmatch(r"ListaAtivosVR_\d{8}_\d{6}", export_dir.name)
    assert stored_rows(output_dir, "voucher_roster")[0]["export_path"] == str(
        export_dir
    )
    rows = []
    for part_path in export_dir.glob("*.csv"):
        with part_path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file, delimiter=";")
    return rows


def test_reads_cell_values_as_strings():
    expected_by_cell = {
        RawCell("><v>123.0</v>"): "123",
        RawCell("><v>0.30000000000000004</v>"): "0.30000000000000004",
        RawCell("><v>29.899999999999999</v>"): "29.9",
        RawCell("><v>1E-7</v>"): "0.0000001",
        RawCell('s="2"><v>45792.75</v>'): "2025-05-15",
        RawCell('s="3"><v>45792</v>'): "45792",
        RawCell('t="str"><f>A1</f><v>007</v>'): "007",
        RawCell('t="b"><v>1</v>'): "TRUE",
        RawCell("><f>A1</f>"): None,
        RawCell(
            't="inlineStr"><is><r><t>a</t></r><r><t>_x000D_b</t></r><rPh><t>?</t></rPh></is>'
        ): "a\rb",
        None: None,
        date(2025, 4, 1): "2025-04-01",
        " ": " ",
    }
    assert list(sheet_rows(workbook([[], [*expected_by_cell, ""]]), None)) == [
        (2, list(expected_by_cell.values()))
    ]
    date1904_workbook = workbook(
        [[RawCell('s="1"><v>1</v>')]], options='<workbookPr date1904="1"/>'
    )
    assert list(sheet_rows(date1904_workbook, None)) == [(1, ["1904-01-02"])]


def test_corrupt_workbook_is_quarantined_without_partial_load(
    spark, tmp_path, output_dir
):
    # The last cell is corrupted on purpose.
    corrupt_workbook = workbook(
        [["a"], *[[n] for n in range(5000)], [RawCell("><v>no number</v>")]]
    )
    assert next(sheet_rows(corrupt_workbook, None)) == (1, ["a"])
    archive = build_zip(
        {"damaged.xlsx": corrupt_workbook, "sound.xlsx": workbook([["a"], ["x"]])}
    )
    data_dir = write_input_files(tmp_path / "in", {"1__a.zip": archive})
    cells_df = workbooks.load_hr_workbooks(spark, data_dir, output_dir)
    assert collect_rows(cells_df) == [(1, "sound", 2, "a", "x")]
    assert len(stored_rows(output_dir, "payroll_quarantine")) == 1


def test_column_name_collisions_preserve_all_values(spark, tmp_path, output_dir):
    archive = build_zip(
        {"t.xlsx": workbook([["a", "a", "a_2", "Row no"], ["x", "y", "z", "r"]])}
    )
    data_dir = write_input_files(tmp_path / "in", {"1__a.zip": archive})
    workbooks.load_hr_workbooks(spark, data_dir, output_dir)
    stored_df = run_user_sql(
        spark, output_dir, sql="SELECT a, a_3, a_2, `sheet-row_no` FROM T"
    )
    assert collect_rows(stored_df) == [("x", "y", "z", "r")]


def test_spark_job_count_does_not_scale_with_workbook_count(spark, tmp_path, jobs_of):
    def count_load_jobs(num_workbooks):
        archive = build_zip(
            {f"t{i}.xlsx": workbook([["a"], [i]]) for i in range(num_workbooks)}
        )
        data_dir = write_input_files(tmp_path / str(num_workbooks), {"a.zip": archive})
        return jobs_of(lambda: workbooks.load_hr_workbooks(spark, data_dir))

    # Spark runs one extra file listing job when there are more than 32 directories.
    assert count_load_jobs(200) == count_load_jobs(1) + 1


def test_sample_workbooks_match_reference_reader(spark, sample_dir):
    expected_columns, expected_cells = [], []
    for file_id, member, table, column_names, cells in by_hand.read_payroll_workbooks(
        sample_dir
    ):
        expected_columns += [
            (file_id, member, i, table, name) for i, name in enumerate(column_names)
        ]
        expected_cells += [
            (file_id, table, row, column_names[column], text)
            for (row, column), text in cells.items()
        ]
    assert expected_cells
    assert_same_rows(workbooks.hr_workbook_schemas(spark, sample_dir), expected_columns)
    assert_same_rows(workbooks.load_hr_workbooks(spark, sample_dir), expected_cells)


def test_loads_one_table_per_normalized_workbook_name(spark, tmp_path, output_dir):
    first_members = {
        "FÉRIAS.xlsx": workbook(
            [["Dias", None, "dias ", "File id"], [1, None, 2, 3, 4], [], [5]]
        ),
        "Base dias uteis.xlsx": workbook(
            [["a", "long", "title"], ["Sindicato"], ["x"]]
        ),
        "2025.xlsx": workbook([]),
        "???.xlsx": workbook([["a"], ["b"]]),
        "VR MENSAL 05.2025.xlsx": b"never opened",
        "Quebrada.xlsx": b"not a workbook",
    }
    second_members = {"Ferias.xlsx": workbook([["Extra", "DIAS"], ["e", 6]])}
    data_dir = write_input_files(
        tmp_path / "in",
        {"1__a.zip": build_zip(first_members), "2__b.zip": build_zip(second_members)},
    )
    for _ in range(2):
        workbooks.load_hr_workbooks(spark, data_dir, output_dir)

    vacations_df = run_user_sql(spark, output_dir, sql="SELECT * FROM ferias")
    assert vacations_df.columns[2:] == [
        "dias",
        "extra",
        "unnamed_1",
        "dias_2",
        "file_id_2",
        "unnamed_4",
    ]
    assert_same_rows(
        vacations_df,
        [
            (1, 2, "1", None, None, "2", "3", "4"),
            (1, 4, "5", None, None, None, None, None),
            (2, 2, "6", "e", None, None, None, None),
        ],
    )
    table_names = {
        row["table_name"] for row in stored_rows(output_dir, "workbook_layouts")
    }
    assert table_names == {"ferias", "base_dias_uteis", "2025"}
    workdays_df = run_user_sql(spark, output_dir, sql="SELECT * FROM base_dias_uteis")
    assert (workdays_df.columns, collect_rows(workdays_df)) == (
        ["file_id", "row_no", "sindicato"],
        [(1, 3, "x")],
    )
    assert [row["member"] for row in stored_rows(output_dir, "payroll_quarantine")] == [
        "Quebrada.xlsx"
    ]


def test_eligibility_rule_boundaries(spark, folder_with):
    expected_verdicts = {
        " ": "no_id",
        "blank union": "no_union",
        "back on the cut-off": "on_leave",
        "one of two leaves open": "on_leave",
        "back the day before": "eligible",
        "abroad": "abroad",
        "intern": "job_title",
        "untitled": "job_title",
        "board assistant": "eligible",
        "left on the cut-off": "terminated",
        "left earlier": "eligible",
        "no notice": "eligible",
    }
    overrides = {
        "blank union": {"sindicato": " "},
        "intern": {"titulo_do_cargo": "TI/Estagia\N{COMBINING ACUTE ACCENT}ria"},
        "untitled": {"titulo_do_cargo": None},
        "board assistant": {"titulo_do_cargo": "ASSISTENTE DE DIRETORIA"},
    }
    notice = {"comunicado_de_desligamento": " Ok"}
    data_dir = folder_with(
        rh_ativos=[
            make_employee(employee_id, **overrides.get(employee_id, {}))
            for employee_id in expected_verdicts
        ],
        rh_bases=UNION_BASES,
        rh_ocorrencias=[
            make_occurrence(
                "back on the cut-off", "afastamentos", unnamed_3="retorno em 15/05"
            ),
            make_occurrence(
                "one of two leaves open", "afastamentos", unnamed_3="retorno em 01/05"
            ),
            make_occurrence("one of two leaves open", "afastamentos"),
            make_occurrence(
                "back the day before", "afastamentos", unnamed_3="retorno em 14/05"
            ),
            make_occurrence("abroad", "exterior"),
            make_occurrence(
                "left on the cut-off",
                "desligados",
                data_demissao="15/05/2025",
                **notice,
            ),
            make_occurrence(
                "left earlier",
                "desligados",
                data_demissao="2025-05-14 23:59:59",
                **notice,
            ),
            make_occurrence("no notice", "desligados", data_demissao="2025-05-20"),
        ],
    )
    assert (
        dict(
            collect_rows(
                roster.voucher_exclusions(spark, data_dir), "matricula", "verdict"
            )
        )
        == expected_verdicts
    )
    later_cutoff_df = roster.voucher_exclusions(
        spark, data_dir, cutoff=date(2025, 5, 16)
    )
    changed_verdicts = set(collect_rows(later_cutoff_df, "matricula", "verdict")) - set(
        expected_verdicts.items()
    )
    assert changed_verdicts == {
        ("back on the cut-off", "eligible"),
        ("left on the cut-off", "eligible"),
    }
    without_early_leavers_df = roster.meal_voucher_roster(
        spark, data_dir, exclude_early_leavers=True
    )
    assert collect_rows(
        without_early_leavers_df.filter("matricula LIKE 'left%'"), "matricula"
    ) == [("left on the cut-off",)]


def test_roster_computes_day_counts_and_export_preserves_special_characters(
    spark, folder_with, output_dir
):
    company = ' Ação; "A"\\\nB '
    vacation_days = {
        "a": ["30"],
        "b": ["10", "5"],
        "c": ["5", "-3", "dez"],
        "d": ["9" * 25],
        "f": ["1"],
    }
    data_dir = folder_with(
        rh_ativos=[make_employee(employee_id) for employee_id in "abcde"]
        + [
            make_employee("a", empresa=company),
            make_employee("f", sindicato="?"),
            make_employee("g", sindicato="?"),
        ],
        rh_bases=UNION_BASES,
        rh_ocorrencias=[
            make_occurrence("b", "afastamentos", unnamed_3="retorno em 05/05"),
            make_occurrence("e", "afastamentos", unnamed_3="retorno em 05/01"),
            *(
                make_occurrence(employee_id, "ferias", dias_ferias=d)
                for employee_id, days in vacation_days.items()
                for d in days
            ),
        ],
    )
    result_df = roster.meal_voucher_roster(spark, data_dir, output_dir)
    rate = Decimal("37.51")
    assert_same_rows(
        result_df.drop("titulo_do_cargo", "sindicato"),
        [
            ("a", company, rate, 22, 22, 0),
            ("b", None, rate, 12, 11, 10),
            ("c", None, rate, 22, 4, 0),
            ("d", None, rate, 22, 22, 0),
            ("e", None, rate, 0, 0, 130),
            ("f", None, None, None, None, 0),
            ("g", None, None, None, 0, 0),
        ],
    )
    exported_rows = read_exported_rows(output_dir)
    assert list(exported_rows[0]) == result_df.columns
    expected_rows = [
        ["" if value is None else str(value) for value in row]
        for row in collect_rows(result_df)
    ]
    assert_same_rows([tuple(row.values()) for row in exported_rows], expected_rows)


@pytest.fixture
def per_archive(sample_dir, folder_with):
    """Return a function that runs a job's SQL in DuckDB separately for each sample archive."""
    payrolls = defaultdict(
        lambda: {"rh_ativos": [], "rh_ocorrencias": [], "rh_bases": []}
    )
    for file_id, _, table, column_names, cells in by_hand.read_payroll_workbooks(
        sample_dir
    ):
        rows = defaultdict(dict)
        for (row, column), text in cells.items():
            rows[row] |= {"planilha": table, column_names[column]: text}
        target_table = "rh_bases" if table.startswith("base_") else "rh_ocorrencias"
        payrolls[file_id][
            "rh_ativos" if table == "ativos" else target_table
        ] += rows.values()
    connections = {
        file_id: connect_duckdb(folder_with(**tables))
        for file_id, tables in payrolls.items()
    }
    return lambda job_name: [
        (file_id, *row)
        for file_id, connection in connections.items()
        for row in connection.execute(load_statement(job_name)).fetchall()
    ]


def test_reports_run_per_archive_on_loaded_workbooks(
    spark, sample_dir, output_dir, per_archive
):
    employees = workbooks.payroll_archives_to_reports(
        spark, sample_dir, output_dir
    ).collect()
    for job_name in ("voucher_exclusions", "voucher_cost", "hr_data_issues"):
        expected = per_archive(job_name)
        assert_same_rows(
            [tuple(row.values()) for row in stored_rows(output_dir, job_name)], expected
        )
        assert_same_rows(getattr(roster, job_name)(spark, output_dir), expected)
    eligible_rows = [row[:3] for row in employees if row.verdict == "eligible"]
    assert_same_rows(
        eligible_rows, [row[:3] for row in per_archive("meal_voucher_roster")]
    )
    total_cost = sum(row[-1] for row in per_archive("voucher_cost"))
    assert sum(row.cost or 0 for row in employees) == total_cost


def test_report_deduplicates_employees(spark, tmp_path):
    employee_rows = [
        ["Matricula", "Empresa", "Titulo do cargo", "Sindicato"],
        *[[1, "A", "Diretor", UNION], [1, "B", "Analista", UNION]],
        *[[2, None, "Diretor", "other"], [2, "Z", "Aprendiz", UNION]],
        *[[3, "A", "Analista", "other"]] * 2,
        [" ", "A", "Analista", UNION],
    ]
    sheets = {
        "ativos": employee_rows,
        "ferias": [["Matricula", "Dias ferias"], [1, 15], [4, 1]],
        "afastamentos": [["Matricula"], [4]],
        "Base dias uteis": [["title"], ["Sindicato", "Dias uteis"], [UNION, 22]],
        "Base sindicato x valor": [["Estado", "Valor"], ["São Paulo", 10]],
    }
    archive = build_zip(
        {f"{name}.xlsx": workbook(rows) for name, rows in sheets.items()}
    )
    assert_same_rows(
        workbooks.payroll_archives_to_reports(
            spark, write_input_files(tmp_path, {"9__a.zip": archive})
        ),
        [
            (9, "1", "B", "São Paulo", "eligible", 11, 110, "conflicting_employee"),
            (9, "2", "Z", "São Paulo", "job_title", None, None, "conflicting_employee"),
            (9, "3", "A", None, "eligible", None, None, "repeated_employee"),
            (
                9,
                "4",
                None,
                None,
                None,
                None,
                None,
                "unknown_employee,vacation_and_leave",
            ),
        ],
    )


def test_export_treats_each_archive_as_a_separate_payroll(
    spark, sample_dir, per_archive
):
    expected = per_archive("meal_voucher_roster")
    assert expected
    assert_same_rows(workbooks.meal_voucher_export(spark, sample_dir), expected)


def test_export_reports_missing_workbooks_and_unreadable_archives(
    spark, tmp_path, output_dir
):
    employee_workbook = workbook(
        [["Matrícula", "Título do cargo", "Sindicato"], [7, "Analista", UNION]]
    )
    files = {
        "1__a.zip": build_zip({"ATIVOS.xlsx": employee_workbook}),
        "2__b.zip": b"no archive",
    }
    result_df = workbooks.meal_voucher_export(
        spark, write_input_files(tmp_path / "in", files), output_dir
    )
    assert collect_rows(result_df) == [
        (1, "7", None, "Analista", UNION, None, None, 0, 0)
    ]
    assert len(read_exported_rows(output_dir)) == 1
    problems = [
        (row["file_id"], row["reject_reason"])
        for row in stored_rows(output_dir, "payroll_problems")
    ]
    assert_same_rows(
        problems, [(1, "missing_workbook")] * 7 + [(2, "unreadable_archive")]
    )
