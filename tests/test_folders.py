"""Test that every input file is discovered and that failed writes do not corrupt tables."""

from hashlib import md5
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from balancete.plans.expenses.documents import document_scan
from balancete.plans.invoices.loading import append_invoice_csvs
from balancete.sources import tables
from balancete.sources.deliveries import list_skipped_deliveries
from balancete.sources.tables import Warehouse
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.files import write_input_files, build_item_csv
from tests.support.tables import stored_rows


def test_empty_and_hidden_files_are_loaded_or_rejected(spark, tmp_path, output_dir):
    valid_csv = build_item_csv({"chave_acesso": "a"})
    names = [
        "1__Itens.csv",
        "_202401_Itens.csv",
        ".São Paulo 100% Itens.csv",
        "_a=1_Itens.csv",
    ]
    folder = write_input_files(
        tmp_path / "in box", dict.fromkeys(names, valid_csv) | {"2__Itens.csv": b""}
    )
    write_input_files(tmp_path / "in box" / "_late", {"Itens.csv": valid_csv})
    report = append_invoice_csvs(spark, folder, output_dir)
    expected = [("loaded", 1)] * 5 + [("rejected", 0)]
    assert_same_rows(collect_rows(report, "outcome", "rows_loaded"), expected)
    assert [row["file_id"] for row in stored_rows(output_dir, "csv_quarantine")] == [2]


def test_document_scan_includes_all_files_except_table_files(spark, tmp_path):
    folder = write_input_files(
        tmp_path, {"_DSC0001.jpg": b"a", "blank.pdf": b"", "scan.parquet": b"c"}
    )
    for _ in range(2):
        Warehouse(spark, folder).overwrite("notes", spark.range(3))
    kind_by_content = {b"a": "image", b"": "pdf", b"c": "unsupported"}
    expected = [
        (kind, md5(content).hexdigest()) for content, kind in kind_by_content.items()
    ]
    assert_same_rows(
        collect_rows(document_scan(spark, folder), "kind", "imagem_hash"), expected
    )


def test_listing_falls_back_to_hadoop_when_arrow_cannot_open_uri(
    spark, tmp_path, monkeypatch
):
    def raise_unsupported_filesystem(uri):
        raise OSError(uri)

    write_input_files(tmp_path / "below", {"_a": b"a", "b": b"", "c": b"c"})
    arrow_listing = list_skipped_deliveries(spark, str(tmp_path)).sort_by("path")
    monkeypatch.setattr(
        "balancete.sources.overlooked.arrow_location", raise_unsupported_filesystem
    )
    assert (
        list_skipped_deliveries(spark, str(tmp_path)).sort_by("path") == arrow_listing
    )
    assert arrow_listing["length"].to_pylist() == [1, 0]


def test_failed_overwrite_preserves_existing_rows(spark, output_dir):
    warehouse = Warehouse(spark, output_dir)
    warehouse.overwrite("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        warehouse.overwrite(
            "numbers", spark.range(9).filter("assert_true(id < 8) IS NULL")
        )
    assert warehouse.read("numbers").count() == 3


@pytest.mark.parametrize(("renames", "rows"), [(0, 3), (1, 3), (2, 5)])
def test_interrupted_swap_leaves_complete_version(
    spark, output_dir, monkeypatch, renames, rows
):
    warehouse = Warehouse(spark, output_dir)
    allowed_renames = [tables.rename] * renames
    warehouse.overwrite("numbers", spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(tables, "rename", lambda *args: allowed_renames.pop()(*args))
        warehouse.overwrite("numbers", spark.range(5))
    assert warehouse.read("numbers").count() == rows
    assert warehouse.overwrite("numbers", spark.range(7)).count() == 7


def test_partition_is_restored_after_interrupted_overwrite(
    spark, output_dir, monkeypatch
):
    warehouse = Warehouse(spark, output_dir)
    allowed_renames = [tables.rename]
    df = spark.range(6).selectExpr("id", "id % 2 AS part")
    warehouse.overwrite("numbers", df, "part")
    with monkeypatch.context() as patch, pytest.raises(IndexError):
        patch.setattr(tables, "rename", lambda *args: allowed_renames.pop()(*args))
        warehouse.overwrite_partitions("numbers", df.filter("id = 1"), "part", [1])
    warehouse.settle_partitions("numbers")
    assert warehouse.read("numbers").count() == 6


def test_reading_uncommitted_table_raises(spark, output_dir):
    (Path(output_dir) / "nf_itens.parquet" / "_temporary").mkdir(parents=True)
    with pytest.raises(ValueError, match="unfinished"):
        Warehouse(spark, output_dir).read("nf_itens")
