"""Input helpers shared across jobs."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.expenses.extraction import DocumentReader
from balancete.operators.expenses.register import conform_register
from balancete.operators.invoices.conform import conform
from balancete.operators.vouchers.payroll import DEFAULT_CUTOFF, Payroll
from balancete.operators.vouchers.workbook_tables import (
    DATA_ROW_SCHEMA,
    build_archive_payrolls,
)
from balancete.schemas import (
    HEADER_TABLE,
    ITEM_TABLE,
    RAW_INVOICE_TABLES,
    REGISTER_TABLE,
)
from balancete.services import Model, recorded_replies
from balancete.services.recorded import VISION
from balancete.sources.tables import Warehouse, read_table

# Tables holding all loaded HR workbook rows (partitioned by table name) and their column names.
WORKBOOK_TABLE = "workbooks"
LAYOUT_TABLE = "workbook_layouts"


def _read_typed_invoices(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has(table):
        return warehouse.read(table).drop("file_id")
    return conform(warehouse.read(RAW_INVOICE_TABLES[table]))


def read_typed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed header table, or conform the raw headers if it does not exist."""
    return _read_typed_invoices(spark, data_dir, HEADER_TABLE)


def read_typed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed item table, or conform the raw items if it does not exist."""
    return _read_typed_invoices(spark, data_dir, ITEM_TABLE)


def read_typed_invoice_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Return the typed headers and items, keyed by SQL table name."""
    return {
        table: _read_typed_invoices(spark, data_dir, table)
        for table in RAW_INVOICE_TABLES
    }


def materialize_typed_tables(
    source: Warehouse, tables: dict[str, DataFrame]
) -> dict[str, DataFrame]:
    """Materialize the `tables` derived from raw data to avoid repeating casts in every query."""
    missing_tables = [
        name for name in RAW_INVOICE_TABLES if name in tables and not source.has(name)
    ]
    return tables | Warehouse(source.spark).overwrite_all(
        {name: tables[name] for name in missing_tables}
    )


def typed_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the expense register and parse its dates and amounts."""
    return conform_register(read_table(spark, data_dir, REGISTER_TABLE))


def read_payroll(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> Payroll:
    """Read loaded workbooks as one payroll per archive, or the HR tables as a single payroll."""
    warehouse = Warehouse(spark, data_dir)
    if warehouse.has(WORKBOOK_TABLE):
        payrolls = build_archive_payrolls(
            warehouse.read(WORKBOOK_TABLE, DATA_ROW_SCHEMA)
        )
        return replace(payrolls, cutoff=cutoff)
    return Payroll(
        employees=warehouse.read("rh_ativos"),
        occurrences=warehouse.read("rh_ocorrencias"),
        union_bases=warehouse.read("rh_bases"),
        cutoff=cutoff,
    )


def resolve_model(
    spark: SparkSession, data_dir: str, model: Model | None, service: str
) -> Model:
    """Return `model` if given, otherwise a model that replays the service's logged responses."""
    return model or recorded_replies(
        read_table(spark, data_dir, "model_replies"), service
    )


def build_document_reader(
    spark: SparkSession, data_dir: str, model: Model | None
) -> DocumentReader:
    """Build a document reader that uses the prompt configured in `data_dir`, if any."""
    configurations = Warehouse(spark, data_dir).read_or_empty("configurations")
    return DocumentReader(resolve_model(spark, data_dir, model, VISION), configurations)
