"""Jobs that load invoices into typed tables. Rejected input is quarantined with a reason."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from balancete.operators.invoices import versions
from balancete.operators.invoices.conform import conform
from balancete.operators.invoices.simple_sheets import (
    SHEET_COLUMNS,
    SHEET_NAME,
    conform_simple_invoices,
)
from balancete.operators.invoices.versions import INVOICE_KEY, VERSION_ORDER
from balancete.operators.ordering import assign_ids, highest_id
from balancete.plans.inputs import read_typed_headers
from balancete.schemas import (
    HEADER_COLUMNS,
    HEADER_TABLE,
    INVOICE_COLUMNS,
    ITEM_TABLE,
    RAW_INVOICE_TABLES,
    build_typed_ddl,
)
from balancete.session import materialize, run_concurrently
from balancete.sources import invoice_csv
from balancete.sources.archives import list_zip_members
from balancete.sources.deliveries import read_deliveries
from balancete.sources.tables import Warehouse, read_table
from balancete.sources.workbooks import parse_workbook_rows

CURRENT_TABLE = "current_invoices"
SIMPLE_TABLE = "notas_fiscais_teste"


def archive_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the members of each delivered archive and their target tables."""
    return list_zip_members(read_deliveries(spark, input_dir, "nf_zip", "rh_zip")).drop(
        "file_name"
    )


def _write_typed_table(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: str
) -> DataFrame:
    raw = read_table(spark, data_dir, RAW_INVOICE_TABLES[table])
    return Warehouse(spark, output_dir).overwrite(table, conform(raw))


def conform_headers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the raw headers to the target schema and overwrite the typed header table."""
    return _write_typed_table(spark, data_dir, output_dir, HEADER_TABLE)


def conform_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the raw items to the target schema and overwrite the typed item table."""
    return _write_typed_table(spark, data_dir, output_dir, ITEM_TABLE)


def _conform_records(records: DataFrame) -> dict[str, DataFrame]:
    return {
        table: conform(invoice_csv.get_valid_records(records, table))
        for table in INVOICE_COLUMNS
    }


def load_invoice_archives(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the typed header and item tables with the contents of the delivered ZIP archives.

    Each row retains its archive's `file_id`, and rejected records go to `archive_quarantine`.
    Nothing is overwritten until all archives are extracted, and a rerun rewrites all three
    tables. Returns the main columns of the written header and item tables.
    """
    output = Warehouse(spark, output_dir)
    archives = read_deliveries(spark, input_dir, "nf_zip")
    records = invoice_csv.materialize_records(
        invoice_csv.parse_archive_records(archives)
    )
    output_tables = output.overwrite_all(
        _conform_records(records)
        | {"archive_quarantine": invoice_csv.get_rejected_records(records)}
    )

    common_columns = [
        "file_id",
        INVOICE_KEY,
        "data_emissao",
        "cpf_cnpj_emitente",
        "razao_social_emitente",
    ]
    items = output_tables[ITEM_TABLE].select(
        lit(ITEM_TABLE).alias("table_name"),
        *common_columns,
        "numero_produto",
        "descricao_produto",
        col("valor_total").alias("valor"),
    )
    headers = output_tables[HEADER_TABLE].select(
        lit(HEADER_TABLE).alias("table_name"),
        *common_columns,
        col("valor_nota_fiscal").alias("valor"),
    )
    return items.unionByName(headers, allowMissingColumns=True)


def append_invoice_csvs(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append standalone header and item CSVs to the typed tables and return a per-file report.

    Missing tables are created and rejected records are appended to `csv_quarantine`. Rows are not
    deduplicated against existing data; use `invoice_archive_stream` to load each file only once.
    """
    output = Warehouse(spark, output_dir)
    files = read_deliveries(spark, input_dir, "nf_csv")
    records = invoice_csv.materialize_records(invoice_csv.parse_csv_records(files))
    rows_by_table = _conform_records(records) | {
        "csv_quarantine": invoice_csv.get_rejected_records(records)
    }
    run_concurrently(
        spark, *[partial(output.append, *entry) for entry in rows_by_table.items()]
    )

    row_count_exprs = [
        when(col("table_name") == table, output.read(table).count())
        for table in INVOICE_COLUMNS
    ]
    return invoice_csv.build_file_report(records).withColumn(
        "table_rows", coalesce(*row_count_exprs).cast("bigint")
    )


def load_csv_dump(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str = ITEM_TABLE,
    multi_line: bool | None = None,
) -> DataFrame:
    """Overwrite one typed table from a bulk dump of CSV files of any size that share a schema.

    The dump is parsed, cast and written in a single pass, with files split across tasks unless
    they contain multiline values. A second pass runs only if some records have the wrong number
    of fields, and writes them to `dump_quarantine` with the value found in the key column.
    """
    output = Warehouse(spark, output_dir)
    observation = Observation()
    records = invoice_csv.scan_csv(spark, str(input_dir), table, multi_line)
    malformed = col(invoice_csv.MALFORMED_RECORD)
    valid = records.observe(observation, count(malformed).alias("malformed")).filter(
        malformed.isNull()
    )
    stored = output.overwrite(table, conform(valid.select(*INVOICE_COLUMNS[table])))
    rejected = records.filter(malformed.isNotNull()).select(INVOICE_KEY, malformed)
    output.overwrite(
        "dump_quarantine",
        rejected if observation.get["malformed"] else rejected.limit(0),
    )
    return stored


def load_simple_invoices(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append invoice workbook rows to a table, assigning sequential IDs after its current maximum.

    The loaded row count is logged, and rejected workbooks are appended to
    `workbook_quarantine`. Returns the full table.
    """
    output = Warehouse(spark, output_dir)
    workbooks = read_deliveries(spark, input_dir, "nf_xlsx")
    invoices, rejected = conform_simple_invoices(
        materialize(parse_workbook_rows(workbooks, SHEET_NAME))
    )
    max_id = highest_id(output.read(SIMPLE_TABLE)) if output.has(SIMPLE_TABLE) else 0
    invoices_with_ids = assign_ids(invoices, ["file_id", "row_no"], max_id)
    new_rows = invoices_with_ids.select("id", "file_id", *SHEET_COLUMNS)
    run_concurrently(
        spark,
        partial(output.append, SIMPLE_TABLE, new_rows),
        partial(output.append, "workbook_quarantine", rejected),
    )
    return output.read(SIMPLE_TABLE, new_rows.schema)


def current_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each invoice and return its key and versioning columns."""
    latest = versions.get_latest_versions(read_typed_headers(spark, data_dir))
    stored = Warehouse(spark, output_dir).overwrite(CURRENT_TABLE, latest)
    return stored.select(INVOICE_KEY, *VERSION_ORDER, "cancelled", "versions")


def merge_invoice_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    archive_dir: str | None = None,
) -> DataFrame:
    """Upsert headers from delivered archives into the current invoices, ignoring stale events.

    Existing rows come from `current_invoices` in `data_dir`, falling back to its headers. The
    merged table and `merge_quarantine` are written to a separate directory, which can be used as
    the next run's `data_dir`.
    """
    source = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir).apart_from(data_dir)
    if source.has(CURRENT_TABLE):
        existing = source.read(CURRENT_TABLE, build_typed_ddl(HEADER_COLUMNS))
    else:
        existing = read_typed_headers(spark, data_dir)

    archives = read_deliveries(spark, archive_dir or data_dir, "nf_zip")
    records = invoice_csv.materialize_records(
        invoice_csv.reject_missing_keys(
            invoice_csv.parse_archive_records(archives, [HEADER_TABLE])
        )
    )
    incoming = conform(invoice_csv.get_valid_records(records, HEADER_TABLE))
    output_tables = output.overwrite_all(
        {
            CURRENT_TABLE: versions.merge_deliveries(existing, incoming),
            "merge_quarantine": invoice_csv.get_rejected_records(records),
        }
    )
    return output_tables[CURRENT_TABLE].select(INVOICE_KEY, "outcome", *VERSION_ORDER)
