"""Jobs that query the expense register and apply changes from the request log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.expenses import changes, register
from balancete.plans.inputs import typed_register
from balancete.schemas import REGISTER_TABLE
from balancete.sources.tables import Warehouse, read_table

LISTING_COLUMNS = ("id", "status", "data_br", "valor_brl", "tipo_despesa", "cnpj")
PAGE_SIZE = 10


def _read_register_and_requests(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, REGISTER_TABLE), read_table(
        spark, data_dir, "api_requests"
    )


def conform_register(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the all-string register to a typed schema and write it to `typed_register`."""
    return Warehouse(spark, output_dir).overwrite(
        "typed_register", typed_register(spark, data_dir)
    )


def register_listing(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = LISTING_COLUMNS
) -> DataFrame:
    """Format the register for display, using Brazilian date and currency formats."""
    return register.select_listing_columns(typed_register(spark, data_dir), columns)


def register_pages(
    spark: SparkSession, data_dir: str, *, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Paginate the entire register."""
    pages = register.paginate(
        read_table(spark, data_dir, REGISTER_TABLE).select("id", "cnpj", "status"),
        page_size,
    )
    return pages.select("id", "page", "line_no", "page_count", "cnpj", "status")


def register_page(
    spark: SparkSession, data_dir: str, *, page: int = 1, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return a single page of the register."""
    return register.get_page(
        read_table(spark, data_dir, REGISTER_TABLE), page, page_size
    )


def filter_odd_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the register rows with an odd ID."""
    return register.odd_ids(read_table(spark, data_dir, REGISTER_TABLE))


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up register rows by ID or document hash for all 'get' requests."""
    register_rows, requests = _read_register_and_requests(spark, data_dir)
    return register.lookup_rows(
        register_rows, changes.filter_by_operation(requests, changes.GET)
    )


def apply_register_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge inserts, updates and deletes from the request log into the register.

    The merged register and `refused_requests` are written to a separate directory, so the source
    register is unchanged and the job is idempotent.
    """
    output = Warehouse(spark, output_dir).apart_from(data_dir)
    merged, rejected = changes.apply_requests(
        *_read_register_and_requests(spark, data_dir)
    )
    output_tables = output.overwrite_all(
        {REGISTER_TABLE: merged, "refused_requests": rejected}
    )
    return output_tables[REGISTER_TABLE]


def register_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every version of every register row as an audit trail."""
    history = changes.register_history(*_read_register_and_requests(spark, data_dir))
    return Warehouse(spark, output_dir).overwrite("register_history", history)


def upsert_configuration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert prompt changes, writing requests with no prompt to `refused_configurations`."""
    output = Warehouse(spark, output_dir).apart_from(data_dir)
    updated, rejected = changes.configure(
        read_table(spark, data_dir, "configurations"),
        read_table(spark, data_dir, "api_requests"),
    )
    output_tables = output.overwrite_all(
        {"configurations": updated, "refused_configurations": rejected}
    )
    return output_tables["configurations"]
