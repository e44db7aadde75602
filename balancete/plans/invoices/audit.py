"""Invoice audit jobs. Business logic is in `balancete.operators.invoices.audit`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from balancete.operators.invoices import audit
from balancete.operators.invoices.conform import conform
from balancete.plans.inputs import read_typed_headers, read_typed_items
from balancete.schemas import RAW_INVOICE_TABLES
from balancete.sources.tables import read_table


def reconcile_invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each invoice's total with its items and flag unmatched headers or items."""
    return audit.reconcile_totals(
        read_typed_headers(spark, data_dir), read_typed_items(spark, data_dir)
    )


def item_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items with inconsistent amounts or fields that do not match their header."""
    return audit.find_inconsistent_items(
        read_typed_headers(spark, data_dir), read_typed_items(spark, data_dir)
    )


def invoice_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile blank and unparseable values in each column of the raw invoice tables."""
    header_profile, item_profile = (
        audit.profile_columns(read_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in RAW_INVOICE_TABLES.values()
    )
    return header_profile.union(item_profile)


def access_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find access keys that are invalid or inconsistent with their header fields."""
    return audit.validate_access_keys(read_typed_headers(spark, data_dir))


def hand_keyed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data entry errors by validating transcribed paper invoices against their access keys."""
    return audit.validate_access_keys(
        conform(read_table(spark, data_dir, "nf_digitadas"))
    )


def invoice_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find numbering gaps in each issuer's series, which suggest undelivered invoices."""
    return audit.find_number_gaps(read_typed_headers(spark, data_dir))


def unit_price_outliers(
    spark: SparkSession, data_dir: str, *, factor: int = 5, min_peers: int = 10
) -> DataFrame:
    """Flag items whose unit price is an outlier for their product."""
    return audit.find_price_outliers(
        read_typed_items(spark, data_dir), factor, min_peers
    )


def purchase_bursts(
    spark: SparkSession, data_dir: str, *, min_invoices: int = 3
) -> DataFrame:
    """Find bursts of invoices between the same issuer and buyer, a sign of split purchases."""
    return audit.find_purchase_bursts(read_typed_headers(spark, data_dir), min_invoices)
