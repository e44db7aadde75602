"""Invoice count and revenue jobs. Business logic is in `balancete.operators.invoices.billing`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.invoices import billing
from balancete.plans.inputs import read_typed_headers, read_typed_items


def count_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the invoices issued."""
    return billing.count_invoices(read_typed_headers(spark, data_dir))


def count_invoice_items(
    spark: SparkSession, data_dir: str, *, key: str | None = None
) -> DataFrame:
    """Count items per access key, or only for `key` if given."""
    headers = read_typed_headers(spark, data_dir)
    items = read_typed_items(spark, data_dir)
    if key is None:
        return billing.count_invoice_items(headers, items)
    return billing.count_items_for_key(headers, items, key)


def join_header_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join items to their headers to produce a denormalized table."""
    return billing.join_header_items(
        read_typed_headers(spark, data_dir), read_typed_items(spark, data_dir)
    )


def filter_ignore_case(
    spark: SparkSession, data_dir: str, *, city: str = "São Paulo"
) -> DataFrame:
    """Filter invoices by issuer city using a case-insensitive match."""
    return billing.filter_by_issuer_city(
        read_typed_headers(spark, data_dir), city
    ).select(
        "chave_acesso",
        "data_emissao",
        "razao_social_emitente",
        "municipio_emitente",
        "valor_nota_fiscal",
    )


def avg_item_value_by_city(
    spark: SparkSession, data_dir: str, *, city: str | None = None
) -> DataFrame:
    """Compute the average item value per issuer city, or only for `city` if given."""
    headers = read_typed_headers(spark, data_dir)
    if city is not None:
        headers = billing.filter_by_issuer_city(headers, city)
    return billing.average_item_value_by_city(
        headers, read_typed_items(spark, data_dir)
    )


def revenue_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total revenue and largest invoice per issuer state."""
    return billing.revenue_by_state(read_typed_headers(spark, data_dir))


def top_states(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the top states by revenue, each with its largest invoice."""
    return billing.top_states(read_typed_headers(spark, data_dir), count)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by city and state, including a grand total."""
    return billing.revenue_rollup(read_typed_headers(spark, data_dir))


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue trend for each state."""
    return billing.monthly_revenue_trend(read_typed_headers(spark, data_dir))


def interstate_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by origin and destination state."""
    return billing.interstate_flows(read_typed_headers(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate invoice amount quantiles for each state."""
    return billing.amount_quantiles(read_typed_headers(spark, data_dir))
