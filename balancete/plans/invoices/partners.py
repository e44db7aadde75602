"""Issuer and buyer analysis jobs. Business logic is in `balancete.operators.invoices.partners`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.invoices import partners
from balancete.plans.inputs import read_typed_headers


def top_issuers_by_state(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the top issuers by revenue in each state."""
    return partners.top_issuers_by_state(read_typed_headers(spark, data_dir), count)


def issuer_abc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all issuers by revenue and assign each an ABC class."""
    return partners.abc_curve(read_typed_headers(spark, data_dir))


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure supplier concentration for each buyer."""
    return partners.supplier_concentration(read_typed_headers(spark, data_dir))


def issuer_segments(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster issuers by sales frequency, value and geographic reach."""
    return partners.cluster_issuers(read_typed_headers(spark, data_dir), segments)


def supplier_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group issuers that belong to the same business entity."""
    return partners.supplier_groups(read_typed_headers(spark, data_dir))


def trade_network_rank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each company's centrality as a supplier in the trade network."""
    return partners.trade_network_rank(
        read_typed_headers(spark, data_dir), iterations, damping
    )


def supply_chain_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the companies downstream of the most active issuer and their distance in hops."""
    return partners.supply_chain_reach(read_typed_headers(spark, data_dir))
