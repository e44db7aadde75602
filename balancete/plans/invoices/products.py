"""Product and product class jobs. Business logic is in `balancete.operators.invoices.products`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.operators.invoices import products
from balancete.plans.inputs import read_typed_items
from balancete.plans.predictions import store_predictions
from balancete.sources.tables import Warehouse


def top_products(spark: SparkSession, data_dir: str, *, count: int = 5) -> DataFrame:
    """Return the best-selling products in each product class."""
    return products.top_products(read_typed_items(spark, data_dir), count)


def frequent_products(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find products whose share of all items meets the `min_share` threshold."""
    return products.frequent_products(read_typed_items(spark, data_dir), min_share)


def products_bought_together(
    spark: SparkSession, data_dir: str, *, min_invoices: int = 3
) -> DataFrame:
    """Find product pairs that frequently appear on the same invoice."""
    return products.find_frequent_product_pairs(
        read_typed_items(spark, data_dir), min_invoices
    )


def approx_distinct_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct issuer, buyer and invoice counts per product class."""
    return products.estimate_distinct_partners(read_typed_items(spark, data_dir))


def learn_product_code(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on descriptions to impute missing class codes and flag suspect ones."""
    predictions = products.predict_class_codes(read_typed_items(spark, data_dir))
    return store_predictions(Warehouse(spark, output_dir), "product_codes", predictions)
