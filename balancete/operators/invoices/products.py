"""Product analytics. A product is identified by its trimmed, upper-cased item description."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    md5,
    struct,
    substring,
    when,
)

from balancete.functions.columns import not_null
from balancete.functions.dates import month_start
from balancete.functions.numbers import QUANTITY_TOTAL, money_sum, ratio
from balancete.functions.text import upper_trim
from balancete.operators.baskets import find_frequent_pairs
from balancete.operators.classifier import holdout_subset, fit_predict
from balancete.operators.invoices.partners import with_parties
from balancete.operators.invoices.versions import INVOICE_KEY
from balancete.operators.keyed import top_n_per_key

CLASS_CODE_COLUMN = "codigo_ncm_sh"

# HyperLogLog sketches with 2^13 registers have a standard error of about 1.2%.
DISTINCT_SKETCH_BITS = 13


def with_product(items: DataFrame) -> DataFrame:
    """Drop items with a null description and add the normalised description as `product`."""
    valid_items = items.filter(not_null("descricao_produto"))
    return valid_items.withColumn("product", upper_trim("descricao_produto"))


def top_products(items: DataFrame, n: int) -> DataFrame:
    """Return the top `n` products by revenue per product class, with quantity and mean price."""
    products = (
        with_product(items)
        .filter(col("quantidade") > 0)
        .filter(not_null(CLASS_CODE_COLUMN, "valor_total"))
        .groupBy(CLASS_CODE_COLUMN, "product")
        .agg(
            money_sum("valor_total").alias("revenue"),
            F.sum("quantidade").cast(QUANTITY_TOTAL).alias("quantity"),
            ratio(F.sum("valor_total"), F.sum("quantidade")).alias("average_price"),
            count_distinct(INVOICE_KEY).alias("invoice_count"),
        )
    )
    ranked = top_n_per_key(
        products, [CLASS_CODE_COLUMN], [desc("revenue"), "product"], n
    )
    return ranked.select(CLASS_CODE_COLUMN, "place", *products.columns[1:])


def frequent_products(items: DataFrame, min_share: float) -> DataFrame:
    """Return the products that make up at least `min_share` of all items with a description.

    Partial aggregation before the shuffle makes an exact count as cheap as an approximate one.
    """
    counts = (
        with_product(items).groupBy("product").agg(count("*").alias("estimated_rows"))
    )
    total_rows = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.filter(col("estimated_rows") >= total_rows * Decimal(str(min_share)))


def find_frequent_product_pairs(items: DataFrame, min_invoices: int) -> DataFrame:
    """Find product pairs that co-occur in at least `min_invoices` invoices, with their lift."""
    basket_items = (
        with_product(items).filter(not_null(INVOICE_KEY)).select(INVOICE_KEY, "product")
    )
    return find_frequent_pairs(basket_items.toDF("basket", "item"), min_invoices).toDF(
        "product_a", "product_b", "together", "invoices_a", "invoices_b", "lift"
    )


def estimate_distinct_partners(items: DataFrame) -> DataFrame:
    """Estimate distinct issuers, buyers and invoices per product class, by month and overall.

    Items are scanned once: the overall ('all') estimates come from merging the monthly sketches.
    """
    sketch_columns = {
        "issuers": "issuer",
        "recipients": "recipient",
        "invoices": INVOICE_KEY,
    }
    sketches = [
        hll_sketch_agg(column, DISTINCT_SKETCH_BITS).alias(name)
        for name, column in sketch_columns.items()
    ]
    monthly_sketches = (
        with_parties(items)
        .groupBy(CLASS_CODE_COLUMN, month_start("data_emissao").alias("month"))
        .agg(count("*").alias("item_count"), *sketches)
        .filter(not_null(CLASS_CODE_COLUMN))
    )
    year_month = substring(col("month").cast("string"), 1, len("yyyy-MM"))
    periods = when(not_null("month"), array(year_month, lit("all")))
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in sketch_columns
    ]
    return (
        monthly_sketches.withColumn("issue_period", explode(periods))
        .groupBy(CLASS_CODE_COLUMN, "issue_period")
        .agg(F.sum("item_count").alias("item_count"), *estimates)
    )


def predict_class_codes(items: DataFrame) -> DataFrame:
    """Predict each product's class code from its description.

    `label` is the product's most frequent class code and `predicted` is the classifier's output.
    """
    code_counts = with_product(items).groupBy("product", CLASS_CODE_COLUMN).count()
    most_frequent = F.min(
        when(not_null(CLASS_CODE_COLUMN), struct(-col("count"), CLASS_CODE_COLUMN))
    )
    products = code_counts.groupBy("product").agg(
        most_frequent[CLASS_CODE_COLUMN].alias("label")
    )
    subset = holdout_subset(md5("product"), "label")
    return fit_predict(products.withColumn("subset", subset), "product")
