"""Data quality and anomaly checks that flag invoices and items for audit."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    lag,
    length,
    lit,
    month,
    split,
    trim,
    when,
    year,
)

from balancete.functions.columns import not_null
from balancete.functions.numbers import MONEY_TOTAL, money_sum, plain_integer
from balancete.functions.tax_ids import is_check_digit_valid
from balancete.functions.text import has_text, matches, upper_trim
from balancete.operators.invoices.billing import AMOUNT_COLUMN
from balancete.operators.invoices.conform import parse_as_type
from balancete.operators.invoices.partners import with_parties
from balancete.operators.invoices.products import with_product
from balancete.operators.invoices.versions import INVOICE_KEY, get_latest_billing
from balancete.operators.ordering import with_running_totals
from balancete.operators.skew import skew_join
from balancete.schemas import INVOICE_TYPES, SHARED_COLUMNS
from balancete.session import materialize

TOTAL_TOLERANCE = Decimal("0.01")

# Access key check digit weights, cycling from 2 to 9 starting at the rightmost digit.
ACCESS_KEY_WEIGHTS = tuple(2 + position % 8 for position in reversed(range(43)))

# Invoice numbers have nine digits, so this block size keeps both the numbers per block and the
# blocks per series below 33,000.
_NUMBERS_PER_BLOCK = 1 << 15


def reconcile_totals(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Compare each invoice's latest total with the sum of its deduplicated items.

    `finding` is 'no_header', 'no_items', 'unreadable', 'balanced' or 'differs'.
    """
    header_totals = get_latest_billing(headers).select(
        INVOICE_KEY, col(AMOUNT_COLUMN).alias("header_total"), "versions"
    )
    item_totals = (
        items.select(INVOICE_KEY, "numero_produto", "valor_total")
        .filter(not_null(INVOICE_KEY))
        .distinct()
        .groupBy(INVOICE_KEY)
        .agg(
            count("*").alias("lines"),
            count("valor_total").alias("priced"),
            money_sum("valor_total").alias("items_total"),
        )
    )
    difference = (col("header_total") - col("items_total")).cast(MONEY_TOTAL)
    finding = (
        when(isnull("versions"), "no_header")
        .when(isnull("lines"), "no_items")
        .when(isnull("header_total") | (col("priced") < col("lines")), "unreadable")
        .when(difference == 0, "balanced")
        .otherwise("differs")
    )
    return header_totals.join(item_totals, INVOICE_KEY, "full").select(
        INVOICE_KEY,
        "header_total",
        coalesce("lines", lit(0)).alias("item_count"),
        "items_total",
        difference.alias("difference"),
        finding.alias("finding"),
    )


def _has_total_mismatch() -> Column:
    """Check whether quantity times unit price differs from the total by more than the tolerance.

    The exact product exceeds the maximum decimal precision, so the integer and fractional parts
    of the quantity are multiplied separately. A difference that overflows counts as a mismatch.
    """
    price = col("valor_unitario")
    integer_part = floor("quantidade")
    fractional_part = (col("quantidade") - integer_part).cast("decimal(4,4)")
    partial_difference = integer_part * price - col("valor_total")
    difference = partial_difference.try_cast("decimal(30,10)") + fractional_part * price
    return coalesce(F.abs(difference) > TOTAL_TOLERANCE, partial_difference.isNotNull())


def find_inconsistent_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Find items with a `wrong_total`, or whose shared columns match none of their headers.

    The shared columns are shuffled as a single 64-bit hash alongside the access key.
    """
    # xxhash64 skips nulls. Conformed strings are never empty, so '' is a safe null sentinel.
    hash_inputs = [
        name if name in INVOICE_TYPES else f"coalesce({name}, '')"
        for name in SHARED_COLUMNS
    ]
    header_hash = expr(f"xxhash64({', '.join(hash_inputs)})").alias("header_hash")
    output_cols = [
        INVOICE_KEY,
        "numero_produto",
        "quantidade",
        "valor_unitario",
        "valor_total",
    ]

    hashed_items = items.select(
        *output_cols, _has_total_mismatch().alias("wrong_total"), header_hash
    )
    hashed_headers = headers.groupBy(INVOICE_KEY, header_hash).agg(
        lit(True).alias("confirmed")
    )
    candidates = materialize(
        skew_join(
            hashed_items, hashed_headers, [INVOICE_KEY, "header_hash"], "left"
        ).filter(col("wrong_total") | isnull("confirmed"))
    )
    header_keys = headers.groupBy(INVOICE_KEY).agg(lit(True).alias("has_header"))
    header_mismatch = not_null("has_header") & isnull("confirmed")
    return (
        skew_join(candidates, header_keys, [INVOICE_KEY], "left")
        .select(*output_cols, "wrong_total", header_mismatch.alias("header_mismatch"))
        .filter(col("wrong_total") | col("header_mismatch"))
    )


def profile_columns(raw: DataFrame) -> DataFrame:
    """Profile each column of a raw invoice table, including blank and unparseable value counts.

    Values are pre-aggregated, so each distinct value is checked and shuffled about once.
    """
    grouped_values = raw.unpivot([], raw.columns, "column_name", "value").groupBy(
        "column_name", "value"
    )
    is_populated = has_text("value")
    parse_failures = [
        when(
            col("column_name") == name,
            parse_as_type("value", INVOICE_TYPES[name]).isNull(),
        )
        for name in raw.columns
        if name in INVOICE_TYPES
    ]
    is_unparseable = is_populated & coalesce(*parse_failures, lit(False))
    # A zero-count placeholder per column keeps every column in the result for an empty table.
    placeholders = raw.sparkSession.range(1).select(
        explode(split(lit(",".join(raw.columns)), ",")), lit(None), lit(0)
    )
    return (
        grouped_values.count()
        .union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_populated, 0).otherwise(col("count"))).alias("blank_count"),
            F.sum(when(is_unparseable, col("count")).otherwise(0)).alias(
                "unreadable_count"
            ),
            count_if(is_populated).alias("distinct_count"),
            F.max(when(is_populated, length("value"))).alias("max_length"),
        )
    )


def validate_access_keys(headers: DataFrame) -> DataFrame:
    """Return each access key's validation failures and the number of headers affected.

    A key has 44 digits, ends in a check digit, and encodes the issue month, issuer, series and
    number. Missing or masked header values do not count as mismatches.
    """
    key = col(INVOICE_KEY)
    issue_date = col("data_emissao").cast("date")
    year_month = year(issue_date) % 100 * 100 + month(issue_date)
    is_unmasked = ~col("cpf_cnpj_emitente").contains("*")
    failure_conditions = {
        "check_digit": ~is_check_digit_valid(split(key, ""), ACCESS_KEY_WEIGHTS),
        "month_differs": key.substr(3, 4).cast("int") != year_month,
        "issuer_differs": is_unmasked & (key.substr(7, 14) != col("issuer")),
        "series_differs": key.substr(23, 3).cast("int") != plain_integer("serie"),
        "number_differs": key.substr(26, 9).cast("int") != plain_integer("numero"),
    }
    failed_checks = array_compact(
        array(
            *[when(condition, name) for name, condition in failure_conditions.items()]
        )
    )
    findings = when(matches(key, r"\d{44}"), failed_checks).otherwise(
        array(lit("malformed"))
    )
    return (
        with_parties(headers.filter(key.isNotNull()))
        .select(key, explode(findings).alias("finding"))
        .groupBy(INVOICE_KEY, "finding")
        .agg(count("*").alias("header_rows"))
    )


def _parse_serial_number(col_name: str) -> Column:
    return when(length(trim(col_name)) <= 9, plain_integer(col_name))


def find_number_gaps(headers: DataFrame) -> DataFrame:
    """Find gaps in the invoice number sequence of each issuer and series.

    Each series is partitioned into blocks of numbers. Gaps are found within each block and between
    adjacent blocks, so no task ever sorts a whole series.
    """
    series_keys = ["issuer", "serie"]
    blocks = (
        with_parties(headers)
        .select(
            "issuer",
            *[_parse_serial_number(name).alias(name) for name in ("serie", "numero")],
        )
        .filter(not_null(*series_keys, "numero"))
        .distinct()
        .withColumn("block", floor(col("numero") / _NUMBERS_PER_BLOCK))
    )
    block_window = Window.partitionBy(*series_keys, "block").orderBy("numero")
    within_block_pairs = blocks.select(
        *series_keys, lag("numero").over(block_window), "numero"
    )
    cross_block_pairs = (
        blocks.groupBy(*series_keys, "block")
        .agg(F.min("numero").alias("low"), F.max("numero").alias("high"))
        .select(
            *series_keys,
            lag("high").over(Window.partitionBy(*series_keys).orderBy("block")),
            "low",
        )
    )
    missing_count = col("after") - col("before") - 1
    return (
        within_block_pairs.union(cross_block_pairs)
        .toDF(*series_keys, "before", "after")
        .filter(missing_count > 0)
        .select(
            *series_keys,
            (col("before") + 1).cast("bigint").alias("first_missing"),
            (col("after") - 1).cast("bigint").alias("last_missing"),
            missing_count.cast("bigint").alias("missing_count"),
        )
    )


def find_price_outliers(
    items: DataFrame, factor: int, min_group_size: int
) -> DataFrame:
    """Find items priced over `factor` times above or below the median for their product and unit.

    The median is exact (the lower median for an even count). It is computed from cumulative counts
    over distinct prices, which distributes even the most frequent product across many tasks.
    """
    group_keys = ["product", "unit"]
    price = col("valor_unitario")
    priced_items = with_product(items).select(
        INVOICE_KEY,
        "numero_produto",
        "product",
        upper_trim("unidade").alias("unit"),
        price,
    )
    priced_items = priced_items.filter(not_null("unit") & (price > 0))
    price_counts = materialize(
        priced_items.groupBy(*group_keys, "valor_unitario").count()
    )
    cumulative_counts = with_running_totals(
        price_counts, group_keys, ["valor_unitario"], seen=col("count")
    )
    median_rank = expr("(seen_overall + 1) div 2")
    medians = cumulative_counts.filter(
        (col("seen_overall") >= min_group_size)
        & (col("seen") >= median_rank)
        & (col("seen") - col("count") < median_rank)
    ).select(
        *group_keys,
        price.alias("median_price"),
        col("seen_overall").alias("peer_count"),
    )

    median = col("median_price")
    return (
        skew_join(priced_items, materialize(medians), group_keys)
        .filter((price > median * factor) | (price * factor < median))
        .select(*priced_items.columns, "median_price", "peer_count")
    )


def find_purchase_bursts(headers: DataFrame, min_invoices: int) -> DataFrame:
    """Sessionize invoices per issuer and recipient into bursts with gaps of at most 24 hours.

    Invoices from the same calendar day always belong to the same burst, so they are pre-aggregated
    by day, which keeps each pair's window partition small.
    """
    party_keys = ["issuer", "recipient"]
    dedup_keys = [*party_keys, INVOICE_KEY, "data_emissao"]
    daily_totals = (
        with_parties(headers)
        .groupBy(*dedup_keys)
        .agg(F.max(AMOUNT_COLUMN).alias("amount"))
        .filter(not_null(*dedup_keys))
        .groupBy(*party_keys, col("data_emissao").cast("date"))
        .agg(
            F.min("data_emissao").alias("first"),
            F.max("data_emissao").alias("last"),
            count("*").alias("invoices"),
            F.sum("amount").alias("amount"),
        )
    )
    party_window = Window.partitionBy(*party_keys).orderBy("first")
    is_new_burst = col("first") > lag("last").over(party_window) + expr(
        "INTERVAL 24 HOURS"
    )
    return (
        daily_totals.withColumn("after_pause", is_new_burst)
        .withColumn("burst", count_if("after_pause").over(party_window))
        .groupBy(*party_keys, "burst")
        .agg(
            F.min("first").alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("invoices").alias("invoice_count"),
            money_sum("amount").alias("total"),
        )
        .filter(col("invoice_count") >= min_invoices)
        .drop("burst")
    )
