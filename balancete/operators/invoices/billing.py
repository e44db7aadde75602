"""Count and revenue aggregations over typed invoice headers and items.

Unless a function says otherwise, all rows are included, even duplicates and cancelled invoices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    isnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lag,
    lit,
    sort_array,
    struct,
    upper,
    when,
)

from balancete.functions.columns import not_null
from balancete.functions.dates import month_start
from balancete.functions.numbers import (
    MONEY,
    MONEY_TOTAL,
    money_sum,
    money_sum_or_zero,
    ratio,
)
from balancete.functions.text import equals_ignore_case, upper_trim
from balancete.operators.invoices.versions import INVOICE_KEY, get_latest_billing
from balancete.operators.keyed import top_n_per_key
from balancete.operators.skew import many_to_many_join
from balancete.schemas import PRODUCT_COLUMNS

AMOUNT_COLUMN = "valor_nota_fiscal"
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192


def count_invoices(headers: DataFrame) -> DataFrame:
    """Return one row with the counts of headers, distinct access keys and null keys."""
    return headers.agg(
        count("*").alias("quantidade_notas_fiscais"),
        count_distinct(INVOICE_KEY).alias("distinct_keys"),
        count_if(isnull(INVOICE_KEY)).alias("rows_without_key"),
    )


def count_invoice_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Return the header count, item count and join cardinality for each access key.

    The cardinality is the product of the two counts, so no join is needed.
    """
    tagged_keys = headers.select(INVOICE_KEY, lit(True).alias("is_header")).union(
        items.select(INVOICE_KEY, lit(False))
    )
    return (
        tagged_keys.filter(not_null(INVOICE_KEY))
        .groupBy(INVOICE_KEY)
        .agg(
            count_if("is_header").alias("header_rows"),
            count_if(~col("is_header")).alias("item_rows"),
        )
        .withColumn("quantidade_itens", col("header_rows") * col("item_rows"))
    )


def join_header_items(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Join items to headers many-to-many on the access key. Shared columns come from the header."""
    joined = many_to_many_join(
        items.select(INVOICE_KEY, *PRODUCT_COLUMNS), headers, [INVOICE_KEY]
    )
    return joined.select(*headers.columns, *PRODUCT_COLUMNS)


def count_items_for_key(headers: DataFrame, items: DataFrame, key: str) -> DataFrame:
    """Return the `count_invoice_items` row for one access key, with zeros if it is not found."""
    matches_key = col(INVOICE_KEY) == key
    counts = count_invoice_items(
        headers.filter(matches_key), items.filter(matches_key)
    ).drop(INVOICE_KEY)
    totals = [coalesce(F.sum(name), lit(0)).alias(name) for name in counts.columns]
    return counts.agg(lit(key).alias(INVOICE_KEY), *totals)


def filter_by_issuer_city(headers: DataFrame, city: str) -> DataFrame:
    """Return the headers issued in `city` (case-insensitive)."""
    return headers.filter(equals_ignore_case("municipio_emitente", city))


def average_item_value_by_city(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Return the count and mean value of priced items per uppercased issuer city.

    An item is counted once for each header with its key. Both sides are pre-aggregated before the
    join, so duplicate keys do not cause fan-out.
    """
    header_counts = (
        headers.groupBy(INVOICE_KEY, upper("municipio_emitente").alias("municipio"))
        .agg(count("*").alias("copies"))
        .filter(not_null("municipio"))
    )
    item_totals = items.groupBy(INVOICE_KEY).agg(
        count("valor_total").alias("priced"), F.sum("valor_total").alias("value")
    )
    item_count = coalesce(F.sum(col("copies") * col("priced")), lit(0))
    mean = ratio(F.sum(col("copies") * col("value")), item_count)
    return (
        header_counts.join(item_totals, INVOICE_KEY, "left")
        .groupBy("municipio")
        .agg(item_count.alias("item_count"), mean.alias("media_valor_item"))
    )


def revenue_by_state(headers: DataFrame) -> DataFrame:
    """Return the total and maximum invoice amount per issuer state. States are not normalized."""
    return headers.groupBy("uf_emitente").agg(
        money_sum(AMOUNT_COLUMN).alias("soma_nota_fiscal"),
        F.max(AMOUNT_COLUMN).alias("maior_valor_nota_fiscal"),
    )


def top_states(headers: DataFrame, n: int) -> DataFrame:
    """Return the top `n` states by revenue, each with the amount and key of its largest invoice."""
    sort_key = struct(-col(AMOUNT_COLUMN), isnull(INVOICE_KEY), INVOICE_KEY)
    state_totals = headers.groupBy("uf_emitente").agg(
        money_sum(AMOUNT_COLUMN).alias("soma_nota_fiscal"),
        F.max(AMOUNT_COLUMN).alias("maior_valor_nota_fiscal"),
        F.min(when(not_null(AMOUNT_COLUMN), sort_key))[INVOICE_KEY].alias(INVOICE_KEY),
    )
    eligible_states = state_totals.filter(not_null("uf_emitente", "soma_nota_fiscal"))
    top = top_n_per_key(
        eligible_states, [], [desc("soma_nota_fiscal"), "uf_emitente"], n
    )
    return top.select("place", *state_totals.columns)


def revenue_rollup(headers: DataFrame) -> DataFrame:
    """Roll up revenue by city, state and overall.

    `grain` distinguishes subtotals from rows with a null location.
    """
    city_totals = headers.groupBy(
        upper_trim("uf_emitente").alias("uf"),
        upper_trim("municipio_emitente").alias("municipio"),
    ).agg(
        count("*").alias("rows"),
        F.sum(AMOUNT_COLUMN).alias("billed"),
        F.max(AMOUNT_COLUMN).alias("top"),
    )
    # A rollup of an empty input has no grand total, so always add a zero-count placeholder row.
    placeholder = headers.sparkSession.range(1).select(lit(0).alias("rows"))
    grain = (
        when(grouping("uf") == 1, "all")
        .when(grouping("municipio") == 1, "state")
        .otherwise("city")
    )
    return (
        city_totals.unionByName(placeholder, allowMissingColumns=True)
        .rollup("uf", "municipio")
        .agg(
            grain.alias("grain"),
            F.sum("rows").alias("invoice_count"),
            money_sum("billed").alias("revenue"),
            F.max("top").alias("largest"),
        )
        .filter((col("invoice_count") > 0) | (col("grain") == "all"))
        .select("grain", "uf", "municipio", "invoice_count", "revenue", "largest")
    )


def monthly_revenue_trend(headers: DataFrame) -> DataFrame:
    """Compute monthly revenue per state, with its running total and month-over-month growth.

    Uses the latest version of each invoice and excludes cancelled ones. `growth` is null if the
    previous calendar month had no revenue.
    """
    monthly_totals = (
        get_latest_billing(headers)
        .filter(~col("cancelled") & not_null("data_emissao"))
        .groupBy("uf_emitente", month_start("data_emissao").alias("issue_month"))
        .agg(
            count("*").alias("invoice_count"),
            money_sum_or_zero(AMOUNT_COLUMN).alias("revenue"),
        )
    )
    state_window = Window.partitionBy("uf_emitente").orderBy("issue_month")
    is_consecutive = lag("issue_month").over(state_window) == add_months(
        "issue_month", -1
    )
    return monthly_totals.withColumns(
        {
            "running_revenue": F.sum("revenue").over(state_window).cast(MONEY_TOTAL),
            "growth": when(
                is_consecutive, ratio("revenue", lag("revenue").over(state_window)) - 1
            ),
        }
    )


def interstate_flows(headers: DataFrame) -> DataFrame:
    """Aggregate sales by origin and destination state.

    `origin_share` is the share of the origin's revenue. `net_revenue` subtracts the reverse flow.
    """
    flows = (
        headers.groupBy(
            upper_trim("uf_emitente").alias("origin"),
            upper_trim("uf_destinatario").alias("destination"),
        )
        .agg(
            count("*").alias("invoice_count"),
            money_sum_or_zero(AMOUNT_COLUMN).alias("revenue"),
        )
        .filter(not_null("origin", "destination"))
    )
    origin_revenue = F.sum("revenue").over(Window.partitionBy("origin"))
    state_pair_window = Window.partitionBy(sort_array(array("origin", "destination")))
    reverse_revenue = F.sum("revenue").over(state_pair_window).cast(MONEY_TOTAL) - col(
        "revenue"
    )
    net_revenue = when(col("origin") == col("destination"), 0).otherwise(
        col("revenue") - reverse_revenue
    )
    return flows.withColumns(
        {
            "origin_share": ratio("revenue", origin_revenue),
            "net_revenue": net_revenue.cast(MONEY_TOTAL),
        }
    )


def amount_quantiles(headers: DataFrame) -> DataFrame:
    """Estimate the `QUANTILES` of each state's invoice amounts using mergeable KLL sketches.

    Amounts are sketched as integer cents, so every estimate is an actual amount from that state.
    """
    cents = (col(AMOUNT_COLUMN) * 100).cast("bigint")
    state_sketches = (
        headers.groupBy("uf_emitente")
        .agg(
            count(AMOUNT_COLUMN).alias("invoice_count"),
            kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .filter(col("invoice_count") > 0)
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(18,0)")
        / 100
        for name, rank in QUANTILES.items()
    }
    quantile_cols = [
        estimate.cast(MONEY).alias(name) for name, estimate in estimates.items()
    ]
    return state_sketches.select("uf_emitente", "invoice_count", *quantile_cols)
