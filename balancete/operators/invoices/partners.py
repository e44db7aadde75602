"""Trading partner analytics: issuer rankings and trade network analysis.

Companies are keyed by normalised tax id, so ids that differ only in punctuation or leading zeros
resolve to the same company.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    struct,
    substring,
    when,
)

from balancete.functions.columns import not_null
from balancete.functions.numbers import MONEY_TOTAL, money_sum, ratio
from balancete.functions.tax_ids import CNPJ_ROOT_LENGTH, tax_id
from balancete.functions.text import upper_unaccent_trim, upper_trim
from balancete.operators.clustering import assign_segments
from balancete.operators.graph import (
    breadth_first_search,
    connected_components,
    page_rank,
)
from balancete.operators.invoices.billing import AMOUNT_COLUMN
from balancete.operators.keyed import top_n_per_key
from balancete.operators.ordering import with_running_totals
from balancete.operators.skew import skew_join
from balancete.session import materialize

# An issuer is in class A or B if the cumulative revenue share of all higher-ranked issuers is
# below the class threshold.
CLASS_A_SHARE = Decimal("0.80")
CLASS_B_SHARE = Decimal("0.95")


def with_parties(invoices: DataFrame) -> DataFrame:
    """Add the normalised `issuer` and `recipient` tax ids to headers or items."""
    return invoices.withColumns(
        {
            "issuer": tax_id("cpf_cnpj_emitente"),
            "recipient": tax_id("cnpj_destinatario"),
        }
    )


def _filter_valid_sales(headers: DataFrame, *party_columns: str) -> DataFrame:
    """Return the headers with a positive amount and non-null `party_columns`."""
    return (
        with_parties(headers)
        .filter(col(AMOUNT_COLUMN) > 0)
        .filter(not_null(*party_columns))
    )


def top_issuers_by_state(headers: DataFrame, n: int) -> DataFrame:
    """Return the top `n` issuers by revenue per state, each with its most frequent name."""
    name_totals = (
        with_parties(headers)
        .groupBy(
            upper_trim("uf_emitente").alias("uf"), "issuer", "razao_social_emitente"
        )
        .agg(count(AMOUNT_COLUMN).alias("uses"), F.sum(AMOUNT_COLUMN).alias("billed"))
        .filter(col("uses") > 0)
        .filter(not_null("uf", "issuer"))
    )
    name = col("razao_social_emitente")
    most_frequent = F.min(
        when(name.isNotNull(), struct(-col("uses"), name.alias("text")))
    )
    issuers = name_totals.groupBy("uf", "issuer").agg(
        most_frequent.text.alias("issuer_name"),
        F.sum("uses").alias("invoice_count"),
        money_sum("billed").alias("revenue"),
    )
    ranked = top_n_per_key(issuers, ["uf"], [desc("revenue"), "issuer"], n)
    return ranked.select(
        "uf", "place", "issuer", "issuer_name", "invoice_count", "revenue"
    )


def abc_curve(headers: DataFrame) -> DataFrame:
    """Rank all issuers by revenue and add their cumulative revenue and ABC class."""
    issuers = (
        _filter_valid_sales(headers, "issuer")
        .groupBy("issuer")
        .agg(money_sum(AMOUNT_COLUMN).alias("revenue"))
    )
    ranked = with_running_totals(
        issuers,
        [],
        [desc("revenue"), "issuer"],
        place=lit(1),
        cumulative=col("revenue"),
    )
    cumulative = col("cumulative").cast(MONEY_TOTAL)
    preceding = cumulative - col("revenue")
    total = col("cumulative_overall").cast(MONEY_TOTAL)
    abc_class = (
        when(preceding < total * CLASS_A_SHARE, "A")
        .when(preceding < total * CLASS_B_SHARE, "B")
        .otherwise("C")
    )
    return ranked.select(
        "issuer",
        "place",
        "revenue",
        cumulative.alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def supplier_concentration(headers: DataFrame) -> DataFrame:
    """Compute the total spend, top supplier and supplier Herfindahl index for each buyer."""
    suppliers = (
        _filter_valid_sales(headers, "issuer", "recipient")
        .groupBy("recipient", "issuer")
        .agg(F.sum(AMOUNT_COLUMN).alias("paid"))
    )
    spend = money_sum("paid")
    return suppliers.groupBy("recipient").agg(
        spend.alias("spend"),
        count("*").alias("supplier_count"),
        F.min(struct(-col("paid"), "issuer")).issuer.alias("top_issuer"),
        ratio(F.max("paid"), spend).alias("top_share"),
        ratio(F.sum(F.pow("paid", 2)), F.pow(spend, 2)).alias("concentration"),
    )


def cluster_issuers(headers: DataFrame, num_segments: int) -> DataFrame:
    """Cluster issuers by invoice count, mean invoice amount and share of interstate sales."""
    is_interstate = upper_trim("uf_emitente") != upper_trim("uf_destinatario")
    profiles = (
        _filter_valid_sales(headers, "issuer")
        .groupBy("issuer")
        .agg(
            count("*").alias("invoice_count"),
            ratio(F.sum(AMOUNT_COLUMN), count("*")).alias("mean_amount"),
            ratio(count_if(is_interstate), count("*")).alias("interstate_share"),
        )
    )
    features = [log("invoice_count"), log("mean_amount"), col("interstate_share")]
    return assign_segments(profiles, features, num_segments)


def supplier_groups(headers: DataFrame) -> DataFrame:
    """Group issuers that are transitively linked by a shared tax-id root or company name.

    Masked tax ids are excluded. Each root is a graph node. Roots that share a name are linked only
    to the smallest root with that name, so even a very common name adds at most one edge per row.
    """
    raw_names = headers.select("cpf_cnpj_emitente", "razao_social_emitente").distinct()
    issuer = tax_id("cpf_cnpj_emitente")
    issuer_names = materialize(
        raw_names.filter(~col("cpf_cnpj_emitente").contains("*")).select(
            issuer.alias("issuer"),
            substring(issuer, 1, CNPJ_ROOT_LENGTH).cast("bigint").alias("node"),
            upper_unaccent_trim("razao_social_emitente").alias("name"),
        )
    ).filter(not_null("issuer"))

    valid_names = issuer_names.filter(not_null("name"))
    min_nodes = valid_names.groupBy("name").agg(F.min("node").alias("target"))
    edges = skew_join(valid_names, min_nodes, ["name"]).withColumnRenamed(
        "node", "source"
    )
    components = connected_components(edges.filter(col("source") != col("target")))

    issuers = skew_join(
        issuer_names.select("issuer", "node").distinct(), components, ["node"], "left"
    )
    members = issuers.select("issuer", coalesce("component", "node").alias("component"))
    groups = members.groupBy("component").agg(
        F.min("issuer").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(members, groups, ["component"]).drop("component")


def trade_network_rank(
    headers: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each company's PageRank over buyer-to-supplier edges weighted by amount paid."""
    edges = (
        _filter_valid_sales(headers, "issuer", "recipient")
        .filter(col("issuer") != col("recipient"))
        .groupBy(col("recipient").alias("source"), col("issuer").alias("target"))
        .agg(F.sum(AMOUNT_COLUMN).alias("weight"))
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "company")


def supply_chain_reach(headers: DataFrame) -> DataFrame:
    """Find the shortest path from the issuer with the most sales to each downstream company."""
    edges = materialize(
        with_parties(headers)
        .filter(col("issuer") != col("recipient"))
        .groupBy(col("issuer").alias("source"), col("recipient").alias("target"))
        .count()
    )
    sellers = edges.groupBy(col("source").alias("node")).agg(
        F.sum("count").alias("sales")
    )
    top_seller = sellers.orderBy(desc("sales"), "node").limit(1)
    return breadth_first_search(edges, top_seller).withColumnRenamed("node", "company")
