"""Exact counting of frequent item pairs for market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_union,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from balancete.operators.keyed import top_n_per_key
from balancete.operators.pairs import GroupSizes, generate_tiled_pairs
from balancete.operators.skew import skew_join
from balancete.session import materialize, materialize_observed, run_concurrently

LARGE_BASKET_THRESHOLD = 500


def find_frequent_pairs(
    basket_items: DataFrame,
    min_support: int,
    large_basket: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Find the `item` pairs that co-occur in at least `min_support` `basket`s.

    Returns `item_a` (the smaller), `item_b`, `together`, `baskets_a`, `baskets_b` and `lift`.

    Two lossless filters limit the pair explosion in very large baskets. First, items below the
    minimum support are pruned. Second, prefix filtering defers up to `min_support - 1` large
    baskets per item, largest first. A frequent pair must co-occur in a basket that neither item
    deferred, so candidates are generated only there, and deferred baskets are only probed to
    complete the candidates' counts.
    """
    basket_items = materialize(
        basket_items.selectExpr("basket AS group", "item").distinct()
    )
    item_counts = basket_items.groupBy("item").agg(count("*").alias("baskets"))
    frequent_items = item_counts.filter(col("baskets") >= min_support)
    items, (size_table, basket_stats) = run_concurrently(
        basket_items.sparkSession,
        lambda: materialize(
            frequent_items.withColumn("member", monotonically_increasing_id())
        ),
        lambda: materialize_observed(
            basket_items.groupBy("group").agg(count("*").alias("size")),
            count=count("*"),
            largest=F.max("size"),
        ),
    )
    sizes = GroupSizes(size_table, basket_stats["largest"] or 0)
    members = skew_join(basket_items, items, ["item"]).select("group", "member")

    if sizes.largest > large_basket:
        pair_counts = _count_pairs_with_large_baskets(
            members, sizes, min_support, large_basket
        )
    else:
        pair_counts = _count_pairs(members, sizes, large_basket)
    pairs = materialize(pair_counts.filter(col("together") >= min_support))
    return _add_pair_metrics(pairs, items, basket_stats["count"])


def _count_pairs(members: DataFrame, sizes: GroupSizes, large_basket: int) -> DataFrame:
    pairs = generate_tiled_pairs(members, sizes, tile_side=large_basket)
    return pairs.groupBy("a", "b").agg(count("*").alias("together"))


def _count_pairs_with_large_baskets(
    members: DataFrame, sizes: GroupSizes, min_support: int, large_basket: int
) -> DataFrame:
    members = materialize(members)
    large_basket_members = materialize(
        skew_join(members, materialize(sizes.above(large_basket)), ["group"])
    )
    deferred = top_n_per_key(
        large_basket_members, ["member"], [desc("size"), "group"], min_support - 1
    )
    remaining = members.join(deferred, ["group", "member"], "left_anti")
    candidates = materialize(_count_pairs(remaining, sizes, large_basket))

    deferred_by_item = deferred.groupBy("member").agg(collect_list("group"))
    to_probe = skew_join(candidates, deferred_by_item.toDF("a", "aside_a"), ["a"])
    to_probe = skew_join(
        to_probe, deferred_by_item.toDF("b", "aside_b"), ["b"], keys_like=candidates
    )
    # The item that deferred a basket is known to be in it, so only look up the other item.
    probe_member = when(array_contains("aside_a", col("group")), col("b"))
    probes = to_probe.withColumn(
        "group", explode(array_union("aside_a", "aside_b"))
    ).withColumn("member", probe_member.otherwise(col("a")))
    matches = skew_join(probes, large_basket_members, ["group", "member"], "left_semi")
    return (
        candidates.union(matches.select("a", "b", lit(1)))
        .groupBy("a", "b")
        .agg(F.sum("together").alias("together"))
    )


def _add_pair_metrics(
    pairs: DataFrame, items: DataFrame, basket_count: int
) -> DataFrame:
    item_lookup = items.select("member", struct("item", "baskets"))
    enriched = skew_join(pairs, item_lookup.toDF("a", "one"), ["a"])
    enriched = skew_join(
        enriched, item_lookup.toDF("b", "other"), ["b"], keys_like=pairs
    )
    first = least("one", "other")
    second = greatest("one", "other")
    support_product = first.baskets.cast("double") * second.baskets
    return enriched.select(
        first.item.alias("item_a"),
        second.item.alias("item_b"),
        "together",
        first.baskets.alias("baskets_a"),
        second.baskets.alias("baskets_b"),
        (col("together") * float(basket_count) / support_product).alias("lift"),
    )
