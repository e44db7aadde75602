"""Generate member pairs within groups, using tiles of bounded size.

Callers should first filter each group down to its candidate members. Groups can still be large
when the output itself is large, in which case the work is distributed across many tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from balancete.operators.skew import skew_join
from balancete.session import materialize, materialize_observed

TILE_SIDE = 256


class GroupSizes(NamedTuple):
    """The `size` of each `group` with more than one member, and the maximum of those sizes."""

    table: DataFrame
    largest: int

    @classmethod
    def of(cls, members: DataFrame) -> GroupSizes:
        """Count the rows in each `group`."""
        sizes = members.groupBy("group").agg(count("*").alias("size"))
        table, metrics = materialize_observed(
            sizes.filter(col("size") > 1), largest=F.max("size")
        )
        return cls(table, metrics["largest"] or 0)

    def above(self, size: int) -> DataFrame:
        """Return the groups with more than `size` members."""
        return self.table.filter(col("size") > size)


def generate_tiled_pairs(
    members: DataFrame,
    sizes: GroupSizes,
    tile_side: int = TILE_SIDE,
    keep: Column | None = None,
) -> DataFrame:
    """Generate each `member` pair (`a`, `b`) with `a < b`, once per `group` containing both.

    `members` must be deduplicated, and no group may exceed its size in `sizes`. Large groups are
    hashed into blocks of about `tile_side` members, and a task holds at most two of a group's
    blocks at a time. `keep` is a symmetric predicate on `a` and `b` that filters pairs within the
    task that generates them.
    """
    keep = lit(True) if keep is None else keep
    member_list = collect_list("member").alias("members")
    if sizes.largest <= tile_side:
        return _pair_within_blocks(members.groupBy("group").agg(member_list), keep)

    block_count = coalesce(ceil(col("size") / tile_side), lit(1))
    blocks = materialize(
        skew_join(members, materialize(sizes.above(tile_side)), ["group"], "left")
        .withColumn("blocks", block_count)
        .groupBy(
            "group", "blocks", pmod(xxhash64("member"), col("blocks")).alias("block")
        )
        .agg(member_list)
    )
    cross_block_pairs = _pair_across_blocks(blocks.filter(col("blocks") > 1), keep)
    return _pair_within_blocks(blocks, keep).union(cross_block_pairs)


def _pair_within_blocks(blocks: DataFrame, keep: Column) -> DataFrame:
    return (
        blocks.select("members", explode("members").alias("a"))
        .select("a", explode("members").alias("b"))
        .filter((col("a") < col("b")) & keep)
    )


def _pair_across_blocks(blocks: DataFrame, keep: Column) -> DataFrame:
    block_pairs = blocks.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile_blocks = block_pairs.filter(col("partner") != col("block")).select(
        "group", sort_array(array("block", "partner")).alias("tile"), "members"
    )
    # Tiles are small until exploded, so set the partition count to prevent AQE coalescing.
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = (
        tile_blocks.repartition(num_partitions, "group", "tile")
        .groupBy("group", "tile")
        .agg(collect_list("members").alias("sides"))
    )
    return (
        tiles.select(
            col("sides")[1].alias("others"), explode(col("sides")[0]).alias("a")
        )
        .select("a", explode("others").alias("b"))
        .filter(keep)
        .select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    )
