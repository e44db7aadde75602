"""Salted joins for data with skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle. That excludes the most common case here: joining to a table that was just aggregated by
the same key. This module either detects hot keys by sampling and salts them, or salts all keys
and replicates each lookup row for only the salt values that occur with its key.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from balancete.sizes import fits_broadcast, has_small_inputs

SALT_COLUMN = "_salt"
SAMPLE_FRACTION = 0.01

# A key with less than this fraction of an average task's rows cannot skew a shuffle.
MIN_TASK_SHARE = 0.1

# Row count above which a key is hot. Also the approximate number of rows per salt value.
HOT_KEY_ROWS_SETTING = "spark.balancete.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 20_000

# Types that cannot be hashed, or whose values may depend on aggregation order.
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\b(?:map|variant|array|float|double)\b")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Salting:
    """Salting plan that maps the hash of each hot key to its number of salt values."""

    keys: Sequence[str]
    hot_keys: Mapping[int, int] = field(default_factory=dict)

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> Salting:
        """Sample `df` for all hot keys filling `MIN_TASK_SHARE` of a task; only a few can exist."""
        if has_small_inputs(df):
            return cls(keys)
        conf = df.sparkSession.conf
        hot_key_threshold = int(
            conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )
        num_partitions = _get_shuffle_partitions(df)
        top_keys = (
            df.select(xxhash64(*keys).alias("key_hash"))
            .sample(SAMPLE_FRACTION, seed=0)
            .groupBy("key_hash")
            .agg(ceil(count("*") / (SAMPLE_FRACTION * hot_key_threshold)).alias("ways"))
            .filter(col("ways") > 1)
            .orderBy(desc("ways"))
            .take(math.ceil(num_partitions / MIN_TASK_SHARE))
        )
        # Round up to powers of two to limit the number of branches in the generated expression.
        return cls(
            keys,
            {
                key_hash: min(1 << (num_salts - 1).bit_length(), num_partitions)
                for key_hash, num_salts in top_keys
            },
        )

    def _ways(self) -> Column:
        key_hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in self.keys)})"
        hashes_by_num_salts = defaultdict(list)
        for hot_hash, num_salts in self.hot_keys.items():
            hashes_by_num_salts[num_salts].append(str(hot_hash))
        cases = [
            when(expr(f"{key_hash_sql} IN ({', '.join(hashes)})"), num_salts)
            for num_salts, hashes in hashes_by_num_salts.items()
        ]
        return coalesce(*cases, lit(1))

    def is_hot(self) -> Column:
        """Return whether the row has a hot key. Never null."""
        return self._ways() > 1

    def split(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Assign each row one salt value in the new column `salt_column`."""
        # Unlike a random number, this hash is stable across task retries. The row values spread a
        # key concentrated in one partition, and the partition id spreads exact duplicates.
        hashable_columns = [
            f"`{name}`"
            for name, dtype in df.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        row_hash = xxhash64(spark_partition_id(), *hashable_columns)
        return df.withColumn(
            salt_column, when(self.is_hot(), pmod(row_hash, self._ways())).otherwise(0)
        )

    def copy(self, df: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row for every salt value that `split` can assign to its key."""
        return df.withColumn(salt_column, explode(sequence(lit(0), self._ways() - 1)))

    def join(self, df: DataFrame, other: DataFrame, how: str = "inner") -> DataFrame:
        """Join by salting the hot keys of `df` and replicating the matching rows of `other`."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"a salted join cannot be {how!r}: it would repeat unmatched rows"
            )
        if not self.hot_keys:
            return df.join(other, list(self.keys), how)
        joined = self.split(df, SALT_COLUMN).join(
            self.copy(other, SALT_COLUMN), [*self.keys, SALT_COLUMN], how
        )
        return joined.drop(SALT_COLUMN)


def skew_join(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Perform `df.join(other, keys, how)`, handling skewed join keys in `df`.

    If `other` is small, Spark broadcasts it and skew is harmless. Otherwise the hot keys are
    salted, at the cost of one sampling pass over the key columns of `df`. If `df` is expensive
    to compute, pass a cheaper table with the same hot keys as `keys_like` to sample it instead.
    """
    skip_salting = has_small_inputs(df) or fits_broadcast(other)
    sample_source = df if keys_like is None else keys_like
    salting = Salting(keys) if skip_salting else Salting.of(sample_source, keys)
    return salting.join(df, other, how)


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform an inner join that handles hot keys on either or both sides."""
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, list(keys))
    left_salting = Salting.of(left, keys)
    right_salting = Salting.of(right, keys)
    salt_columns = []
    if left_salting.hot_keys:
        salt_columns.append(f"{SALT_COLUMN}_left")
        left = left_salting.split(left, salt_columns[-1])
        right = left_salting.copy(right, salt_columns[-1])
    if right_salting.hot_keys:
        salt_columns.append(f"{SALT_COLUMN}_right")
        left = right_salting.copy(left, salt_columns[-1])
        right = right_salting.split(right, salt_columns[-1])
    return left.join(right, [*keys, *salt_columns]).drop(*salt_columns)


def with_salt(df: DataFrame) -> DataFrame:
    """Add a uniformly distributed `SALT_COLUMN`. Materialize the result before reusing it."""
    row_id_hash = xxhash64(monotonically_increasing_id())
    return df.withColumn(
        SALT_COLUMN, pmod(row_id_hash, lit(_get_shuffle_partitions(df)))
    )


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join materialized `with_salt` output to a uniquely keyed lookup table that grows with it.

    Each `lookup` row is replicated for only the salt values that occur with its key, so every key
    is spread across all tasks. Nothing is sampled or broadcast, and the query plan does not
    depend on the data size.
    """
    salted_lookup = (
        df.select(*keys, SALT_COLUMN).distinct().join(lookup.hint("merge"), list(keys))
    )
    return df.join(salted_lookup.hint("merge"), [*keys, SALT_COLUMN], how)
