"""Detect hot keys, which have too many rows for one task, and salt them in joins.

One stuck checkout, marketplace account or placeholder id can make up a third of a table. Adaptive
query execution (AQE) does not handle this reliably: it skips skew optimisation when one side has
just been aggregated on the join key, and it measures compressed size, which underestimates
duplicate rows. These joins therefore sample their keys first and salt the hot ones.

``spark.tillsift.hotKeyRows`` is the row count threshold for a hot key. It only affects how rows are
distributed across tasks and never changes a result.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
)

from tillsift.runtime.scratch import materialize
from tillsift.runtime.sizes import fits_broadcast, is_small, get_source_sizes

HOT_KEY_ROWS_CONF = "spark.tillsift.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
# A hot key gets one salt bucket per sampled row, capped at a few per shuffle partition.
SAMPLED_ROWS_PER_HOT_KEY = 100
SALT_BUCKETS_PER_PARTITION = 4
# Maximum row count for broadcasting a hot key table, which holds just two numbers per row.
BROADCAST_HOT_KEYS = 1_000_000
# Target input size per range partition in a large sort.
SOURCE_BYTES_PER_RANGE = 32 << 20

Keys = str | Sequence[str]


def to_key_list(keys: Keys) -> list[str]:
    """Normalise one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the key columns, if any, as a table of hashes and salt bucket counts."""

    keys: Sequence[str]
    table: DataFrame | None = None

    def __bool__(self) -> bool:
        return self.table is not None

    def with_slices(self, df: DataFrame, name: str) -> DataFrame:
        """Add the salt bucket count for each row's key: 1 unless hot. Null keys can be hot too."""
        hashed_df = df.withColumn("key_hash", xxhash64(*self.keys))
        joined_df = hashed_df.join(
            self.table.toDF("key_hash", name), "key_hash", "left"
        )
        return joined_df.drop("key_hash").fillna({name: 1})

    def part(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with non-hot keys and rows with hot keys."""
        annotated_df = self.with_slices(df, "n_slices")
        is_hot = col("n_slices") > 1
        return annotated_df.filter(~is_hot).drop("n_slices"), annotated_df.filter(
            is_hot
        ).drop("n_slices")


def find_hot_keys(df: DataFrame, keys: Keys) -> HotKeys:
    """Detect hot keys by sampling. Scans the key columns once, or not at all for a small input."""
    keys = to_key_list(keys)
    if is_small(df):
        return HotKeys(keys)
    return _find_hot_keys_in_samples(
        [df], keys, lambda side, fraction: side.sample(fraction, seed=0)
    )[0]


def find_hot_join_keys(left: DataFrame, right: DataFrame, keys: Keys) -> list[HotKeys]:
    """Detect, for each side of a join, the keys with many distinct rows or many joined pairs."""

    def sample_distinct(side: DataFrame, fraction: float) -> DataFrame:
        return side.filter(uniform_hash(*side.columns) < fraction).distinct()

    keys = to_key_list(keys)
    if is_small(left) and is_small(right):
        return [HotKeys(keys)] * 2
    return _find_hot_keys_in_samples([left, right], keys, sample_distinct)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / 2**53


def _find_hot_keys_in_samples(
    sides: Sequence[DataFrame],
    keys: list[str],
    sample_fn: Callable[[DataFrame, float], DataFrame],
) -> list[HotKeys]:
    row_threshold = int(
        sides[0].sparkSession.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS))
    )
    sample_threshold = min(row_threshold, SAMPLED_ROWS_PER_HOT_KEY)
    samples = (
        sample_fn(df, sample_threshold / row_threshold).select(
            xxhash64(*keys), lit(side)
        )
        for side, df in enumerate(sides)
    )
    counts = [
        greatest(count_if(col("side") == side), lit(1)) for side in range(len(sides))
    ]
    hot_key_counts = materialize(
        reduce(DataFrame.union, samples)
        .toDF("key_hash", "side")
        .groupBy("key_hash")
        .agg(array(counts).alias("n"), math.prod(counts, start=lit(1.0)).alias("pairs"))
        .filter(col("pairs") >= sample_threshold),
        "hot-keys",
    )
    max_buckets = lit(SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(sides[0]))
    bucket_counts = [
        least(col("n")[side], max_buckets).cast("int") for side in range(len(sides))
    ]
    hot = []
    for n_buckets, n_keys in zip(
        bucket_counts,
        hot_key_counts.agg(
            *(count_if(n_buckets > 1) for n_buckets in bucket_counts)
        ).first(),
    ):
        table = hot_key_counts.filter(n_buckets > 1).select("key_hash", n_buckets)
        table = broadcast(table) if n_keys <= BROADCAST_HOT_KEYS else table
        hot.append(HotKeys(keys, table if n_keys else None))
    return hot


def _salt_hot_keys(
    df: DataFrame, hot: HotKeys, salt_col: str, *extra_cols: Column
) -> DataFrame:
    """Assign each row of a hot key to one of that key's salt buckets.

    The salt is a hash of the row's values and ``extra_cols``, independent of row order, so a
    retried task sends every row to the same partition.
    """
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return hot.with_slices(df, salt_col).withColumn(
        salt_col, pmod(F.hash(*hashable_cols, *extra_cols), salt_col)
    )


def _replicate_hot_keys(df: DataFrame, hot: HotKeys, salt_col: str) -> DataFrame:
    """Replicate each hot key's rows once per salt bucket."""
    salt_values = explode(sequence(lit(0), col(salt_col) - 1))
    return hot.with_slices(df, salt_col).withColumn(salt_col, salt_values)


def _require_same_types(left: DataFrame, right: DataFrame, keys: list[str]) -> None:
    """Raise if join key types differ, since equal values need the same type to hash equally."""
    for key in keys:
        dtypes = {side.schema[key].dataType.simpleString() for side in (left, right)}
        if len(dtypes) > 1:
            raise TypeError(
                f"Join key {key} has different types: {' and '.join(sorted(dtypes))}."
            )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Keys,
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The lookup is broadcast if its
    measured size allows; otherwise hot keys are salted. If ``df`` is expensive to compute, pass
    the ``hot`` keys of its source table.
    """
    keys = to_key_list(keys)
    _require_same_types(df, lookup_df, keys)
    if not is_small(df) and fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), keys, how)
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return df.join(lookup_df, keys, how)
    # Salting by input partition splits exact duplicates into groups no larger than one task's input.
    salted_df = _salt_hot_keys(df, hot, "salt", spark_partition_id())
    return salted_df.join(
        _replicate_hot_keys(lookup_df, hot, "salt"), [*keys, "salt"], how
    ).drop("salt")


def join_distinct(
    left: DataFrame, right: DataFrame, hot_left: HotKeys, hot_right: HotKeys
) -> DataFrame:
    """Inner join two deduplicated DataFrames, salting the keys from :func:`find_hot_join_keys`."""
    keys, salt_cols = list(hot_left.keys), []
    _require_same_types(left, right, keys)
    if hot_left:
        left = _salt_hot_keys(left, hot_left, "left_salt")
        right = _replicate_hot_keys(right, hot_left, "left_salt")
        salt_cols.append("left_salt")
    if hot_right:
        left = _replicate_hot_keys(left, hot_right, "right_salt")
        right = _salt_hot_keys(right, hot_right, "right_salt")
        salt_cols.append("right_salt")
    return left.join(right, keys + salt_cols).drop(*salt_cols)


def sort_balanced(df: DataFrame, *order: Column | str, fan_out: int = 1) -> DataFrame:
    """Sort globally into balanced partitions, breaking ties by input partition id.

    The partition count scales with source size times ``fan_out``, the maximum rows per source row.
    """
    tagged_df = df.withColumn("origin", spark_partition_id())
    order = (*order, "origin")
    if not is_small(df):
        # An explicit partition count stops AQE from coalescing partitions of duplicate rows again.
        n_cores = df.sparkSession.sparkContext.defaultParallelism
        target_partitions = max(
            n_cores, fan_out * sum(get_source_sizes(df)) // SOURCE_BYTES_PER_RANGE
        )
        tagged_df = tagged_df.repartitionByRange(
            min(target_partitions, get_shuffle_partitions(df)), *order
        )
    return tagged_df.orderBy(*order).drop("origin")
