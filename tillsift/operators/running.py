"""Running aggregates over ordered groups of any size.

A Spark window sends each group to one task, so only non-skewed groups use a plain window. Hot
groups are range-partitioned into ordered blocks; each block is windowed independently and then
combined with the totals of the other blocks in its frame. Row numbers, cumulative sums, lag and
as-of joins can all be expressed as such aggregates.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from tillsift.operators.skew import (
    HotKeys,
    Keys,
    find_hot_keys,
    to_key_list,
    get_shuffle_partitions,
    sort_balanced,
)
from tillsift.runtime.scratch import materialize, materialize_if_large

Order = Sequence[Column | str]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` over a group's preceding rows, following rows or all rows.

    ``combine`` merges the result within a block with the same aggregate over the block totals.
    """

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]
    over: Literal["before", "after", "all"] = "before"
    if_empty: int | None = None


def sum_before(value: Column | str) -> RunningAggregate:
    """Sum over preceding rows, or 0 if there are none."""
    return RunningAggregate(value, F.sum, operator.add, if_empty=0)


def sum_over_group(value: Column | str) -> RunningAggregate:
    """Sum over all rows in the group."""
    return RunningAggregate(
        value, F.sum, lambda block_total, group_total: group_total, over="all"
    )


def min_before(value: Column | str) -> RunningAggregate:
    """Minimum over preceding rows. A struct led by the sort key gives the first row."""
    return RunningAggregate(value, F.min, least)


def max_before(value: Column | str) -> RunningAggregate:
    """Maximum over preceding rows. A struct led by the sort key gives the previous non-null row."""
    return RunningAggregate(value, F.max, greatest)


def min_after(value: Column | str) -> RunningAggregate:
    """Minimum over following rows. A struct led by the sort key gives the next non-null row."""
    return RunningAggregate(value, F.min, least, over="after")


def with_running_aggregates(
    df: DataFrame,
    keys: Keys,
    order: Order,
    hot: HotKeys | None = None,
    distinct: bool = False,
    fan_out: int = 1,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column for each named aggregate, partitioned by ``keys`` in ascending ``order``.

    Nulls form groups and sort first; ties are ordered arbitrarily. Without keys, the whole table is
    one group. Pass the source table's ``hot`` keys to avoid materializing ``df`` to detect them.
    With ``distinct``, rows are deduplicated first. If each source row yields up to ``fan_out``
    rows, hot groups are split into ``fan_out`` times as many blocks.
    """
    keys = to_key_list(keys)

    def aggregate_unskewed(subset_df: DataFrame) -> DataFrame:
        # Once rows are partitioned by key, deduplicating them needs no extra shuffle.
        subset_df = subset_df.repartition(*keys).distinct() if distinct else subset_df
        return _aggregate_over_windows(subset_df, keys, order, aggregates)

    def aggregate_skewed(subset_df: DataFrame) -> DataFrame:
        return _aggregate_in_blocks(
            subset_df.distinct() if distinct else subset_df,
            keys,
            order,
            aggregates,
            fan_out,
        )

    if not keys:
        return aggregate_skewed(df)
    if hot is None:
        df = materialize_if_large(df, "ordered")
        hot = find_hot_keys(df, keys)
    if not hot:
        return aggregate_unskewed(df)
    unskewed_df, skewed_df = hot.part(df)
    return aggregate_unskewed(unskewed_df).unionByName(aggregate_skewed(skewed_df))


def _aggregate_over_windows(
    df: DataFrame,
    keys: list[str],
    order: Order,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    def build_window_expr(spec: RunningAggregate) -> Column:
        # Spark recomputes a shrinking frame for every row, so run "after" as a reversed "before".
        direction = desc if spec.over == "after" else asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        frame_end = Window.unboundedFollowing if spec.over == "all" else -1
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return coalesce(spec.aggregate(spec.value).over(frame), lit(spec.if_empty))

    return df.withColumns(
        {name: build_window_expr(spec) for name, spec in aggregates.items()}
    )


def _aggregate_in_blocks(
    df: DataFrame,
    keys: list[str],
    order: Order,
    aggregates: dict[str, RunningAggregate],
    fan_out: int,
) -> DataFrame:
    sorted_df = sort_balanced(df, *keys, *order, fan_out=fan_out)
    # Range bounds are sampled, so materialize the blocks to keep them identical for both consumers.
    blocks = materialize(sorted_df.withColumn("block", spark_partition_id()), "blocks")
    join_key = struct(*keys, "block").alias("piece")

    block_totals = blocks.groupBy(*keys, "block").agg(
        *(spec.aggregate(spec.value).alias(name) for name, spec in aggregates.items())
    )
    cross_block_aggregates = {
        name: replace(spec, value=name) for name, spec in aggregates.items()
    }
    cross_block_df = _aggregate_over_windows(
        block_totals, keys, ["block"], cross_block_aggregates
    ).select(join_key, struct(*aggregates).alias("carried"))

    # A hot key's rows compress so well that AQE would otherwise coalesce its blocks again.
    repartitioned_df = blocks.repartitionById(get_shuffle_partitions(df), "block")
    within_block_df = _aggregate_over_windows(
        repartitioned_df, [*keys, "block"], order, aggregates
    )
    # Groups span consecutive blocks, so this broadcasts at most a row per partition and per hot key.
    joined_df = within_block_df.select("*", join_key).join(
        broadcast(cross_block_df), "piece"
    )
    return joined_df.select(
        *df.columns,
        *(
            spec.combine(col(name), col("carried")[name]).alias(name)
            for name, spec in aggregates.items()
        ),
    )
