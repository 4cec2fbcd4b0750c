"""Assign row numbers in the existing row order, without another sort.

Add :func:`position_columns` and materialize the result, since recomputing it could change the
positions. Then number all or some of the rows with :func:`with_row_number`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillsift.operators.skew import join_lookup
from tillsift.runtime.scratch import materialize_if_large

POSITION_COLS = ("block", "position")


def position_columns(block: Column | None = None) -> list[Column]:
    """Return the ``block`` and ``position`` columns that record each row's current position.

    A block is a contiguous range of rows within one partition, by default the whole partition.
    Block values must increase with row order.
    """
    block = spark_partition_id() if block is None else block
    return [block.alias("block"), monotonically_increasing_id().alias("position")]


def with_row_number(
    df: DataFrame, among: DataFrame, **keys_by_column: Sequence[str]
) -> DataFrame:
    """Replace the position columns with 1-based row numbers within the materialized ``among``.

    Each keyword names an output column and lists its partition keys, empty for a global row
    number. Rows with the same key must be contiguous within each block.
    """
    for output_col, keys in keys_by_column.items():
        join_key = struct(*keys, "block").alias("piece")
        block_stats = among.groupBy(*keys, "block").agg(
            count("*").alias("size"), F.max("position").alias("last")
        )
        # This window runs over one summary row per block, not the full data.
        last_row_number = F.sum("size").over(Window.partitionBy(*keys).orderBy("block"))
        offsets = block_stats.select(
            join_key, (last_row_number - col("last")).alias("shift")
        )
        df = (
            join_lookup(
                df.select("*", join_key),
                materialize_if_large(offsets, "shifts"),
                "piece",
            )
            .withColumn(output_col, col("position") + col("shift"))
            .drop("piece", "shift")
        )
    return df.drop(*POSITION_COLS)
