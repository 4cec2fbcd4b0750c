"""Top-N rows, latest rows and percentiles per key, without shuffling a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, struct, when

from tillsift.operators.running import (
    sum_before,
    sum_over_group,
    with_running_aggregates,
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the highest-version row per key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*version_cols)).alias("row")
    )
    return latest_df.select(*keys, "row.*")


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so even large groups shuffle few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per key and value, with row counts ``n_below``, ``n_at`` and ``n_in_all``."""
    counts = df.groupBy(*keys, value_col).agg(count("*").alias("n_at"))
    return with_running_aggregates(
        counts,
        keys,
        [value_col],
        n_below=sum_before("n_at"),
        n_in_all=sum_over_group("n_at"),
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`compute_value_ranks` output to the nearest-rank ``percent``th percentile."""
    cumulative_count = col("n_below") + col("n_at")
    return F.min(
        when(cumulative_count * 100 >= col("n_in_all") * percent, col(value_col))
    )
