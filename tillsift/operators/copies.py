"""Join and sort deduplicated rows with a copy count, then explode the copies as the last step.

A stuck order with m duplicate rows and n duplicate payments joins to m times n identical pairs.
With a copy count, they pass through every shuffle as a single row. Only the last step generates
the copies, distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    struct,
    when,
)

from tillsift.operators.filters import filter_not_null
from tillsift.operators.skew import (
    Keys,
    find_hot_join_keys,
    join_distinct,
    to_key_list,
    get_shuffle_partitions,
    uniform_hash,
)
from tillsift.runtime.scratch import materialize

COPY_COUNT_COL = "n_copies"
COPY_NO_COL = "copy_no"

# Maximum array length when exploding copies. Smaller counts are not worth splitting across tasks.
COPIES_PER_CHUNK = 4_096
# Sorted output has one partition per core, or one per this many rows if that gives more.
TARGET_ROWS_PER_PARTITION = 1_000_000
SAMPLED_ROWS_PER_PARTITION = 100


def counted(rows: DataFrame) -> DataFrame:
    """Deduplicate rows and count them in ``n_copies``, summing that column if it already exists."""
    value_cols = [name for name in rows.columns if name != COPY_COUNT_COL]
    copy_count = F.sum(COPY_COUNT_COL) if COPY_COUNT_COL in rows.columns else count("*")
    # Grouping normalizes -0.0 to 0.0, so group by the sign separately and restore it afterwards.
    float_cols = [name for name, dtype in rows.dtypes if dtype in ("float", "double")]
    negative_zero_flags = {
        f"{name}_sign": (col(name) == 0) & (F.pow(name, -1) < 0) for name in float_cols
    }
    signed_cols = {
        name: when(col(flag_col), -col(name)).otherwise(col(name)).alias(name)
        for name, flag_col in zip(float_cols, negative_zero_flags)
    }
    grouped_df = (
        rows.withColumns(negative_zero_flags)
        .groupBy(*value_cols, *negative_zero_flags)
        .agg(copy_count.alias(COPY_COUNT_COL))
    )
    return grouped_df.select(
        *(signed_cols.get(name, name) for name in value_cols), COPY_COUNT_COL
    )


def join_with_counts(left: DataFrame, right: DataFrame, keys: Keys) -> DataFrame:
    """Inner join into distinct pairs with copy counts, handling hot keys on one or both sides."""
    left = filter_not_null(left, *to_key_list(keys))
    right = filter_not_null(right, *to_key_list(keys))
    hot_keys = find_hot_join_keys(
        left.drop(COPY_COUNT_COL), right.drop(COPY_COUNT_COL), keys
    )
    joined_df = join_distinct(
        counted(left).withColumnRenamed(COPY_COUNT_COL, "n_left"),
        counted(right),
        *hot_keys,
    )
    return joined_df.withColumn(
        COPY_COUNT_COL, col("n_left") * col(COPY_COUNT_COL)
    ).drop("n_left")


def explode_copies(rows: DataFrame) -> DataFrame:
    """Explode counted rows into unordered copies, splitting large counts across partitions."""
    n_partitions = get_shuffle_partitions(rows)
    first_partition = pmod(F.hash(*rows.columns), n_partitions)
    n_splits = least(ceil(col(COPY_COUNT_COL) / COPIES_PER_CHUNK), lit(n_partitions))
    return _explode_copy_ranges(
        _distribute_copies(
            rows, first_partition, first_partition + n_splits, n_partitions
        )
    ).drop(COPY_NO_COL)


def explode_copies_sorted(rows: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
    """Explode counted rows into globally sorted copies, in partitions of roughly equal size.

    Spark's built-in sort would balance the counted rows and leave all copies of a row in a single
    task. The range bounds therefore come from a sample weighted by copy count.
    """
    rows = materialize(rows, "counted")
    n_copies = _count_copies(rows)
    n_partitions = _choose_sort_partition_count(rows, n_copies)
    sort_key = struct(*sort_cols).alias("row")
    range_bounds = _compute_range_bounds(
        rows.select(sort_key, COPY_COUNT_COL), n_copies, n_partitions
    ).scalar()

    search_df = rows.select(
        "*", sort_key, range_bounds.alias("marks"), lit(0).alias("passed")
    )
    for bit in reversed(range(n_partitions.bit_length())):
        search_step_sql = f"if(get(marks, passed + {2**bit - 1}).row < row, passed + {2**bit}, passed)"
        search_df = search_df.withColumn("passed", expr(search_step_sql))
    # A row that is not a range bound goes entirely to the partition where the next bound starts,
    # or to the last partition if there is no next bound.
    bound_sql = "get(marks, passed)"
    partition_id_sql = f"coalesce(floor({bound_sql}.start), {n_partitions - 1})"
    start = expr(f"if({bound_sql}.row = row, {bound_sql}.start, {partition_id_sql})")
    stop = expr(f"if({bound_sql}.row = row, {bound_sql}.stop, {partition_id_sql} + 1)")
    copy_ranges_df = _distribute_copies(search_df, start, stop, n_partitions).drop(
        "row", "marks", "passed"
    )
    return _explode_copy_ranges(copy_ranges_df.sortWithinPartitions(*sort_cols)).drop(
        COPY_NO_COL
    )


def explode_copies_at_offsets(
    rows: DataFrame, offset_col: str, all_rows: DataFrame
) -> DataFrame:
    """Explode rows with known offsets in the counted ``all_rows``, numbered by ``copy_no``."""
    n_copies = _count_copies(all_rows)
    n_partitions = _choose_sort_partition_count(rows, n_copies)
    start, stop = (
        (col(offset_col) + n) / n_copies * n_partitions
        for n in (0, col(COPY_COUNT_COL))
    )
    return _explode_copy_ranges(
        _distribute_copies(rows, start, stop, n_partitions).sortWithinPartitions(
            offset_col
        )
    )


def _count_copies(rows: DataFrame) -> int:
    return rows.agg(F.sum(COPY_COUNT_COL)).first()[0] or 1


def _choose_sort_partition_count(rows: DataFrame, n_copies: int) -> int:
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return min(
        max(n_cores, n_copies // TARGET_ROWS_PER_PARTITION),
        get_shuffle_partitions(rows),
    )


def _compute_range_bounds(
    rows: DataFrame, n_copies: int, n_partitions: int
) -> DataFrame:
    """Return one sorted array of partition upper bounds (``row``) and their partition ranges."""
    sample_interval = -(-n_copies // (SAMPLED_ROWS_PER_PARTITION * n_partitions))
    weight = greatest(COPY_COUNT_COL, lit(sample_interval)).alias("weight")
    sample_df = rows.filter(
        uniform_hash("row") * sample_interval < col(COPY_COUNT_COL)
    ).select("row", weight)
    # These unpartitioned windows run only on the sample.
    cumulative_weight_sql = "sum(weight) OVER (ORDER BY row ROWS UNBOUNDED PRECEDING)"
    total_weight_sql = "sum(weight) OVER ()"
    partition_ranges_df = sample_df.selectExpr(
        "row",
        f"({cumulative_weight_sql} - weight) / {total_weight_sql} * {n_partitions} AS start",
        f"{cumulative_weight_sql} / {total_weight_sql} * {n_partitions} AS stop",
    )
    bounds_df = partition_ranges_df.filter("floor(start) < floor(stop)")
    return bounds_df.selectExpr("sort_array(collect_list(struct(row, start, stop)))")


def _distribute_copies(
    rows: DataFrame, start: Column, stop: Column, n_partitions: int
) -> DataFrame:
    """Split each row's copies evenly over a range of partition IDs and repartition by those IDs."""

    def build_copy_offset_sql(boundary_sql: str) -> str:
        return f"floor({COPY_COUNT_COL} * least(greatest(({boundary_sql} - start) / (stop - start), 0), 1))"

    return (
        rows.withColumns({"start": start, "stop": stop})
        .selectExpr("*", "explode(sequence(int(start), int(ceil(stop)) - 1)) AS part")
        .selectExpr(
            f"* EXCEPT ({COPY_COUNT_COL}, start, stop)",
            f"{build_copy_offset_sql('part')} AS first_copy",
            f"{build_copy_offset_sql('part + 1')} - 1 AS last_copy",
        )
        .filter("first_copy <= last_copy")
        .repartitionById(n_partitions, "part")
        .drop("part")
    )


def _explode_copy_ranges(copy_ranges_df: DataFrame) -> DataFrame:
    chunks_df = copy_ranges_df.selectExpr(
        "*", f"explode(sequence(first_copy, last_copy, {COPIES_PER_CHUNK})) AS run"
    )
    return chunks_df.selectExpr(
        "* EXCEPT (first_copy, last_copy, run)",
        f"explode(sequence(run, least(run + {COPIES_PER_CHUNK - 1}, last_copy))) AS {COPY_NO_COL}",
    )
