"""Sketch-based estimates for metrics that would need a full shuffle to compute exactly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
)

from tillsift.functions.money import is_finite, order_total
from tillsift.functions.periods import REPORT_YEAR, month_label, month_index
from tillsift.operators.filters import filter_not_null
from tillsift.plans.reporting.report import (
    filter_by_creation_year,
    filter_wrongly_declined_orders,
)
from tillsift.runtime.scratch import new_scratch_path
from tillsift.sources.tables import read_sales, replace_table

# 2^14 HyperLogLog registers take at most 16 kB, and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
PERCENTILES = (25, 50, 75, 90, 99)
# The relative rank error of a quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def sketch_customers(orders: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Build a HyperLogLog sketch of wrongly declined customers for each state and month."""
    valid_orders = filter_not_null(
        filter_by_creation_year(orders, year), "id_cliente"
    ).select(
        "id_pedido", "id_cliente", "uf", month_index("data_criacao").alias("month")
    )
    return (
        filter_wrongly_declined_orders(valid_orders, payments)
        .groupBy("uf", "month")
        .agg(hll_sketch_agg("id_cliente", HLL_LG_CONFIG_K).alias("customers"))
        .select("uf", month_label(col("month")).alias("order_month"), "customers")
    )


def count_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers by state and month, by each, and overall."""
    grains = lit(["uf_month", "uf", "month", "all"])
    return (
        sketches.cube("uf", "order_month")
        .agg(
            get(grains, grouping_id().cast("int")).alias("grain"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("n_customers"),
        )
        .select("grain", "uf", "order_month", "n_customers")
    )


def estimate_value_quantiles(
    orders: DataFrame,
    payments: DataFrame,
    year: int,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate quantiles of finite, wrongly declined order totals by state (no interpolation)."""
    order_totals = (
        filter_by_creation_year(orders, year)
        .select("id_pedido", "uf", order_total().alias("total"))
        .filter(is_finite(col("total")))
    )
    fractions = [percentile / 100 for percentile in percentiles]
    state_stats = (
        filter_wrongly_declined_orders(order_totals, payments)
        .groupBy("uf")
        .agg(
            count("*").alias("n_orders"),
            percentile_approx("total", fractions, PERCENTILE_ACCURACY).alias(
                "estimate"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
    )
    quantiles = state_stats.select(
        "uf", "n_orders", inline(arrays_zip("pct", "estimate"))
    )
    return quantiles.select("uf", "pct", "n_orders", "estimate")


def approx_affected_customers(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    store: str | None = None,
) -> DataFrame:
    """Estimate the number of wrongly declined customers by state and month from stored sketches."""
    sketches = sketch_customers(*read_sales(spark, data_dir), year)
    return count_customers(
        replace_table(sketches, store or new_scratch_path(spark, "sketches"))
    )


def approx_declined_value_quantiles(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Estimate the median and other quantiles of wrongly declined order totals in each state."""
    return estimate_value_quantiles(*read_sales(spark, data_dir), year)
