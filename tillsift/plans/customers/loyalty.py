"""Measure whether falsely declined customers order again."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, count, count_if, struct, when

from tillsift.functions.aggregates import any_true
from tillsift.functions.outcomes import is_false_decline
from tillsift.functions.periods import (
    DAY,
    HOUR,
    elapsed_micros,
    month_label,
    month_index,
)
from tillsift.operators.filters import filter_not_null
from tillsift.operators.running import max_before, with_running_aggregates
from tillsift.operators.skew import HotKeys, find_hot_keys, join_lookup
from tillsift.sources.tables import read_sales

REORDER_GAP = 48 * HOUR
RETURN_PERIOD = 90 * DAY


def _with_payment_outcome(
    df: DataFrame, payments: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add each order's payment outcome: ``approved``, ``lost``, ``recovered`` or ``other``."""
    outcomes = (
        payments.filter(is_false_decline() | col("status"))
        .groupBy("id_pedido")
        .agg(
            when(bool_and("status"), "approved")
            .when(bool_or("status"), "recovered")
            .otherwise("lost")
            .alias("experience")
        )
    )
    return join_lookup(df, outcomes, "id_pedido", "left", hot).fillna(
        {"experience": "other"}
    )


def find_reorder_chains(
    orders: DataFrame, payments: DataFrame, max_gap: int = REORDER_GAP
) -> DataFrame:
    """Return one row per chain of a lost order and its reorders, by customer and product.

    An order is lost if it was falsely declined and never approved. The next order extends the chain
    if placed within ``max_gap`` microseconds of a lost one. A chain is ``recovered`` if its last
    order was paid.
    """
    keys = ["id_cliente", "produto"]
    sort_cols = ["ordered_at", "id_pedido"]
    valid_orders = filter_not_null(orders, *keys, "id_pedido", "data_criacao")
    # Group after the join to reuse its partitioning by order id.
    order_outcomes = (
        _with_payment_outcome(
            valid_orders.select(*keys, "id_pedido", "data_criacao"), payments
        )
        .groupBy(*keys, "id_pedido", "experience")
        .agg(F.min("data_criacao").alias("ordered_at"))
    )

    current_order = struct(*sort_cols, "experience")
    is_reorder = (col("previous.experience") == "lost") & (
        elapsed_micros("previous.ordered_at", "ordered_at") <= max_gap
    )
    # Only lost orders and their reorders can be part of a chain.
    chain_candidates = (
        with_running_aggregates(
            order_outcomes, keys, sort_cols, previous=max_before(current_order)
        )
        .select(
            *keys,
            *sort_cols,
            "experience",
            is_reorder.eqNullSafe(True).alias("continues"),
        )
        .filter(col("continues") | (col("experience") == "lost"))
    )
    chain_start = max_before(when(~col("continues"), struct(*sort_cols)))
    return (
        with_running_aggregates(chain_candidates, keys, sort_cols, start=chain_start)
        .filter("continues")
        .groupBy(
            *keys,
            col("start.id_pedido").alias("first_order_id"),
            col("start.ordered_at").alias("started_at"),
        )
        .agg(
            F.max("ordered_at").alias("ended_at"),
            (count("*") + 1).alias("n_orders"),
            F.max(current_order)
            .experience.isin("approved", "recovered")
            .alias("recovered"),
        )
    )


def compute_return_rates(
    orders: DataFrame, payments: DataFrame, period: int = RETURN_PERIOD
) -> DataFrame:
    """Compute the share of new customers who place another order within ``period`` microseconds.

    Customers are grouped into cohorts by the UTC month and payment outcome of their first order.
    """
    valid_orders = filter_not_null(
        orders, "id_cliente", "id_pedido", "data_criacao"
    ).select("id_cliente", "data_criacao", "id_pedido")
    first_orders = valid_orders.groupBy("id_cliente").agg(
        F.min(struct("data_criacao", "id_pedido")).alias("first")
    )
    is_repeat_order = (col("id_pedido") != col("first.id_pedido")) & elapsed_micros(
        "first.data_criacao", "data_criacao"
    ).between(1, period)
    customers = (
        join_lookup(valid_orders, first_orders, "id_cliente")
        .groupBy("id_cliente", "first")
        .agg(any_true(is_repeat_order).alias("returned"))
        .select("id_cliente", "first.*", "returned")
    )
    cohorts = (
        _with_payment_outcome(
            customers, payments, find_hot_keys(valid_orders, "id_pedido")
        )
        .groupBy(month_index("data_criacao").alias("cohort_month"), "experience")
        .agg(count("*").alias("n_customers"), count_if("returned").alias("n_returned"))
    )
    return cohorts.withColumns(
        {
            "cohort_month": month_label(col("cohort_month")),
            "return_rate": col("n_returned") / col("n_customers"),
        }
    )


def reorder_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link falsely declined orders to reorders of the same product and flag recovered sales."""
    return find_reorder_chains(*read_sales(spark, data_dir))


def customer_return_after_decline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often new customers return, by the payment outcome of their first order."""
    return compute_return_rates(*read_sales(spark, data_dir))
