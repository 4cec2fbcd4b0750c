"""Payment settlement metrics: reconciliation, daily open orders and payment delays."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lead,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from tillsift.functions.money import cents, order_total
from tillsift.functions.periods import (
    REPORT_YEAR,
    SECOND,
    elapsed_micros,
    utc_date,
    year_start,
)
from tillsift.operators.filters import filter_not_null
from tillsift.operators.ranking import exact_percentile, compute_value_ranks
from tillsift.operators.skew import join_lookup
from tillsift.sources.tables import read_sales

TOLERANCE_CENTS = 1
DELAY_PERCENTILES = (50, 90, 99)


def reconcile(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Reconcile each order id's amount due (its maximum total) with its distinct approved payments."""
    due = cents(order_total()).alias("due")
    amounts_due = orders.select("id_pedido", lit(True).alias("ordered"), due)
    approval = struct("forma_pagamento", "valor_pagamento", "data_processamento")
    amounts_paid = (
        payments.select("id_pedido", when(col("status"), approval).alias("approval"))
        .distinct()
        .withColumn("paid", cents(col("approval.valor_pagamento")))
    )
    # Union and group instead of a full outer join, to get partial aggregation before the shuffle.
    balances = (
        filter_not_null(
            amounts_due.unionByName(amounts_paid, allowMissingColumns=True), "id_pedido"
        )
        .groupBy("id_pedido")
        .agg(
            count("ordered").alias("n_orders"),
            F.max("due").alias("due_cents"),
            coalesce(F.sum("paid"), lit(0)).alias("paid_cents"),
            count("approval").alias("n_approved"),
        )
    )
    diff_cents = col("paid_cents") - col("due_cents")
    settlement = (
        when(col("n_orders") == 0, "no_order")
        .when(col("n_approved") == 0, "unpaid")
        .when(col("due_cents").isNull(), "no_total")
        .when(F.abs(diff_cents) <= TOLERANCE_CENTS, "paid")
        .when(diff_cents < 0, "underpaid")
        .otherwise("overpaid")
    )
    return balances.withColumn("settlement", settlement).drop("n_orders")


def count_open_orders(orders: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Return the count and value in cents of unpaid order rows at the end of each UTC day of ``year``.

    Orders from earlier years are included. Each order adds a positive delta to its state on its
    creation date and a negative one when first paid. The running sum of these deltas covers at most
    366 rows per state.
    """
    first_day = lit(date(year, 1, 1))
    end_day = lit(date(year + 1, 1, 1))
    year_end = year_start(year + 1)
    first_payments = (
        payments.filter(col("status") & (col("data_processamento") < year_end))
        .groupBy("id_pedido")
        .agg(utc_date(F.min("data_processamento")).alias("paid_on"))
    )
    created_orders = orders.filter(col("data_criacao") < year_end).select(
        "id_pedido",
        "uf",
        order_total().alias("total"),
        greatest(utc_date("data_criacao"), first_day).alias("opens_on"),
    )
    closes_on = coalesce("paid_on", end_day)
    events = stack(lit(2), "opens_on", lit(1), closes_on, lit(-1)).alias("day", "sign")
    daily_deltas = (
        join_lookup(created_orders, first_payments, "id_pedido", "left")
        .filter(col("opens_on") < closes_on)
        .select("uf", coalesce(cents(col("total")), lit(0)).alias("cents"), events)
        .groupBy("uf", "day")
        .agg(F.sum("sign").alias("n"), F.sum(col("sign") * col("cents")).alias("cents"))
    )
    state_window = Window.partitionBy("uf").orderBy("day")
    running_totals = daily_deltas.select(
        "uf",
        "day",
        date_sub(lead("day").over(state_window), 1).alias("last_day"),
        F.sum("n").over(state_window).alias("n_open"),
        F.sum("cents").over(state_window).alias("open_cents"),
    )
    return running_totals.filter(col("n_open") > 0).select(
        explode(sequence("day", "last_day")).alias("as_of_date"),
        "uf",
        "n_open",
        "open_cents",
    )


def compute_delay_percentiles(
    orders: DataFrame,
    payments: DataFrame,
    percentiles: Sequence[int] = DELAY_PERCENTILES,
) -> DataFrame:
    """Compute exact percentiles of the delay in seconds from an id's first order row to each payment.

    Percentiles are not interpolated, and negative delays are included.
    """
    creation_times = orders.groupBy("id_pedido").agg(
        F.min("data_criacao").alias("created_at")
    )
    group_cols = ["forma_pagamento", "status"]
    processed_payments = filter_not_null(
        payments, "id_pedido", "data_processamento"
    ).select("id_pedido", *group_cols, "data_processamento")
    delays = join_lookup(
        processed_payments, filter_not_null(creation_times, "created_at"), "id_pedido"
    ).withColumn("delay", elapsed_micros("created_at", "data_processamento"))
    return (
        compute_value_ranks(delays, group_cols, "delay")
        .groupBy(*group_cols)
        .agg(
            F.sum("n_at").alias("n_payments"),
            F.sum(when(col("delay") < 0, col("n_at")).otherwise(0)).alias("n_negative"),
            *(
                (exact_percentile("delay", p) / SECOND).alias(f"p{p}_seconds")
                for p in percentiles
            ),
        )
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify orders as paid, unpaid, underpaid or overpaid, and flag payments with no order."""
    return reconcile(*read_sales(spark, data_dir))


def open_orders_daily(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count orders still awaiting an approved payment at the end of each day, by state."""
    return count_open_orders(*read_sales(spark, data_dir), year)


def payment_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the order-to-payment delay, by payment method and status."""
    return compute_delay_percentiles(*read_sales(spark, data_dir))
