"""Match approved payments that have no order id to their most likely unpaid orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    least,
    lit,
    stack,
    struct,
    when,
)

from tillsift.functions.aggregates import any_true
from tillsift.functions.money import cents, order_total
from tillsift.functions.outcomes import is_false_decline
from tillsift.functions.periods import HOUR, add_micros
from tillsift.operators.filters import filter_not_null
from tillsift.operators.running import (
    max_before,
    min_after,
    sum_before,
    with_running_aggregates,
)
from tillsift.operators.skew import join_lookup
from tillsift.sources.tables import read_sales

MATCHING_PERIOD = 72 * HOUR
PAYMENT_KEY = ["forma_pagamento", "valor_pagamento", "data_processamento"]


def match_unidentified(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the candidate order count and best match for each distinct unidentified payment.

    A candidate is an order with no approved payment and the same total in cents, created at most
    72 hours before the payment. The best match is the latest candidate, with ties broken by the
    smallest id; ``wrongly_declined`` flags whether it had a false decline. Payments without a
    timestamp or a positive amount are excluded.

    Candidates are counted with a running sum per amount rather than joined to the payments, which
    avoids join fan-out on common amounts.
    """
    is_unidentified = (
        isnull("id_pedido") & col("status") & isnotnull("data_processamento")
    )
    unidentified = (
        payments.filter(is_unidentified)
        .select(*PAYMENT_KEY, cents(col("valor_pagamento")).alias("cents"))
        .filter(col("cents") > 0)
        .distinct()
        .withColumn("at", col("data_processamento"))
    )
    timeline = with_running_aggregates(
        _compute_candidate_deltas(orders, payments).unionByName(
            unidentified, allowMissingColumns=True
        ),
        "cents",
        ["at", isnull("change")],
        n_candidates=sum_before("change"),
        latest=max_before(when(isnotnull("newcomer"), struct("at", "newcomer"))),
    )
    best_match = when(col("n_candidates") > 0, col("latest.newcomer"))
    return timeline.filter(isnull("change")).select(
        *PAYMENT_KEY,
        "n_candidates",
        best_match.id_pedido.alias("likely_order_id"),
        best_match.wrongly_declined.eqNullSafe(True).alias("wrongly_declined"),
    )


def _compute_candidate_deltas(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the candidate count ``change`` and lowest-id new candidate per amount and timestamp."""
    outcomes = filter_not_null(payments, "id_pedido").groupBy("id_pedido")
    outcomes = outcomes.agg(
        any_true(col("status")).alias("is_paid"),
        any_true(is_false_decline()).alias("wrongly_declined"),
    )
    order_amounts = filter_not_null(orders, "id_pedido", "data_criacao").select(
        "id_pedido", "data_criacao", cents(order_total()).alias("cents")
    )
    orders_with_outcomes = join_lookup(
        order_amounts.filter(col("cents") > 0), outcomes, "id_pedido", "left"
    )
    # Cap each interval at the next row with the same id and amount to avoid double counting.
    intervals = with_running_aggregates(
        orders_with_outcomes.filter(~col("is_paid").eqNullSafe(True)),
        ["cents", "id_pedido"],
        ["data_criacao"],
        distinct=True,
        next_created=min_after("data_criacao"),
    )
    interval_end = least(
        "next_created", add_micros("data_criacao", MATCHING_PERIOD + 1)
    )
    candidate = struct("id_pedido", "wrongly_declined")
    events = stack(
        lit(2), "data_criacao", lit(1), candidate, interval_end, lit(-1), lit(None)
    )
    return (
        intervals.select("cents", events.alias("at", "change", "newcomer"))
        .groupBy("cents", "at")
        .agg(F.sum("change").alias("change"), F.min("newcomer").alias("newcomer"))
    )


def unidentified_payment_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match approved payments without an order id to unpaid orders, by amount and time."""
    return match_unidentified(*read_sales(spark, data_dir))
