"""Analyses of each order's sequence of payment attempts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lead,
    least,
    lit,
    nvl2,
    struct,
    when,
)

from tillsift.functions.aggregates import sum_columns
from tillsift.functions.money import is_positive
from tillsift.functions.outcomes import is_false_decline
from tillsift.functions.periods import MINUTE, SECOND, elapsed_micros
from tillsift.operators.filters import filter_not_null
from tillsift.operators.running import (
    RunningAggregate,
    max_before,
    min_after,
    min_before,
    sum_before,
    with_running_aggregates,
)
from tillsift.operators.skew import find_hot_keys
from tillsift.sources.tables import read_table

# Declines sort before approvals with the same timestamp.
ATTEMPT_ORDER = ("data_processamento", "status", "forma_pagamento")
MAX_ATTEMPT_NO = 10
DOUBLE_CHARGE_GAP = 10 * MINUTE


def _sequence_attempts(
    payments: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates to each order's distinct attempts with non-null time and status."""
    valid_payments = filter_not_null(
        payments, "id_pedido", "data_processamento", "status"
    )
    attempts = valid_payments.select("id_pedido", *ATTEMPT_ORDER)
    hot_keys = find_hot_keys(attempts, "id_pedido")
    return with_running_aggregates(
        attempts, "id_pedido", ATTEMPT_ORDER, hot_keys, distinct=True, **aggregates
    )


def match_next_approval(payments: DataFrame) -> DataFrame:
    """Match each timestamped false decline to its order's first approval at or after it, if any."""
    events = (
        filter_not_null(payments, "id_pedido", "data_processamento")
        .filter(is_false_decline() | col("status"))
        .select("id_pedido", *ATTEMPT_ORDER)
    )
    next_approval = min_after(when(col("status"), struct(*ATTEMPT_ORDER)))
    hot_keys = find_hot_keys(events, "id_pedido")
    return (
        with_running_aggregates(
            events, "id_pedido", ATTEMPT_ORDER, hot_keys, approval=next_approval
        )
        .filter(~col("status"))
        .select(
            "id_pedido",
            col("data_processamento").alias("declined_at"),
            col("forma_pagamento").alias("declined_method"),
            col("approval.data_processamento").alias("approved_at"),
            col("approval.forma_pagamento").alias("approved_method"),
        )
        .withColumn(
            "wait_seconds", elapsed_micros("declined_at", "approved_at") / SECOND
        )
    )


def count_method_switches(payments: DataFrame) -> DataFrame:
    """Count the attempts that directly follow a decline, by declined method and retry method."""
    return (
        _sequence_attempts(payments, previous=max_before(struct(*ATTEMPT_ORDER)))
        .filter(~col("previous.status"))
        .groupBy(
            col("previous.forma_pagamento").alias("from_method"),
            col("forma_pagamento").alias("to_method"),
        )
        .agg(count("*").alias("n_retries"), count_if("status").alias("n_approved"))
        .withColumn("approval_rate", col("n_approved") / col("n_retries"))
    )


def count_by_attempt(payments: DataFrame, last_no: int = MAX_ATTEMPT_NO) -> DataFrame:
    """Count attempts up to each order's first approval, by first method and attempt number.

    Attempts numbered ``last_no`` or higher share one bucket. ``n_gave_up`` counts declines with
    no subsequent attempt.
    """
    attempts = _sequence_attempts(
        payments,
        first=min_before(struct(*ATTEMPT_ORDER)),
        n_earlier=sum_before(lit(1)),
        n_earlier_approved=sum_before(col("status").cast("int")),
    )
    attempt_counts = (
        attempts.filter(col("n_earlier_approved") == 0)
        .groupBy(
            nvl2("first", "first.forma_pagamento", "forma_pagamento").alias(
                "first_method"
            ),
            least(col("n_earlier") + 1, lit(last_no + 1)).cast("int").alias("place"),
        )
        .agg(count("*").alias("n_attempts"), count_if("status").alias("n_approved"))
    )
    # Every attempt n + 1 retries a decline at attempt n; the remaining declines were abandoned.
    n_retried = lead("n_attempts", 1, 0).over(
        Window.partitionBy("first_method").orderBy("place")
    )
    return (
        attempt_counts.withColumn(
            "n_gave_up", col("n_attempts") - col("n_approved") - n_retried
        )
        .groupBy("first_method", least("place", lit(last_no)).alias("attempt_no"))
        .agg(*sum_columns("n_attempts", "n_approved", "n_gave_up"))
        .withColumn("approval_rate", col("n_approved") / col("n_attempts"))
    )


def find_double_charges(
    payments: DataFrame, max_gap_micros: int = DOUBLE_CHARGE_GAP
) -> DataFrame:
    """Find approved charges that repeat an amount on the same order within ``max_gap_micros``.

    Rows with the same order, amount and timestamp are duplicate records and count as one charge.
    """
    keys = ["id_pedido", "valor_pagamento"]
    approved = (
        filter_not_null(payments, "id_pedido", "data_processamento")
        .filter(col("status") & is_positive(col("valor_pagamento")))
        .select(*keys, col("data_processamento").alias("charged_at"))
    )
    hot_keys = find_hot_keys(approved, keys)
    charges = with_running_aggregates(
        approved,
        keys,
        ["charged_at"],
        hot_keys,
        distinct=True,
        previous_at=max_before("charged_at"),
    )
    return charges.filter(elapsed_micros("previous_at", "charged_at") <= max_gap_micros)


def decline_next_approval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time from each false decline to the order's next approved payment."""
    return match_next_approval(read_table(spark, data_dir, "pagamentos"))


def method_switch_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which methods customers retry with after a decline, and their approval rates."""
    return count_method_switches(read_table(spark, data_dir, "pagamentos"))


def approval_by_attempt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report approval rates and abandonment counts by attempt number."""
    return count_by_attempt(read_table(spark, data_dir, "pagamentos"))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report refund candidates: the same amount approved twice on an order within ten minutes."""
    return find_double_charges(read_table(spark, data_dir, "pagamentos"))
