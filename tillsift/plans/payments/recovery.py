"""Time to unassisted recovery after a false decline, used to schedule customer outreach."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    floor,
    least,
    lit,
    product,
    struct,
)

from tillsift.functions.periods import HOUR, elapsed_micros
from tillsift.plans.payments.retries import match_next_approval
from tillsift.sources.tables import read_table

FOLLOW_UP_HOURS = 168


def estimate_recovery(
    payments: DataFrame, max_hours: int = FOLLOW_UP_HOURS
) -> DataFrame:
    """Estimate the cumulative share of orders approved by each hour after the first false decline.

    Uses the Kaplan-Meier estimator, grouped by the method of that decline. Orders with no approval
    are right-censored at the latest payment on record, so recent declines count only for the hours
    observed and are not treated as abandoned. Returns a row for each ``hour_no`` from 1 to
    ``max_hours`` in which at least one order was approved.
    """
    first_declines = (
        match_next_approval(payments)
        .groupBy("id_pedido")
        .agg(
            F.min(struct("declined_at", "declined_method", "approved_at")).alias(
                "first"
            )
        )
        .select("first.*")
    )
    observed_until = coalesce(
        "approved_at", payments.agg(F.max("data_processamento")).scalar()
    )
    exit_hour = (
        least(
            floor(elapsed_micros("declined_at", observed_until) / HOUR), lit(max_hours)
        )
        + 1
    )
    hourly_exits = (
        first_declines.withColumn("hour_no", exit_hour.cast("int"))
        .groupBy("declined_method", "hour_no")
        .agg(count("*").alias("n_leaving"), count("approved_at").alias("n_recovered"))
    )
    method_window = Window.partitionBy("declined_method")
    n_at_risk = F.sum("n_leaving").over(method_window.orderBy(desc("hour_no")))
    survival_prob = product(1 - col("n_recovered") / col("n_waiting"))
    return (
        hourly_exits.withColumn("n_waiting", n_at_risk)
        .filter((col("hour_no") <= max_hours) & (col("n_recovered") > 0))
        .withColumn(
            "recovered_share", 1 - survival_prob.over(method_window.orderBy("hour_no"))
        )
        .select(
            "declined_method", "hour_no", "n_waiting", "n_recovered", "recovered_share"
        )
    )


def decline_recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of wrongly declined orders recovered by each hour of the first week."""
    return estimate_recovery(read_table(spark, data_dir, "pagamentos"))
