"""Payment method outages: consecutive days with an anomalously high false decline rate."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    log,
    row_number,
    try_divide,
    unix_date,
)

from tillsift.functions.aggregates import any_true, sum_columns
from tillsift.functions.outcomes import is_false_decline
from tillsift.functions.periods import utc_date
from tillsift.functions.text import normalize_name
from tillsift.operators.filters import filter_not_null
from tillsift.plans.declines.rates import BASELINE_DAYS
from tillsift.sources.tables import read_table

FALSE_ALARM_PROBABILITY = 0.001
MIN_DECLINED_ORDERS = 3


def find_incidents(
    payments: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Return one row per payment method and run of consecutive anomalous UTC days.

    Method names are matched ignoring case and surrounding whitespace. Retries are deduplicated so
    that an order counts once per method and day. A day is anomalous if it has at least
    ``MIN_DECLINED_ORDERS`` wrongly declined orders and Fisher's test against the preceding days
    gives a p-value below ``FALSE_ALARM_PROBABILITY``. The p-value is bounded using Hoeffding's
    inequality, which holds for any sample size. ``n_excess`` is the number of declined orders above
    what the baseline rate predicts. Payments with no order id, method or timestamp are excluded.
    """
    attempts = payments.select(
        normalize_name("forma_pagamento").alias("forma_pagamento"),
        utc_date("data_processamento").alias("pay_date"),
        "id_pedido",
        is_false_decline().alias("is_declined"),
    )
    daily_counts = (
        filter_not_null(attempts, "forma_pagamento", "pay_date", "id_pedido")
        .groupBy("forma_pagamento", "pay_date", "id_pedido")
        .agg(any_true(col("is_declined")).alias("is_declined"))
        .groupBy("forma_pagamento", "pay_date")
        .agg(
            count("*").alias("n_orders"),
            count_if("is_declined").alias("n_declined_orders"),
        )
    )
    date_window = Window.partitionBy("forma_pagamento").orderBy(unix_date("pay_date"))
    n_orders = col("n_orders")
    n_declined = col("n_declined_orders")

    def compute_rate(end_offset: int) -> Column:
        window = date_window.rangeBetween(-baseline_days, end_offset)
        return F.sum(n_declined).over(window) / F.sum(n_orders).over(window)

    expected = n_orders * col("pooled_rate")
    divergence = _kl_divergence_term(n_declined, expected) + _kl_divergence_term(
        n_orders - n_declined, n_orders - expected
    )
    return (
        daily_counts.withColumns(
            {"baseline_rate": compute_rate(-1), "pooled_rate": compute_rate(0)}
        )
        .filter((n_declined >= MIN_DECLINED_ORDERS) & (n_declined > expected))
        .filter(divergence > -math.log(FALSE_ALARM_PROBABILITY))
        .withColumn("run", unix_date("pay_date") - row_number().over(date_window))
        .groupBy("forma_pagamento", "run")
        .agg(
            F.min("pay_date").alias("first_date"),
            F.max("pay_date").alias("last_date"),
            *sum_columns("n_orders", "n_declined_orders"),
            F.sum(n_declined - n_orders * col("baseline_rate")).alias("n_excess"),
        )
        .drop("run")
    )


def _kl_divergence_term(observed: Column, expected: Column) -> Column:
    return coalesce(observed * log(try_divide(observed, expected)), lit(0.0))


def decline_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each method's outages, with duration and excess declines, for provider escalation."""
    return find_incidents(read_table(spark, data_dir, "pagamentos"))
