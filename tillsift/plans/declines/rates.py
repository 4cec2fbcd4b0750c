"""False decline rates by payment method, month, day and segment."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, sqrt, struct, unix_date

from tillsift.functions.aggregates import any_true, sum_columns
from tillsift.functions.outcomes import decline_counts, is_false_decline, verdict
from tillsift.functions.periods import REPORT_YEAR, month_label, month_index, utc_date
from tillsift.functions.text import normalize_name
from tillsift.operators.filters import filter_not_null
from tillsift.operators.skew import join_lookup
from tillsift.plans.reporting.report import filter_by_creation_year
from tillsift.runtime.scratch import materialize
from tillsift.sources.tables import read_sales, read_table

HOTSPOT_MIN_CASES = 20
HOTSPOT_MIN_LIFT = Fraction(5, 4)
BASELINE_DAYS = 28
SPIKE_DEVIATIONS = 3
SPIKE_TOLERANCE = 1e-6


def aggregate_payment_outcomes(payments: DataFrame) -> DataFrame:
    """Count and sum payments by method, status and verdict, keeping nulls as their own group.

    Method names are matched ignoring case and surrounding whitespace.
    """
    outcomes = payments.groupBy(
        normalize_name("forma_pagamento").alias("method"),
        "status",
        verdict().alias("fraude"),
    ).agg(
        count("*").alias("n_payments"),
        F.sum(col("valor_pagamento").cast("double")).alias("total_amount"),
    )
    method_total = F.sum("n_payments").over(Window.partitionBy("method"))
    return outcomes.withColumn("share_of_method", col("n_payments") / method_total)


def compute_monthly_rates(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute the false decline rate of order-payment pairs by order month, state and method.

    ``rate_year_before`` is the rate for the same state and method exactly twelve months earlier.
    """
    attempt_counts = payments.groupBy("id_pedido", "forma_pagamento").agg(
        *decline_counts()
    )
    valid_orders = filter_not_null(orders, "data_criacao").select(
        "id_pedido", "uf", month_index("data_criacao").alias("month")
    )
    monthly_rates = (
        join_lookup(valid_orders, attempt_counts, "id_pedido")
        .groupBy("month", "uf", "forma_pagamento")
        .agg(*sum_columns("n_payments", "n_false_declines"))
        .withColumn("rate", col("n_false_declines") / col("n_payments"))
    )
    month_window = Window.partitionBy("uf", "forma_pagamento").orderBy("month")
    return monthly_rates.select(
        month_label(col("month")).alias("order_month"),
        *monthly_rates.drop("month").columns,
        F.max("rate")
        .over(month_window.rangeBetween(-12, -12))
        .alias("rate_year_before"),
    )


def decline_cases(
    orders: DataFrame, payments: DataFrame, *dimensions: str
) -> DataFrame:
    """Count total and wrongly declined cases by the given order dimensions and payment method.

    A case is a distinct, non-null combination of order id, dimensions and method, so retries do
    not give an order extra weight. ``n_hit`` counts the cases with at least one false decline.
    """
    order_methods = (
        filter_not_null(payments, "id_pedido", "forma_pagamento")
        .groupBy("id_pedido", "forma_pagamento")
        .agg(any_true(is_false_decline()).alias("hit"))
    )
    order_dims = filter_not_null(orders, "id_pedido", *dimensions).select(
        "id_pedido", *dimensions
    )
    return (
        join_lookup(order_dims, order_methods, "id_pedido")
        .distinct()
        .groupBy(*dimensions, "forma_pagamento")
        .agg(count("*").alias("n_cases"), count_if("hit").alias("n_hit"))
    )


def find_hotspots(
    orders: DataFrame,
    payments: DataFrame,
    year: int,
    min_cases: int = HOTSPOT_MIN_CASES,
    min_lift: Fraction = HOTSPOT_MIN_LIFT,
) -> DataFrame:
    """Find segments whose false decline rate is at least ``min_lift`` times the overall rate.

    A segment is defined by one or more of state, product and method; null means any value.
    """
    case_counts = materialize(
        decline_cases(filter_by_creation_year(orders, year), payments, "uf", "produto"),
        "cases",
    )
    agg_exprs = sum_columns("n_cases", "n_hit")
    overall = case_counts.agg(struct(*agg_exprs)).scalar()
    # Compare rates by cross-multiplying as decimals to avoid rounding and overflow.
    observed = col("n_hit").cast("decimal(19)") * col("overall.n_cases")
    expected = col("n_cases").cast("decimal(19)") * col("overall.n_hit")
    return (
        case_counts.cube("uf", "produto", "forma_pagamento")
        .agg(*agg_exprs)
        .filter((col("n_cases") >= min_cases) & (col("n_hit") > 0))
        .withColumn("overall", overall)
        .filter(observed * min_lift.denominator >= expected * min_lift.numerator)
        .withColumn("lift", observed.cast("double") / expected.cast("double"))
        .drop("overall")
    )


def find_daily_spikes(
    payments: DataFrame, baseline_days: int = BASELINE_DAYS
) -> DataFrame:
    """Compare each method's daily false declines with a trailing binomial control limit."""
    daily_counts = (
        filter_not_null(payments, "data_processamento")
        .groupBy("forma_pagamento", utc_date("data_processamento").alias("pay_date"))
        .agg(*decline_counts())
    )
    date_window = Window.partitionBy("forma_pagamento").orderBy(unix_date("pay_date"))
    baseline_window = date_window.rangeBetween(-baseline_days, -1)
    baseline_rate = F.sum("n_false_declines").over(baseline_window) / F.sum(
        "n_payments"
    ).over(baseline_window)
    expected = col("n_payments") * col("baseline_rate")
    upper_limit = expected + SPIKE_DEVIATIONS * sqrt(
        expected * (1 - col("baseline_rate"))
    )
    exceeds_limit = col("n_false_declines") - col("upper_limit") > SPIKE_TOLERANCE
    return (
        daily_counts.withColumn("baseline_rate", baseline_rate)
        .withColumn("upper_limit", upper_limit)
        .withColumn("is_spike", exceeds_limit.eqNullSafe(True))
    )


def payment_outcome_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate approval status and fraud verdict by method, including unknown outcomes."""
    return aggregate_payment_outcomes(read_table(spark, data_dir, "pagamentos"))


def false_decline_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the false decline rate by month, state and method, with the prior-year rate."""
    return compute_monthly_rates(*read_sales(spark, data_dir))


def false_decline_hotspots(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report combinations of state, product and method with an elevated false decline rate."""
    return find_hotspots(*read_sales(spark, data_dir), year)


def daily_decline_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a method declines far more legitimate payments than in the preceding weeks."""
    return find_daily_spikes(read_table(spark, data_dir, "pagamentos"))
