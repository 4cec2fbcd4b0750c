"""Fraud score evaluation: classification performance, threshold selection and drift.

All metrics exclude scores outside [0, 1]. Duplicate payments are counted individually.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    isnull,
    least,
    lit,
    log,
    sequence,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from tillsift.functions.money import cents, is_positive
from tillsift.functions.outcomes import (
    POINTS_PER_SCORE,
    has_valid_score,
    score,
    score_points,
    verdict,
)
from tillsift.functions.periods import REPORT_YEAR, month_label, month_index, year_start
from tillsift.operators.filters import filter_not_null
from tillsift.operators.ranking import top_per_key
from tillsift.operators.running import sum_before, with_running_aggregates
from tillsift.operators.skew import join_lookup
from tillsift.sources.tables import read_sales, read_table

DRIFT_BINS = 10
# Default profit margin, in percent, for products with no known margin.
MARGIN_PCT = 20


def count_verdicts(payments: DataFrame, *group_cols: Column | str) -> DataFrame:
    """Count payments with a valid score and a verdict per group, as ``n_fraud`` and ``n_legit``."""
    return (
        payments.filter(verdict().isNotNull() & has_valid_score())
        .groupBy(*group_cols)
        .agg(
            count_if(verdict()).alias("n_fraud"), count_if(~verdict()).alias("n_legit")
        )
    )


def _score_pct() -> Column:
    return floor(score_points() * 100 / POINTS_PER_SCORE).alias("score_pct")


def _expand_by_threshold(score_totals: DataFrame) -> DataFrame:
    """Explode totals by ``score_pct`` into one row per threshold, with an ``is_blocked`` flag."""
    exploded = score_totals.withColumn(
        "threshold_pct", explode(sequence(lit(0), lit(101)))
    )
    return exploded.withColumn("is_blocked", col("score_pct") >= col("threshold_pct"))


def sweep_thresholds(payments: DataFrame) -> DataFrame:
    """Count blocked and passed payments at each score threshold from 0 to 100 percent."""
    score_counts = count_verdicts(payments, _score_pct())
    zero_row = payments.sparkSession.sql(
        "SELECT 0L AS score_pct, 0L AS n_fraud, 0L AS n_legit"
    )
    is_blocked = col("is_blocked")
    outcome_aggs = [
        F.sum(when(condition, col(count_col)).otherwise(0)).alias(
            f"{count_col}_{outcome}"
        )
        for count_col in ("n_fraud", "n_legit")
        for outcome, condition in (("blocked", is_blocked), ("passed", ~is_blocked))
    ]
    true_positives = col("n_fraud_blocked")
    return (
        _expand_by_threshold(score_counts.unionByName(zero_row))
        .filter(col("threshold_pct") <= 100)
        .groupBy("threshold_pct")
        .agg(*outcome_aggs)
        .withColumn(
            "block_precision",
            try_divide(true_positives, true_positives + col("n_legit_blocked")),
        )
        .withColumn(
            "fraud_recall",
            try_divide(true_positives, true_positives + col("n_fraud_passed")),
        )
    )


def get_order_margins(orders: DataFrame, margins: DataFrame) -> DataFrame:
    """Return the highest product margin (``margem_pct``) for each order id."""
    orders_with_margin = join_lookup(
        orders.select("id_pedido", "produto"), margins, "produto"
    )
    return orders_with_margin.groupBy("id_pedido").agg(
        F.max("margem_pct").alias("margem_pct")
    )


def choose_thresholds(
    payments: DataFrame, margins: DataFrame, default_margin_pct: int = MARGIN_PCT
) -> DataFrame:
    """Select each method's minimum-cost threshold, taking the lowest on ties; 101 blocks nothing.

    Attempts with the same order, method and verdict form one sale, valued at their maximum amount.
    A sale passes if any attempt passes. Each distinct payment with no order id is a separate sale.
    Fraud that passes costs its full amount. A blocked legitimate sale costs its order's margin from
    :func:`get_order_margins`, falling back to ``default_margin_pct``. Payments without a positive
    amount are excluded.
    """
    amount = col("valor_pagamento")
    fallback_key = when(
        isnull("id_pedido"), struct("data_processamento", amount, score())
    )
    sales = (
        payments.filter(verdict().isNotNull() & has_valid_score() & is_positive(amount))
        .groupBy(
            "forma_pagamento",
            verdict().alias("is_fraud"),
            "id_pedido",
            fallback_key.alias("own"),
        )
        .agg(
            F.min(_score_pct()).alias("score_pct"), F.max(cents(amount)).alias("cents")
        )
    )
    sales_with_id = filter_not_null(sales, "id_pedido").join(
        margins, "id_pedido", "left"
    )
    scaled_profit = col("cents") * coalesce("margem_pct", lit(default_margin_pct))
    score_totals = (
        sales_with_id.unionByName(
            sales.filter(isnull("id_pedido")), allowMissingColumns=True
        )
        .groupBy("forma_pagamento", "score_pct", "is_fraud")
        .agg(F.sum("cents").alias("cents"), F.sum(scaled_profit).alias("earned"))
    )

    def sum_where(condition: Column, col_name: str) -> Column:
        return coalesce(F.sum(when(condition, col(col_name))), lit(0))

    is_fraud = col("is_fraud")
    is_blocked = col("is_blocked")
    fraud_loss = sum_where(is_fraud & ~is_blocked, "cents")
    costs = (
        _expand_by_threshold(score_totals)
        .groupBy("forma_pagamento", "threshold_pct")
        .agg(
            fraud_loss.alias("fraud_cents_passed"),
            sum_where(~is_fraud & is_blocked, "cents").alias("legit_cents_blocked"),
            (
                (fraud_loss * 100 + sum_where(~is_fraud & is_blocked, "earned")) / 100
            ).alias("cost_cents"),
        )
    )
    best_thresholds = top_per_key(
        costs, ["forma_pagamento"], ["cost_cents", "threshold_pct"], 1, "place"
    )
    return best_thresholds.drop("place")


def compute_auc(payments: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC of the fraud score for each payment method.

    AUC is the probability that a fraudulent payment scores higher than a legitimate one, with ties
    counting as half. Pairs are counted with a running sum over distinct scores to avoid a join.
    """
    score_counts = count_verdicts(payments, "forma_pagamento", score().alias("score"))
    ranked = with_running_aggregates(
        score_counts, "forma_pagamento", ["score"], legit_below=sum_before("n_legit")
    )
    concordant_pairs = col("n_fraud") * (col("legit_below") + col("n_legit") / 2)
    return ranked.groupBy("forma_pagamento").agg(
        F.sum("n_fraud").alias("n_fraud"),
        F.sum("n_legit").alias("n_legit"),
        try_divide(
            F.sum(concordant_pairs), F.sum("n_fraud").cast("double") * F.sum("n_legit")
        ).alias("auc"),
    )


def compute_drift(payments: DataFrame, baseline_year: int) -> DataFrame:
    """Compute each method's population stability index (PSI) for months after a baseline year.

    Scores are grouped into ten equal-width bins, with add-one smoothing so that no share is zero.
    """
    processed_at = col("data_processamento")
    score_bin = floor(score_points() * DRIFT_BINS / POINTS_PER_SCORE)
    scored_payments = filter_not_null(payments, "forma_pagamento").filter(
        has_valid_score() & (processed_at >= year_start(baseline_year))
    )
    # A null month identifies the baseline histogram.
    histograms = (
        scored_payments.select(
            "forma_pagamento",
            when(
                processed_at >= year_start(baseline_year + 1), month_index(processed_at)
            ).alias("month"),
            least(score_bin, lit(DRIFT_BINS - 1)).alias("bin"),
        )
        .groupBy("forma_pagamento", "month")
        .agg(
            count("*").alias("n"),
            array(*(count_if(col("bin") == i) for i in range(DRIFT_BINS))).alias(
                "counts"
            ),
        )
        .withColumn(
            "shares", transform("counts", lambda n: (n + 1) / (col("n") + DRIFT_BINS))
        )
    )
    baseline = F.max(when(col("month").isNull(), struct("n", "shares")))
    method_window = Window.partitionBy("forma_pagamento")
    with_baseline = histograms.withColumn("baseline", baseline.over(method_window))
    psi_terms = zip_with("shares", "baseline.shares", lambda p, q: (p - q) * log(p / q))
    return filter_not_null(with_baseline, "month").select(
        "forma_pagamento",
        month_label(col("month")).alias("pay_month"),
        col("n").alias("n_scores"),
        coalesce("baseline.n", lit(0)).alias("n_baseline"),
        aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term).alias("psi"),
    )


def score_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many fraudulent and legitimate payments each score threshold would block."""
    return sweep_thresholds(read_table(spark, data_dir, "pagamentos"))


def cheapest_score_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the threshold that minimizes the combined cost of fraud and lost sales per method."""
    orders, payments = read_sales(spark, data_dir)
    margins = get_order_margins(orders, read_table(spark, data_dir, "margens"))
    return choose_thresholds(payments, margins)


def fraud_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ROC AUC of the fraud score for each payment method."""
    return compute_auc(read_table(spark, data_dir, "pagamentos"))


def fraud_score_drift(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report each method's monthly score drift, using the previous year as the baseline."""
    return compute_drift(
        read_table(spark, data_dir, "pagamentos"), baseline_year=year - 1
    )
