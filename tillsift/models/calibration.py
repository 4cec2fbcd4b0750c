"""Calibrate fraud scores to the probability of a fraud verdict."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StructField, StructType

from tillsift.functions.outcomes import score_points
from tillsift.operators.filters import filter_not_null
from tillsift.plans.fraud.scores import count_verdicts
from tillsift.sources.tables import read_table


def calibrate_scores(payments: DataFrame) -> DataFrame:
    """Fit an isotonic regression of fraud verdicts on score for each payment method.

    The fit runs on counts aggregated by score point, so each method's group has at most 10,001
    rows regardless of payment volume.
    """
    counts = count_verdicts(
        filter_not_null(payments, "forma_pagamento"),
        "forma_pagamento",
        score_points().alias("score_points"),
    ).select(
        "forma_pagamento",
        "score_points",
        (col("n_fraud") + col("n_legit")).alias("n_payments"),
        "n_fraud",
    )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def pool_adjacent_violators(pdf):
        pdf = pdf.sort_values("score_points")
        pools = []
        for n_fraud, n_total in zip(pdf.n_fraud.tolist(), pdf.n_payments.tolist()):
            size = 1
            while pools and pools[-1][0] * n_total >= n_fraud * pools[-1][1]:
                n_fraud, n_total, size = map(
                    sum, zip(pools.pop(), (n_fraud, n_total, size))
                )
            pools.append((n_fraud, n_total, size))
        probabilities = [
            n_fraud / n_total for n_fraud, n_total, size in pools for _ in range(size)
        ]
        return pdf.assign(fraud_probability=probabilities)

    schema = StructType(
        [*counts.schema, StructField("fraud_probability", DoubleType())]
    )
    return counts.groupBy("forma_pagamento").applyInPandas(
        pool_adjacent_violators, schema
    )


def fraud_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calibrated probability of a fraud verdict by payment method and score."""
    return calibrate_scores(read_table(spark, data_dir, "pagamentos"))
