"""Predict which falsely declined orders get paid within a week, so outreach can target the rest."""

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, struct

from tillsift.functions.aggregates import any_true
from tillsift.functions.outcomes import is_false_decline
from tillsift.functions.periods import DAY, elapsed_micros, add_micros
from tillsift.functions.text import normalize_name
from tillsift.models.classifier import (
    log_amount,
    part_of_day,
    train_classifier,
    with_probability,
)
from tillsift.operators.filters import filter_not_null
from tillsift.operators.skew import join_lookup
from tillsift.runtime.scratch import materialize, new_scratch_path
from tillsift.sources.tables import read_sales

SCORING_START = datetime(2025, 10, 1, tzinfo=timezone.utc)
RECOVERY_PERIOD = 7 * DAY
FEATURES = (
    "method",
    "log_amount",
    "has_amount",
    "part_of_day",
    "attempts",
    "already_paid",
)


def build_decline_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Build one feature row per known order with a timestamped false decline.

    Features are computed as of the first false decline, ``declined_at``, to avoid leakage. Only the
    ``recovered`` label uses payments from the following week.
    """
    valid_payments = filter_not_null(payments, "id_pedido", "data_processamento")
    decline = struct(
        col("data_processamento").alias("at"), "forma_pagamento", "valor_pagamento"
    )
    first_declines = (
        valid_payments.filter(is_false_decline())
        .groupBy("id_pedido")
        .agg(F.min(decline).alias("decline"))
        .join(orders.select("id_pedido").distinct(), "id_pedido")
    )
    elapsed = elapsed_micros("decline.at", "data_processamento")
    cases = (
        join_lookup(
            valid_payments.select("id_pedido", "data_processamento", "status"),
            first_declines,
            "id_pedido",
        )
        .groupBy("id_pedido", "decline")
        .agg(
            any_true(col("status") & elapsed.between(1, RECOVERY_PERIOD)).alias(
                "recovered"
            ),
            any_true(col("status") & (elapsed <= 0)).alias("already_paid"),
            least(count_if(elapsed <= 0), lit(4)).cast("string").alias("attempts"),
        )
    )
    amount = log_amount(col("decline.valor_pagamento"))
    return cases.withColumns(
        {
            "declined_at": col("decline.at"),
            "method": normalize_name("decline.forma_pagamento"),
            "log_amount": amount,
            "has_amount": amount.isNotNull(),
            "part_of_day": part_of_day("decline.at"),
        }
    ).drop("decline")


def train_recovery_model(
    cases: DataFrame, cutoff: datetime, model_path: str
) -> PipelineModel:
    """Train and save a model on the cases whose recovery period ended before ``cutoff``."""
    train_df = cases.filter(add_micros("declined_at", RECOVERY_PERIOD) < cutoff)
    return train_classifier(train_df, FEATURES, "recovered", model_path)


def score_declines(
    orders: DataFrame, payments: DataFrame, model_path: str
) -> DataFrame:
    """Predict ``recovery_probability`` for each falsely declined order using a saved model."""
    cases = build_decline_features(orders, payments)
    scored = with_probability(
        cases, PipelineModel.load(model_path), "recovery_probability"
    )
    return scored.select("id_pedido", "declined_at", "recovery_probability")


def decline_recovery_model(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    scored_from: datetime = SCORING_START,
) -> DataFrame:
    """Train and save a model on earlier false declines, then score those from ``scored_from``."""
    cases = materialize(
        build_decline_features(*read_sales(spark, data_dir)), "decline-cases"
    )
    store = store or new_scratch_path(spark, "recovery-model")
    model = train_recovery_model(cases, scored_from, store)
    scoring_df = cases.filter(col("declined_at") >= scored_from)
    scored = with_probability(scoring_df, model, "recovery_probability")
    return scored.select(
        "id_pedido", "declined_at", "recovered", "recovery_probability"
    )
