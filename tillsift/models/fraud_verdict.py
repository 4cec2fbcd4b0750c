"""Predict the fraud verdict from order features alone, as a cross-check."""

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_distinct,
    greatest,
    least,
    lit,
    ltrim,
    struct,
    substring_index,
    upper,
    xxhash64,
)

from tillsift.functions.money import order_total
from tillsift.functions.outcomes import verdict
from tillsift.functions.periods import HOUR, period_index
from tillsift.models.classifier import (
    log_amount,
    part_of_day,
    train_classifier,
    with_probability,
)
from tillsift.operators.filters import filter_not_null
from tillsift.operators.skew import find_hot_keys, join_lookup
from tillsift.runtime.scratch import materialize, materialize_if_large, new_scratch_path
from tillsift.sources.tables import read_sales

SCORING_START = datetime(2025, 10, 1, tzinfo=timezone.utc)
FEATURES = ("kind", "log_total", "has_total", "quantity", "part_of_day", "crowd")


def build_order_features(orders: DataFrame) -> DataFrame:
    """Return one row per order id, with ``ordered_at`` and features from its earliest dated row.

    ``kind`` is the first word of the product. ``crowd`` grows with the number of customers who
    ordered the same product in the same state and hour, a pattern typical of fraud rings.
    """
    slot_key = xxhash64("produto", "uf", period_index("data_criacao", HOUR))
    valid_orders = filter_not_null(orders, "id_pedido", "data_criacao").withColumn(
        "slot", slot_key
    )
    customer_counts = (
        valid_orders.groupBy("slot")
        .agg(count_distinct("id_cliente").alias("n_customers"))
        .filter(col("n_customers") > 1)
    )
    product_type = upper(substring_index(ltrim("produto"), " ", 1)).alias("kind")
    earliest_row = F.min(
        struct("data_criacao", "slot", product_type, "valor_unitario", "quantidade")
    )
    deduped_orders = (
        valid_orders.groupBy("id_pedido")
        .agg(earliest_row.alias("row"))
        .select("id_pedido", "row.*")
    )
    hot = find_hot_keys(valid_orders, "slot")
    return join_lookup(
        deduped_orders,
        materialize_if_large(customer_counts, "crowds"),
        "slot",
        "left",
        hot,
    ).select(
        "id_pedido",
        col("data_criacao").alias("ordered_at"),
        "kind",
        log_amount(order_total()).alias("log_total"),
        log_amount(order_total()).isNotNull().alias("has_total"),
        least(greatest("quantidade", lit(1)), lit(3)).cast("string").alias("quantity"),
        part_of_day("data_criacao").alias("part_of_day"),
        log_amount(col("n_customers")).alias("crowd"),
    )


def label_orders(order_features: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``is_fraud``: whether any of the order's payments was judged fraud; null if no verdict."""
    verdicts = payments.groupBy("id_pedido").agg(bool_or(verdict()).alias("is_fraud"))
    return order_features.join(verdicts, "id_pedido", "left")


def train_verdict_model(
    labelled_df: DataFrame, cutoff: datetime, model_path: str
) -> PipelineModel:
    """Train on labelled orders placed before ``cutoff`` and save the model."""
    train_df = filter_not_null(labelled_df, "is_fraud").filter(
        col("ordered_at") < cutoff
    )
    return train_classifier(train_df, FEATURES, "is_fraud", model_path)


def score_orders(orders: DataFrame, model_path: str) -> DataFrame:
    """Predict ``fraud_probability`` per dated order id with a saved model. Needs no payments."""
    model = PipelineModel.load(model_path)
    scored_df = with_probability(
        build_order_features(orders), model, "fraud_probability"
    )
    return scored_df.select("id_pedido", "fraud_probability")


def fraud_verdict_model(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    scored_from: datetime = SCORING_START,
) -> DataFrame:
    """Train and save a model on orders before ``scored_from``, and score orders from then on."""
    orders, payments = read_sales(spark, data_dir)
    labelled_df = materialize(
        label_orders(build_order_features(orders), payments), "labelled-orders"
    )
    store = store or new_scratch_path(spark, "verdict-model")
    model = train_verdict_model(labelled_df, scored_from, store)
    holdout_df = labelled_df.filter(col("ordered_at") >= scored_from)
    scored_df = with_probability(holdout_df, model, "fraud_probability")
    return scored_df.select("id_pedido", "is_fraud", "fraud_probability")
