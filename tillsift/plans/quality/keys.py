"""Join key checks for orders and payments: cardinality, orphan payments and hot keys."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    spark_partition_id,
    when,
)

from tillsift.functions.outcomes import is_false_decline
from tillsift.functions.text import id_key
from tillsift.operators.filters import filter_not_null
from tillsift.operators.skew import join_lookup
from tillsift.runtime.scratch import materialize_if_large
from tillsift.sources.tables import read_sales

# A sketch tracking this many items has an error below 0.05% of the row count. A 0.45% threshold
# therefore returns every value with a frequency of at least 0.5%, and none below 0.4%.
MAX_TRACKED_ITEMS = 6_000
HEAVY_HITTER_MIN_SHARE = 0.0045
MERGE_GROUPS = 256


def _group_by_order_id(orders: DataFrame, payments: DataFrame) -> GroupedData:
    """Union both tables with an ``is_order`` flag and group by non-null order id."""
    combined = orders.select("id_pedido", lit(True).alias("is_order")).unionByName(
        payments.withColumn("is_order", lit(False)), allowMissingColumns=True
    )
    return filter_not_null(combined, "id_pedido").groupBy("id_pedido")


def audit_join_keys(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Count ids and join output rows for each combination of order and payment row counts."""
    return (
        _group_by_order_id(orders, payments)
        .agg(
            count_if("is_order").alias("n_order_rows"),
            count_if(~col("is_order")).alias("n_payment_rows"),
        )
        .groupBy("n_order_rows", "n_payment_rows")
        .agg(
            count("*").alias("n_ids"),
            F.sum(col("n_order_rows") * col("n_payment_rows")).alias("n_pairs"),
            F.min("id_pedido").alias("example_id"),
        )
    )


def find_orphan_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return one row per order id that appears in payments but not in orders.

    ``likely_order_id`` is the smallest order id that differs from it only in case or padding.
    """
    approved_amount = F.sum(when(col("status"), col("valor_pagamento").cast("double")))
    orphans = (
        _group_by_order_id(orders, payments)
        .agg(
            bool_or("is_order").alias("has_order"),
            count("*").alias("n_payments"),
            count_if(is_false_decline()).alias("n_false_declines"),
            coalesce(approved_amount, lit(0.0)).alias("approved_amount"),
        )
        .filter(~col("has_order"))
        .drop("has_order")
    )
    order_ids = filter_not_null(orders, "id_pedido").select("id_pedido")
    normalized_id = id_key("id_pedido").alias("id_key")
    orphans = materialize_if_large(orphans.select("*", normalized_id), "orphans")
    likely_matches = (
        join_lookup(
            order_ids.select("*", normalized_id),
            orphans.select("id_key").distinct(),
            "id_key",
        )
        .groupBy("id_key")
        .agg(F.min("id_pedido").alias("likely_order_id"))
    )
    return join_lookup(orphans, likely_matches, "id_key", "left").drop("id_key")


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find non-null values with an estimated frequency of at least ``min_share``, in one scan.

    Only frequent-items sketches are shuffled. They are merged in two stages so that no single task
    receives every sketch.
    """
    values = filter_not_null(df, column).select(
        col(column).alias("value"),
        (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
    )
    max_tracked = lit(MAX_TRACKED_ITEMS)
    k = lit(min(int(2 / min_share), MAX_TRACKED_ITEMS))
    sketches = values.groupBy("merge_group").agg(
        call_function("approx_top_k_accumulate", col("value"), max_tracked).alias(
            "sketch"
        ),
        count("*").alias("n"),
    )
    merged = sketches.groupBy(lit(column).alias("column")).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("n").alias("n_total"),
    )
    top_k = call_function("approx_top_k_estimate", col("sketch"), k)
    return (
        merged.select(inline(top_k).alias("value", "n_estimate"), "n_total")
        .filter(col("n_estimate") >= col("n_total") * min_share)
        .select(col("value").cast("string").alias("key_value"), "n_estimate", "n_total")
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit order and payment join cardinality to find unmatched ids and ids that cause fan-out."""
    return audit_join_keys(*read_sales(spark, data_dir))


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids in payments that match no order, each with its likely intended order id."""
    return find_orphan_payments(*read_sales(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hot keys among order ids, customers and products."""
    orders, payments = read_sales(spark, data_dir)
    hot_order_ids, hot_customers, hot_products = (
        find_heavy_hitters(df, column).select(
            lit(f"{table}.{column}").alias("key_name"), "*"
        )
        for table, df, column in (
            ("pagamentos", payments, "id_pedido"),
            ("pedidos", orders, "id_cliente"),
            ("pedidos", orders, "produto"),
        )
    )
    return hot_order_ids.unionByName(hot_customers).unionByName(hot_products)
