"""Rank payments classified as legitimate by anomaly score, to find fraud that the check missed.

The score is the histogram-based outlier score (HBOS) of Goldstein and Dengel (2012). Each feature
is binned and contributes the log ratio of the most frequent bin's weight to its own bin's weight,
among legitimate payments with the same method. Missing values get their own bin.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    floor,
    greatest,
    lit,
    log,
    log2,
    map_from_entries,
    monotonically_increasing_id,
    rint,
    signum,
    struct,
    try_divide,
    try_element_at,
    when,
)

from tillsift.functions.money import is_positive, order_total
from tillsift.functions.outcomes import verdict
from tillsift.functions.periods import SECOND, elapsed_micros, local_hour
from tillsift.functions.text import normalize_name
from tillsift.operators.filters import filter_not_null
from tillsift.operators.skew import join_lookup
from tillsift.runtime.scratch import materialize, materialize_if_large
from tillsift.sources.tables import read_sales

ANOMALY_FEATURES = ("amount", "amount_vs_order", "delay", "time_of_day", "retries")
MISSING_BIN = -(2**31)

PAYMENT_COLUMNS = [
    "id_pedido",
    "data_processamento",
    "forma_pagamento",
    "valor_pagamento",
]
CONTEXT_COLUMNS = ["status", "order_total", "delay_seconds", "n_attempts"]


def _log_bin(value: Column, bins_per_doubling: float) -> Column:
    return when(is_positive(value), rint(log2(value) * bins_per_doubling))


def build_payment_features(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Enrich each payment with its order total, delay, order attempt count and binned features."""
    order_totals = orders.select(
        "id_pedido", "data_criacao", order_total().alias("total")
    )
    attempts = payments.select("id_pedido", lit(1).alias("attempt"))
    order_stats = (
        filter_not_null(
            order_totals.unionByName(attempts, allowMissingColumns=True), "id_pedido"
        )
        .groupBy("id_pedido")
        .agg(
            F.min("data_criacao").alias("ordered_at"),
            F.max("total").alias("order_total"),
            count("attempt").alias("n_attempts"),
        )
    )
    labelled_payments = payments.select(
        *PAYMENT_COLUMNS, "status", verdict().alias("fraude")
    )
    amount = col("valor_pagamento")
    delay = col("delay_seconds")
    bins = {
        "amount": _log_bin(amount, 0.5),
        "amount_vs_order": _log_bin(try_divide(amount, "order_total"), 1),
        "delay": signum(delay) * ceil(log2(F.abs(delay) / 60 + 1) / 2),
        "time_of_day": floor(local_hour("data_processamento") / 3),
        "retries": ceil(log2("n_attempts")),
    }
    return (
        join_lookup(labelled_payments, order_stats, "id_pedido", "left")
        .fillna({"n_attempts": 1})
        .withColumn(
            "delay_seconds", elapsed_micros("ordered_at", "data_processamento") / SECOND
        )
        .select(
            *PAYMENT_COLUMNS,
            "fraude",
            *CONTEXT_COLUMNS,
            coalesce(normalize_name("forma_pagamento"), lit("")).alias("method"),
            *(
                coalesce(bins[c].cast("int"), lit(MISSING_BIN)).alias(c)
                for c in ANOMALY_FEATURES
            ),
        )
    )


def build_weighted_histogram(features_df: DataFrame) -> DataFrame:
    """Sum payment weights by method and combination of bins.

    Each payment has weight ``1 / n_attempts``, so a heavily retried order cannot skew the baseline.
    """
    return features_df.groupBy("method", *ANOMALY_FEATURES).agg(
        F.sum(1 / col("n_attempts")).alias("weight")
    )


def fit_rarity_scores(histogram: DataFrame) -> DataFrame:
    """Return one row per method, mapping each feature's bins to rarity scores in hundredths.

    Bins are logarithmic, so the range of the numeric types limits a map to a few hundred entries.
    """
    bins = (
        histogram.unpivot(["method", "weight"], list(ANOMALY_FEATURES), "trait", "bin")
        .groupBy("method", "trait", "bin")
        .agg(F.sum("weight").alias("weight"))
    )
    max_weight = F.max("weight").over(Window.partitionBy("method", "trait"))
    # Round off floating-point differences caused by summation order to keep ranks deterministic.
    scaled_rarity = rint(log(max_weight / col("weight")) * 100).cast("int")
    rarities = bins.withColumn("rarity", scaled_rarity)

    def build_rarity_map(feature: str) -> Column:
        entries = collect_list(when(col("trait") == feature, struct("bin", "rarity")))
        return map_from_entries(entries).alias(feature)

    return rarities.groupBy("method").agg(
        struct(*map(build_rarity_map, ANOMALY_FEATURES)).alias("rarities")
    )


def score_anomalies(features_df: DataFrame, rarities: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and ``main_reason``, the top contributing feature (null if none)."""
    feature_scores = {
        c: try_element_at(f"rarities.{c}", col(c)) for c in ANOMALY_FEATURES
    }
    top_feature = greatest(
        *(
            struct(feature_scores[c].alias("rarity"), lit(c).alias("trait"))
            for c in ANOMALY_FEATURES
        )
    )
    return join_lookup(features_df, rarities, "method", "left").select(
        *features_df.columns,
        (sum(feature_scores.values()) / 100).alias("anomaly_score"),
        when(top_feature.rarity > 0, top_feature.trait).alias("main_reason"),
    )


def flag_secondary_attempts(scored: DataFrame) -> DataFrame:
    """Add ``is_further_attempt``, true for all but the highest-scoring payment of each order.

    Ties go to the earliest payment. Payments with a null order id are never flagged.
    """
    sort_key = struct(
        -col("anomaly_score"), *PAYMENT_COLUMNS[1:], "status", "payment_no"
    )
    retried = filter_not_null(scored, "id_pedido").filter(col("n_attempts") > 1)
    top_attempts = retried.groupBy("id_pedido").agg(
        F.min(sort_key).payment_no.alias("leading_no")
    )
    is_secondary = (col("payment_no") != col("leading_no")).eqNullSafe(True)
    joined = join_lookup(scored, top_attempts, "id_pedido", "left")
    return joined.select(*scored.columns, is_secondary.alias("is_further_attempt"))


def rank_anomalies(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Rank all payments classified as legitimate by review priority, from ``rank_no`` 1.

    Each order's highest-scoring payment ranks ahead of all secondary attempts, so one heavily
    retried order cannot dominate the list. Equal scores share a rank, so ranks are derived from
    cumulative counts without sorting the payments.
    """
    features_df = build_payment_features(orders, payments).filter(~col("fraude"))
    with_ids = features_df.withColumn("payment_no", monotonically_increasing_id())
    legitimate = materialize(with_ids, "traits")
    rarities = materialize(
        fit_rarity_scores(build_weighted_histogram(legitimate)), "rarities"
    )
    scored = flag_secondary_attempts(score_anomalies(legitimate, rarities))
    output_cols = [*PAYMENT_COLUMNS, *CONTEXT_COLUMNS, "anomaly_score", "main_reason"]
    scored = materialize(scored.select(*output_cols, "is_further_attempt"), "scores")

    # Scores are sums of five logs rounded to 0.01, so this global window has a few thousand rows.
    rank_keys = ["is_further_attempt", "anomaly_score"]
    cumulative_count = F.sum("count").over(
        Window.orderBy(rank_keys[0], desc(rank_keys[1]))
    )
    rank_no = (cumulative_count - col("count") + 1).alias("rank_no")
    ranks = materialize_if_large(
        scored.groupBy(rank_keys).count().select(*rank_keys, rank_no), "ranks"
    )
    return join_lookup(scored, ranks, rank_keys, "left").select(
        "rank_no", *scored.columns
    )


def payment_anomaly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank payments classified as legitimate by anomalies in amount, timing and retries."""
    return rank_anomalies(*read_sales(spark, data_dir))
