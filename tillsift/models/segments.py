"""Cluster customers to find high-value segments with frequent false declines."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    floor,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from tillsift.functions.money import is_positive, order_total
from tillsift.operators.filters import filter_not_null
from tillsift.operators.skew import join_lookup
from tillsift.plans.reporting.report import filter_false_declines
from tillsift.runtime.scratch import materialize
from tillsift.sources.tables import read_sales

N_SEGMENTS = 5
GRID_CELLS_PER_STDDEV = 20
# K-means can hit a poor local optimum. Restart while the unexplained variance ratio exceeds this.
GOOD_FIT_THRESHOLD = 0.3
MAX_INITIALISATIONS = 4


def profile_customers(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute each customer's order row count, positive spend and share of falsely declined rows."""
    false_declines = filter_false_declines(payments).select(
        "id_pedido", lit(True).alias("declined")
    )
    spend = when(is_positive(order_total()), order_total()).otherwise(0.0)
    customer_orders = filter_not_null(orders, "id_cliente").select(
        "id_pedido", "id_cliente", spend.alias("spend")
    )
    return (
        join_lookup(customer_orders, false_declines.distinct(), "id_pedido", "left")
        .groupBy("id_cliente")
        .agg(
            count("*").alias("n_orders"),
            F.sum("spend").alias("spend"),
            (count("declined") / count("*")).alias("declined_share"),
        )
    )


def segment_customers(profiles: DataFrame, n_segments: int = N_SEGMENTS) -> DataFrame:
    """Add ``segment`` using k-means on standardised log orders, log spend and declined share.

    The model is fitted to the weighted cell means of a fine grid, since the cell count barely grows
    with the number of customers. Each customer is then assigned to the nearest centroid.
    """
    profiles = materialize(profiles, "profiles")
    features = [log1p("n_orders"), log1p("spend"), col("declined_share")]
    n_customers, *feature_stats = profiles.agg(
        count("*"), *(struct(avg(feature), stddev_pop(feature)) for feature in features)
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, feature_stats)
    ]
    cells = materialize(_aggregate_grid_cells(profiles, scaled_features), "cells")
    if cells.count() < 2:
        return profiles.withColumn("segment", lit(0))
    model = _fit_kmeans(cells, n_segments, variance=len(scaled_features) * n_customers)
    predictions = model.transform(
        profiles.withColumn("features", array_to_vector(array(scaled_features)))
    )
    return predictions.drop("features")


def _aggregate_grid_cells(profiles: DataFrame, features: list[Column]) -> DataFrame:
    cell_keys = [
        floor(feature * GRID_CELLS_PER_STDDEV).alias(f"cell_{i}")
        for i, feature in enumerate(features)
    ]
    return profiles.groupBy(cell_keys).agg(
        array_to_vector(array(*map(avg, features))).alias("features"),
        count("*").alias("weight"),
    )


def _fit_kmeans(cells: DataFrame, k: int, variance: float) -> KMeansModel:
    models = []
    for seed in range(MAX_INITIALISATIONS):
        kmeans = KMeans(
            k=k,
            seed=seed,
            weightCol="weight",
            predictionCol="segment",
            maxIter=50,
            tol=0.005,
        )
        models.append(kmeans.fit(cells))
        if models[-1].summary.trainingCost <= GOOD_FIT_THRESHOLD * variance:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by order count, spend and false decline rate."""
    return segment_customers(profile_customers(*read_sales(spark, data_dir)))
