"""Point-in-time customer velocity features as of each order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, when

from tillsift.functions.outcomes import verdict
from tillsift.functions.periods import DAY, SECOND, elapsed_micros, add_micros
from tillsift.operators.filters import filter_not_null
from tillsift.operators.running import max_before, sum_before, with_running_aggregates
from tillsift.operators.skew import find_hot_keys, join_lookup
from tillsift.runtime.scratch import materialize_if_large
from tillsift.sources.tables import read_sales

LOOKBACK_WINDOWS = {"n_orders_24h": DAY, "n_orders_30d": 30 * DAY}


def _get_fraud_known_times(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the earliest time both an order and its fraud flag existed, per customer and order."""
    flagged_orders = (
        filter_not_null(payments.filter(verdict()), "data_processamento")
        .groupBy("id_pedido")
        .agg(F.min("data_processamento").alias("flagged_at"))
    )
    return (
        join_lookup(orders, flagged_orders, "id_pedido")
        .groupBy("id_cliente", "id_pedido")
        .agg(F.min(greatest("data_criacao", "flagged_at")).alias("at"))
        .drop("id_pedido")
    )


def compute_velocity(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute recent order counts and known fraud for each customer and order timestamp.

    Only events strictly before that timestamp are counted, which prevents data leakage.

    The order count for a lookback window is the difference between two snapshots of the customer's
    running count: one at the order timestamp and one at the start of the window. This avoids a
    self-join, which would be expensive for high-volume customers.
    """
    valid_orders = filter_not_null(orders, "id_cliente", "data_criacao").select(
        "id_cliente", "id_pedido", "data_criacao"
    )
    lookback = col("lookback")
    snapshots = (
        valid_orders.groupBy("id_cliente", "data_criacao")
        .agg(count("*").alias("n_orders"))
        .withColumn("lookback", explode(lit([0, *LOOKBACK_WINDOWS.values()])))
        .withColumns({"at": add_micros("data_criacao", -lookback), "n_flagged": lit(0)})
    )
    fraud_events = materialize_if_large(
        _get_fraud_known_times(valid_orders, payments), "flags"
    ).withColumn("n_flagged", lit(1))
    timeline = with_running_aggregates(
        snapshots.unionByName(fraud_events, allowMissingColumns=True),
        "id_cliente",
        # Break timestamp ties with window starts first, then orders, then fraud events.
        ["at", "n_flagged", -lookback],
        find_hot_keys(valid_orders, "id_cliente"),
        orders_so_far=sum_before(when(lookback == 0, col("n_orders"))),
        flagged_so_far=sum_before("n_flagged"),
        previous_at=max_before(when(lookback == 0, col("at"))),
    )

    def get_snapshot(col_name: str, offset_micros: int = 0) -> Column:
        return F.max(when(lookback == offset_micros, col(col_name)))

    return (
        filter_not_null(timeline, "data_criacao")
        .groupBy("id_cliente", "data_criacao")
        .agg(
            *(
                (
                    get_snapshot("orders_so_far")
                    - get_snapshot("orders_so_far", offset)
                ).alias(name)
                for name, offset in LOOKBACK_WINDOWS.items()
            ),
            (
                elapsed_micros(get_snapshot("previous_at"), "data_criacao") / SECOND
            ).alias("seconds_since_previous"),
            get_snapshot("flagged_so_far").alias("n_flagged_before"),
        )
    )


def customer_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer order velocity and known fraud as of each order, for reviewing declines."""
    return compute_velocity(*read_sales(spark, data_dir))
