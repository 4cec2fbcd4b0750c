"""Track the current state of each order, including its latest payment outcome."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from tillsift.functions.aggregates import any_true
from tillsift.functions.outcomes import decline_counts
from tillsift.operators.filters import filter_not_null
from tillsift.runtime.scratch import new_scratch_path
from tillsift.schemas import layout
from tillsift.sources.batches import UpsertTable
from tillsift.sources.tables import stream_table
from tillsift.streaming.launch import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_update_stream,
)

ORDER_STATES_SCHEMA = layout(
    id_pedido=StringType(),
    n_payments=LongType(),
    n_false_declines=LongType(),
    ever_approved=BooleanType(),
    last_processed_at=TimestampType(),
    last_status=BooleanType(),
    last_method=StringType(),
)


class OrderStateTracker:
    """Upserts the state of the orders affected by each batch of payments.

    The latest payment is chosen by event time (``data_processamento``), with status and method as
    tiebreakers, so a late-arriving older payment never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark, self._store = spark, store
        self._states = UpsertTable(
            spark, f"{store}/states", ORDER_STATES_SCHEMA, ["id_pedido"]
        )

    def start(
        self, payments: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume processing a stream of payments."""
        attempt = struct(
            col("data_processamento").alias("last_processed_at"),
            col("status").alias("last_status"),
            col("forma_pagamento").alias("last_method"),
        )
        order_states = (
            filter_not_null(payments, "id_pedido")
            .groupBy("id_pedido")
            .agg(
                *decline_counts(),
                any_true(col("status")).alias("ever_approved"),
                F.max(attempt).alias("latest"),
            )
            .select("*", "latest.*")
        )
        return start_update_stream(order_states, self._states, self._store, trigger)

    def read(self) -> DataFrame:
        """Return the current state of every order with at least one payment."""
        return self._states.read()


def stream_order_state(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Maintain one row per order with its latest payment outcome, from the payment stream."""
    tracker = OrderStateTracker(spark, store or new_scratch_path(spark, "order-states"))
    tracker.start(stream_table(spark, data_dir, "pagamentos")).awaitTermination()
    return tracker.read()
