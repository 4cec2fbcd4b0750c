"""Alerts for orders with no approved payment by their deadline."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, lit, sequence, when
from pyspark.sql.types import BooleanType, LongType, StringType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from tillsift.functions.aggregates import sum_columns
from tillsift.functions.outcomes import is_false_decline
from tillsift.functions.periods import DAY, HOUR, period_index, add_micros
from tillsift.operators.filters import filter_not_null
from tillsift.operators.running import sum_before, with_running_aggregates
from tillsift.operators.skew import find_hot_keys, join_lookup
from tillsift.runtime.scratch import materialize, new_scratch_path, scratch_scope
from tillsift.schemas import layout
from tillsift.sources.batches import UpsertTable
from tillsift.sources.history import CompactedHistory
from tillsift.sources.tables import stream_table
from tillsift.streaming.launch import AVAILABLE_NOW_TRIGGER, Trigger, start_stream

PAYMENT_PERIOD = 72 * HOUR
PERIOD_DAYS = -(-PAYMENT_PERIOD // DAY)

ORDER_KEY = ["id_pedido", "data_criacao"]
COUNT_FIELDS = dict.fromkeys(
    ["n_payments", "n_false_declines", "n_approved"], LongType()
)

# Events by order ID and timestamp: either an order creation or increments to the payment counts.
EVENTS_SCHEMA = layout(
    id_pedido=StringType(), at=TimestampType(), is_order=BooleanType(), **COUNT_FIELDS
)
PAYMENT_COUNTS_SCHEMA = layout(
    id_pedido=StringType(), data_criacao=TimestampType(), **COUNT_FIELDS
)


class UnpaidOrderMonitor:
    """Tracks payment counts for each order between its creation and its deadline.

    An order has an active alert while its approved count is zero. A late-arriving approval with an
    event time in that window updates the counts and clears the alert. Events are partitioned by
    day, and each micro-batch reads only the days within 72 hours of its events.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark, self._store = spark, store
        self._events = CompactedHistory(
            spark,
            f"{store}/events",
            EVENTS_SCHEMA,
            period_index("at", DAY),
            _aggregate_events,
        )
        self._tallies = UpsertTable(
            spark, f"{store}/tallies", PAYMENT_COUNTS_SCHEMA, ORDER_KEY
        )

    def start(
        self,
        orders: DataFrame,
        payments: DataFrame,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start the streaming query over orders and payments."""
        order_events = orders.select(
            "id_pedido", col("data_criacao").alias("at"), lit(True).alias("is_order")
        )
        count_flags = (lit(True), is_false_decline(), col("status"))
        payment_events = payments.select(
            "id_pedido",
            col("data_processamento").alias("at"),
            lit(False).alias("is_order"),
            *(
                flag.cast("bigint").alias(name)
                for name, flag in zip(COUNT_FIELDS, count_flags)
            ),
        )
        events = filter_not_null(
            order_events.unionByName(payment_events, allowMissingColumns=True),
            "id_pedido",
            "at",
        )
        writer = events.writeStream.foreachBatch(self._add_batch)
        return start_stream(self._spark, writer, self._store, trigger)

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return active alerts, optionally limited to those with a deadline before ``as_of``."""
        deadline = add_micros("data_criacao", PAYMENT_PERIOD).alias("deadline")
        unpaid = self._tallies.read().filter(col("n_approved") == 0)
        alerts = unpaid.select(*ORDER_KEY, deadline, "n_payments", "n_false_declines")
        return alerts if as_of is None else alerts.filter(col("deadline") < as_of)

    def _add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self._events.add(batch_df, batch_id)
        with scratch_scope(self._spark):
            events = self._affected_by(new_events, batch_id) if batch_id else new_events
            self._tallies.write(_count_timely_payments(events), batch_id)

    def _affected_by(self, new_events: DataFrame, batch_id: int) -> DataFrame:
        """Return the orders a batch may affect and all payments needed to recompute their counts."""
        day = period_index("at", DAY)
        window_days = explode(sequence(day - PERIOD_DAYS, day + PERIOD_DAYS)).alias(
            "day"
        )
        exploded_events = new_events.select("id_pedido", "at", window_days)
        revises_orders = bool_or(col("day") <= day).alias("revises_orders")
        affected_keys = exploded_events.groupBy("id_pedido", "day").agg(revises_orders)
        candidate_events = new_events.union(
            self._events.look_back(batch_id, exploded_events.select("day"))
        )
        matched_events = join_lookup(
            candidate_events.withColumn("day", day), affected_keys, ["id_pedido", "day"]
        )
        required_events = matched_events.filter(
            col("revises_orders") | ~col("is_order")
        )
        return materialize(required_events.select(EVENTS_SCHEMA.names), "events")


def _aggregate_events(events: DataFrame) -> DataFrame:
    return events.groupBy("id_pedido", "at", "is_order").agg(
        *sum_columns(*COUNT_FIELDS)
    )


def _count_timely_payments(events: DataFrame) -> DataFrame:
    """Return one row per distinct order with its payment counts from creation through deadline.

    Each count is the order ID's running total just after the deadline minus its total just before
    creation. This avoids a many-to-many join when an ID has many orders and many payments.
    """
    start_marker = lit(-1)
    payment_marker = lit(0)
    end_marker = lit(1)
    # Emit two timeline rows per order (window start and end) and one per payment in a single scan.
    markers = when(col("is_order"), array(start_marker, end_marker)).otherwise(
        array(payment_marker)
    )
    offset_micros = when(col("side") == end_marker, PAYMENT_PERIOD).otherwise(0)
    marked_events = events.select(
        "id_pedido", "at", explode(markers).alias("side"), *COUNT_FIELDS
    )
    timeline = marked_events.withColumn("at", add_micros("at", offset_micros))
    hot_keys = find_hot_keys(events, "id_pedido")
    running_totals = {f"{name}_so_far": sum_before(name) for name in COUNT_FIELDS}
    return (
        with_running_aggregates(
            timeline, "id_pedido", ["at", "side"], hot_keys, fan_out=2, **running_totals
        )
        .filter(col("side") != payment_marker)
        .withColumn("data_criacao", add_micros("at", -offset_micros))
        .groupBy(ORDER_KEY)
        .agg(
            *(
                (F.max(total_col) - F.min(total_col)).alias(name)
                for name, total_col in zip(COUNT_FIELDS, running_totals)
            )
        )
    )


def stream_unpaid_timeouts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Return an alert for each streamed order with no approved payment within 72 hours."""
    monitor = UnpaidOrderMonitor(
        spark, store or new_scratch_path(spark, "unpaid-alerts")
    )
    orders = stream_table(spark, data_dir, "pedidos")
    monitor.start(
        orders, stream_table(spark, data_dir, "pagamentos")
    ).awaitTermination()
    return monitor.read()
