"""Streaming false decline metrics: rates over a sliding window, and order value by state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, window
from pyspark.sql.types import DoubleType, LongType, StringType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from tillsift.functions.aggregates import sum_columns
from tillsift.functions.money import order_total
from tillsift.functions.outcomes import decline_counts
from tillsift.functions.periods import REPORT_YEAR
from tillsift.operators.copies import COPY_COUNT_COL, counted
from tillsift.operators.filters import filter_not_null
from tillsift.operators.skew import join_lookup
from tillsift.plans.reporting.report import (
    filter_by_creation_year,
    filter_false_declines,
)
from tillsift.runtime.scratch import (
    materialize_if_large,
    new_scratch_path,
    scratch_scope,
)
from tillsift.schemas import layout
from tillsift.sources.batches import UpsertTable
from tillsift.sources.history import CompactedHistory, order_id_bucket
from tillsift.sources.tables import read_table, stream_table
from tillsift.streaming.launch import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
    start_update_stream,
    require_matching_settings,
)

WINDOWS_SCHEMA = layout(
    window_start=TimestampType(),
    forma_pagamento=StringType(),
    n_payments=LongType(),
    n_false_declines=LongType(),
    rate=DoubleType(),
)
DECLINED_IDS_SCHEMA = layout(id_pedido=StringType(), **{COPY_COUNT_COL: LongType()})
STATE_TOTALS_SCHEMA = layout(
    uf=StringType(),
    n_orders=LongType(),
    n_report_rows=LongType(),
    total_value=DoubleType(),
)


class DeclineRateMonitor:
    """Tracks each payment method's false decline rate in one-hour windows sliding by 15 minutes."""

    def __init__(self, spark: SparkSession, store: str):
        self._spark, self._store = spark, store
        keys = ["window_start", "forma_pagamento"]
        self._windows = UpsertTable(spark, f"{store}/windows", WINDOWS_SCHEMA, keys)

    def start(
        self, payments: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume processing payments, upserting the windows affected by each batch."""
        sliding_window = window("data_processamento", "1 hour", "15 minutes")
        rates = (
            payments.groupBy(sliding_window, "forma_pagamento")
            .agg(*decline_counts())
            .withColumn("window_start", col("window.start"))
            .withColumn("rate", col("n_false_declines") / col("n_payments"))
        )
        return start_update_stream(rates, self._windows, self._store, trigger)

    def read(self) -> DataFrame:
        """Return the current metrics for every window with at least one payment."""
        return self._windows.read()


class DeclinedValueMonitor:
    """Joins streamed false declines to a static orders table and maintains totals by state.

    An order row's value is counted once, on its first false decline. Every false decline adds one
    report row per matching order row.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark, self._store = spark, store
        self._declined = CompactedHistory(
            spark, f"{store}/declined", DECLINED_IDS_SCHEMA, order_id_bucket(), counted
        )
        self._totals = UpsertTable(
            spark, f"{store}/totals", STATE_TOTALS_SCHEMA, ["uf"]
        )

    def start(
        self,
        orders: DataFrame,
        payments: DataFrame,
        year: int,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start or resume joining a stream of payments to the static orders created in ``year``.

        Raises ``ValueError`` if the store was started with a different year.
        """
        require_matching_settings(self._spark, self._store, year=year)
        order_totals = filter_by_creation_year(orders, year).select(
            "id_pedido", "uf", order_total().alias("total")
        )
        declines = filter_not_null(filter_false_declines(payments), "id_pedido").select(
            "id_pedido"
        )
        writer = declines.writeStream.foreachBatch(
            partial(self._add_batch, order_totals)
        )
        return start_stream(self._spark, writer, self._store, trigger)

    def read(self) -> DataFrame:
        """Return the current totals for every state with an affected order."""
        return self._totals.read()

    def _add_batch(self, orders: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(self._spark):
            declined_ids = self._mark_new(
                self._declined.add(batch_df, batch_id), batch_id
            )
            increments = join_lookup(orders, declined_ids, "id_pedido").select(
                "uf",
                col("is_new").cast("bigint").alias("n_orders"),
                col(COPY_COUNT_COL).alias("n_report_rows"),
                when(col("is_new"), col("total")).alias("total_value"),
            )
            totals = (
                increments.unionByName(self._totals.read(before=batch_id))
                .groupBy("uf")
                .agg(*sum_columns("n_orders", "n_report_rows", "total_value"))
            )
            self._totals.write(totals, batch_id)

    def _mark_new(self, declined_ids: DataFrame, batch_id: int) -> DataFrame:
        """Add ``is_new``, which is true if the order ID had no false decline in earlier batches."""
        if not batch_id:
            return declined_ids.withColumn("is_new", lit(True))
        history = self._declined.look_back(
            batch_id, declined_ids.select(order_id_bucket())
        )
        seen_ids = join_lookup(
            history.select("id_pedido"), declined_ids, "id_pedido", "left_semi"
        )
        seen_ids = seen_ids.distinct().withColumn("is_new", lit(False))
        return materialize_if_large(
            declined_ids.join(seen_ids, "id_pedido", "left").fillna({"is_new": True}),
            "ids",
        )


def stream_decline_windows(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Compute each payment method's false decline rate over a one-hour sliding window."""
    monitor = DeclineRateMonitor(
        spark, store or new_scratch_path(spark, "decline-windows")
    )
    monitor.start(stream_table(spark, data_dir, "pagamentos")).awaitTermination()
    return monitor.read()


def stream_declined_value_by_state(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    store: str | None = None,
) -> DataFrame:
    """Maintain running totals of falsely declined order value by state."""
    monitor = DeclinedValueMonitor(
        spark, store or new_scratch_path(spark, "declined-value")
    )
    orders = read_table(spark, data_dir, "pedidos")
    monitor.start(
        orders, stream_table(spark, data_dir, "pagamentos"), year
    ).awaitTermination()
    return monitor.read()
