"""Detect bursts of declined attempts on one order, a sign of card testing or a stuck checkout."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, lit, when
from pyspark.sql.types import LongType, StringType, TimestampType
from pyspark.sql.streaming import StreamingQuery

from tillsift.functions.outcomes import verdict
from tillsift.functions.periods import MINUTE, elapsed_micros, period_index
from tillsift.operators.filters import filter_not_null
from tillsift.runtime.scratch import new_scratch_path
from tillsift.schemas import layout
from tillsift.sources.batches import AppendOnlyTable, UpsertTable
from tillsift.sources.tables import stream_table
from tillsift.streaming.launch import AVAILABLE_NOW_TRIGGER, Trigger, start_stream

MAX_GAP = 10 * MINUTE
MIN_DECLINES = 3

SESSIONS_SCHEMA = layout(
    id_pedido=StringType(),
    started_at=TimestampType(),
    ended_at=TimestampType(),
    n_declines=LongType(),
    n_legitimate=LongType(),
)


class RetryBurstDetector:
    """Sessionizes each order's declines with a maximum gap of ten minutes.

    A late row can merge two sessions. Spark's session windows would shuffle all of an order's
    declines to one task, and cannot update a session. Instead, each batch is pre-aggregated into
    one partial session per order and ten-minute tumbling window. The number of partial and merged
    sessions is then bounded by the time range, however often an order is retried.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark, self._store = spark, store
        self._pieces = AppendOnlyTable(spark, f"{store}/pieces", SESSIONS_SCHEMA)
        self._runs = UpsertTable(
            spark, f"{store}/runs", SESSIONS_SCHEMA, ["id_pedido", "started_at"]
        )

    def start(
        self, payments: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume processing a stream of payments."""
        declines = (
            filter_not_null(payments, "id_pedido", "data_processamento")
            .filter(~col("status"))
            .select("id_pedido", "data_processamento", (~verdict()).alias("legitimate"))
        )
        writer = declines.writeStream.foreachBatch(self._add_batch)
        return start_stream(self._spark, writer, self._store, trigger)

    def read(self, min_declines: int = MIN_DECLINES) -> DataFrame:
        """Return the sessions with at least ``min_declines`` declines, including open ones."""
        return self._runs.read().filter(col("n_declines") >= min_declines)

    def _add_batch(self, declines: DataFrame, batch_id: int) -> None:
        partial_sessions = declines.groupBy(
            "id_pedido", period_index("data_processamento", MAX_GAP)
        ).agg(
            F.min("data_processamento").alias("started_at"),
            F.max("data_processamento").alias("ended_at"),
            count("*").alias("n_declines"),
            count_if("legitimate").alias("n_legitimate"),
        )
        partial_sessions = self._pieces.write(partial_sessions, batch_id)
        existing = self._runs.read(
            before=batch_id, among=partial_sessions.select("id_pedido").distinct()
        )
        self._runs.write(
            _merge_sessions(filter_not_null(existing, "n_declines"), partial_sessions),
            batch_id,
        )


def _merge_sessions(existing: DataFrame, partial_sessions: DataFrame) -> DataFrame:
    """Return new and updated sessions, plus a null-valued tombstone for each one merged away."""
    intervals = existing.withColumn("is_stored", lit(True)).unionByName(
        partial_sessions.withColumn("is_stored", lit(False))
    )
    window = Window.partitionBy("id_pedido").orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = ~(
        elapsed_micros(max_prior_end, "started_at") <= MAX_GAP
    ).eqNullSafe(True)
    sessionized = intervals.withColumn(
        "opened_at", when(is_session_start, col("started_at"))
    ).withColumn("run_start", F.max("opened_at").over(window))
    updates = (
        sessionized.groupBy("id_pedido", col("run_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("n_declines").alias("n_declines"),
            F.sum("n_legitimate").alias("n_legitimate"),
            bool_and("is_stored").alias("is_unchanged"),
        )
        .filter(~col("is_unchanged"))
    )
    tombstones = sessionized.filter(
        col("is_stored") & (col("started_at") > col("run_start"))
    )
    return updates.unionByName(
        tombstones.select("id_pedido", "started_at"), allowMissingColumns=True
    )


def stream_retry_bursts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Detect bursts of three or more declined attempts on one order in the payment stream."""
    detector = RetryBurstDetector(spark, store or new_scratch_path(spark, "bursts"))
    detector.start(stream_table(spark, data_dir, "pagamentos")).awaitTermination()
    return detector.read()
