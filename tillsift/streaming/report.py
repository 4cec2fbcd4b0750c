"""Build the report incrementally from the order and payment streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from tillsift.functions.periods import REPORT_YEAR
from tillsift.operators.copies import COPY_COUNT_COL, counted, explode_copies
from tillsift.operators.skew import join_lookup
from tillsift.plans.reporting.sides import (
    JOIN_SIDES_SCHEMA,
    join_report_sides,
    union_report_sides,
)
from tillsift.runtime.scratch import materialize, new_scratch_path, scratch_scope
from tillsift.schemas import REPORT_SCHEMA
from tillsift.sources.batches import AppendOnlyTable
from tillsift.sources.history import CompactedHistory, order_id_bucket
from tillsift.sources.tables import stream_table
from tillsift.streaming.launch import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
    require_matching_settings,
)

COUNTED_SIDES_SCHEMA = StructType(
    [*JOIN_SIDES_SCHEMA, StructField(COPY_COUNT_COL, LongType())]
)
REPORT_WITH_RUN_SCHEMA = StructType(
    [*REPORT_SCHEMA, StructField("run_no", IntegerType())]
)


class StreamingReport:
    """Appends a report row once both its order and payment arrive, with no limit on lateness.

    Spark's stream-stream join would keep all payments for a hot order ID in one task's state.
    Instead, both join sides are stored as row counts in a compacted table, and each micro-batch
    looks up its order IDs there.
    """

    def __init__(self, spark: SparkSession, store: str):
        self._spark, self._store = spark, store
        self._sides = CompactedHistory(
            spark, f"{store}/sides", COUNTED_SIDES_SCHEMA, order_id_bucket(), counted
        )
        self._report = AppendOnlyTable(spark, f"{store}/report", REPORT_WITH_RUN_SCHEMA)

    def start(
        self,
        orders: DataFrame,
        payments: DataFrame,
        year: int,
        time_zone: str = "UTC",
        run_no: int = 1,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start the streaming query, tagging newly appended rows with ``run_no``.

        Raises if the store was initialized with a different year or time zone.
        """
        require_matching_settings(self._spark, self._store, year=year, zone=time_zone)
        join_sides = union_report_sides(orders, payments, year, time_zone)
        writer = join_sides.writeStream.foreachBatch(partial(self._add_batch, run_no))
        return start_stream(self._spark, writer, self._store, trigger)

    def read(self) -> DataFrame:
        """Return the current report, unordered, with the ``run_no`` that added each row."""
        return self._report.read()

    def _add_batch(self, run_no: int, batch_df: DataFrame, batch_id: int) -> None:
        new_rows = self._sides.add(batch_df, batch_id)
        with scratch_scope(self._spark):
            joined = (
                self._new_pairs(new_rows, batch_id)
                if batch_id
                else join_report_sides(new_rows, new_rows)
            )
            self._report.write(
                explode_copies(joined).withColumn("run_no", lit(run_no)), batch_id
            )

    def _new_pairs(self, new_rows: DataFrame, batch_id: int) -> DataFrame:
        bucket_history = self._sides.look_back(
            batch_id, new_rows.select(order_id_bucket())
        )
        order_ids = new_rows.select("id_pedido").distinct()
        prior_rows = materialize(
            join_lookup(bucket_history, order_ids, "id_pedido", "left_semi"), "earlier"
        )
        return join_report_sides(new_rows, new_rows.union(prior_rows)).union(
            join_report_sides(prior_rows, new_rows)
        )


def stream_report(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    store: str | None = None,
) -> DataFrame:
    """Produce the report from the order and payment tables read as streams."""
    report = StreamingReport(spark, store or new_scratch_path(spark, "live-report"))
    orders = stream_table(spark, data_dir, "pedidos")
    report.start(
        orders, stream_table(spark, data_dir, "pagamentos"), year
    ).awaitTermination()
    return report.read().drop("run_no")
