"""Payment ingestion: parse incoming feed lines and deduplicate redelivered payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    current_timestamp,
    format_string,
    isnull,
    raise_error,
    trunc,
    when,
)
from pyspark.sql.types import BooleanType, DateType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from tillsift.functions.outcomes import is_false_decline
from tillsift.functions.periods import DAY, elapsed_micros, utc_date
from tillsift.plans.reporting.steps import flatten_assessment
from tillsift.runtime.scratch import new_scratch_path
from tillsift.schemas import PAYMENTS_SCHEMA
from tillsift.sources.batches import AppendOnlyTable
from tillsift.sources.lines import payment_feed
from tillsift.sources.tables import read_parquet, stream_table
from tillsift.streaming.launch import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    start_stream,
    start_update_stream,
)

LATENESS_THRESHOLD = 45 * DAY

INGESTED_PAYMENTS_SCHEMA = StructType(
    [
        *PAYMENTS_SCHEMA,
        StructField("is_late", BooleanType()),
        StructField("pay_month", DateType()),
    ]
)
FLAT_PAYMENTS_SCHEMA = StructType(
    [*PAYMENTS_SCHEMA[:-1], *PAYMENTS_SCHEMA["avaliacao_fraude"].dataType]
)


class PaymentIngest:
    """Parses incoming feed lines into typed payments, partitioned by UTC month of processing."""

    def __init__(self, spark: SparkSession, store: str):
        self._spark, self._store = spark, store

    def start(
        self,
        lines: DataFrame,
        late_after: int = LATENESS_THRESHOLD,
        trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    ) -> StreamingQuery:
        """Start or resume ingestion. A malformed record fails the query with its file and line.

        A payment ``is_late`` if its file arrived more than ``late_after`` microseconds after the
        payment was processed.
        """
        feed = payment_feed()
        error_message = format_string(
            "Malformed payment (%s) in %s, line %d.", "reason", "arquivo", "num_linha"
        )
        is_late = (
            elapsed_micros("data_processamento", "recebido_em") > late_after
        ).eqNullSafe(True)
        payments = feed.parse(feed.records(lines)).select(
            *PAYMENTS_SCHEMA.names,
            when(isnull("reason"), is_late)
            .otherwise(raise_error(error_message))
            .alias("is_late"),
            trunc(utc_date("data_processamento"), "month").alias("pay_month"),
        )
        writer = payments.writeStream.format("parquet").partitionBy("pay_month")
        writer = writer.option("path", f"{self._store}/payments")
        return start_stream(self._spark, writer, self._store, trigger)

    def read(self) -> DataFrame:
        """Return the payments ingested so far."""
        return read_parquet(
            self._spark, f"{self._store}/payments", INGESTED_PAYMENTS_SCHEMA
        )


class PaymentDeduplicator:
    """Emits only the first occurrence of each payment, however late a duplicate arrives."""

    def __init__(self, spark: SparkSession, store: str):
        self._spark, self._store = spark, store
        self._payments = AppendOnlyTable(
            spark, f"{store}/payments", FLAT_PAYMENTS_SCHEMA
        )

    def start(
        self, payments: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume deduplicating payments on all columns, treating nulls as equal."""
        # ``dropDuplicates`` would shuffle every duplicate to one task; partial aggregation combines
        # them first. ``current_timestamp`` is constant within a batch, so equal min and max times
        # mean that the payment did not appear in an earlier batch.
        new_payments = (
            flatten_assessment(payments)
            .withColumn("batch_time", current_timestamp())
            .groupBy(FLAT_PAYMENTS_SCHEMA.names)
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
        )
        return start_update_stream(new_payments, self._payments, self._store, trigger)

    def read(self) -> DataFrame:
        """Return distinct payments, with the assessment flattened to ``fraude`` and ``score``."""
        return self._payments.read()


def stream_payments_ingest(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest the payment stream and count payments, late arrivals and false declines per day."""
    ingest = PaymentIngest(spark, store or new_scratch_path(spark, "ingest"))
    ingest.start(stream_table(spark, data_dir, "pagamentos_json")).awaitTermination()
    by_day = ingest.read().groupBy(utc_date("data_processamento").alias("pay_date"))
    return by_day.agg(
        count("*").alias("n_payments"),
        count_if("is_late").alias("n_late"),
        count_if(is_false_decline()).alias("n_false_declines"),
    )


def stream_payment_dedup(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Deduplicate the payment stream so that redeliveries do not inflate the report."""
    deduplicator = PaymentDeduplicator(
        spark, store or new_scratch_path(spark, "unique-payments")
    )
    deduplicator.start(stream_table(spark, data_dir, "pagamentos")).awaitTermination()
    return deduplicator.read()
