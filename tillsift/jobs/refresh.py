"""Incrementally refresh a stored report as feed files arrive, reading each file once."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.jobs.guards import guarded
from tillsift.jobs.settings import ReportSettings
from tillsift.plans.reporting.sides import ORDER_FIELDS, PAYMENT_FIELDS
from tillsift.sources.feeds import stream_orders, stream_payments
from tillsift.streaming.report import StreamingReport


def refresh_report(
    spark: SparkSession, settings: ReportSettings, run_no: int
) -> DataFrame:
    """Read unprocessed feed files, append the resulting report rows, and return the report.

    New rows are tagged with ``run_no``. ``settings.output_path`` holds the report and the state for
    later runs. Runs are idempotent: repeating one or resuming after a failure adds no duplicates.
    """
    orders_path, payments_path = feed_paths = (
        settings.orders_path,
        settings.payments_path,
    )
    with guarded(
        spark, f"Refresh {run_no}", reads=feed_paths, writes=[settings.output_path]
    ):
        orders = stream_orders(
            spark, orders_path, ORDER_FIELDS, **settings.order_options
        )
        payments = stream_payments(
            spark, payments_path, PAYMENT_FIELDS, **settings.payment_options
        )
        report = StreamingReport(spark, settings.output_path)
        report.start(
            orders, payments, settings.year, settings.zone, run_no
        ).awaitTermination()
    return report.read()
