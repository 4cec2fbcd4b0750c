"""The main job: build the sorted annual Parquet report from the order and payment feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.jobs.guards import guarded
from tillsift.jobs.settings import ReportSettings
from tillsift.plans.reporting.report import (
    PREVIEW_ROWS,
    get_top_report_rows,
    sort_report,
)
from tillsift.plans.reporting.sides import (
    ORDER_FIELDS,
    PAYMENT_FIELDS,
    join_report_sides,
    union_report_sides,
)
from tillsift.runtime.scratch import materialize
from tillsift.sources.feeds import read_orders, read_payments, warn_if_empty
from tillsift.sources.tables import replace_table


def run_report_job(spark: SparkSession, settings: ReportSettings) -> DataFrame:
    """Overwrite the output path with the report, print a preview, and return the written table.

    Each feed is parsed once. A corrupt record, or a malformed value in a field the report reads,
    aborts the job before the stored report is modified, regardless of the record's year or outcome.
    An empty feed logs a warning and produces an empty report. The session is left running.
    """
    feed_paths = [settings.orders_path, settings.payments_path]
    with guarded(
        spark, "The report job", reads=feed_paths, writes=[settings.output_path]
    ):
        orders, payments, sides = _parse_feeds(spark, settings)
        report = replace_table(
            sort_report(join_report_sides(sides, sides)), settings.output_path
        )
        # A feed can only be empty if both the report and that feed's side of the join are empty.
        if report.select("id_pedido").first() is None:
            if sides.filter(sides.is_order).isEmpty():
                warn_if_empty(orders, settings.orders_path)
            if sides.filter(~sides.is_order).isEmpty():
                warn_if_empty(payments, settings.payments_path)
        get_top_report_rows(report).show(PREVIEW_ROWS, truncate=False)
    return report


def _parse_feeds(
    spark: SparkSession, settings: ReportSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the orders, the payments, and the materialized union of the report's join sides."""
    orders_path = settings.orders_path
    payments_path = settings.payments_path
    orders = read_orders(spark, orders_path, ORDER_FIELDS, **settings.order_options)
    payments = read_payments(
        spark, payments_path, PAYMENT_FIELDS, **settings.payment_options
    )
    sides = materialize(
        union_report_sides(orders, payments, settings.year, settings.zone), "sides"
    )
    return orders, payments, sides
