"""Intermediate report steps as standalone extracts, for tracing rows or downstream use."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.functions.periods import REPORT_YEAR
from tillsift.plans.reporting.report import (
    build_counted_pairs,
    filter_by_creation_year,
    filter_false_declines,
    join_orders_payments,
    sort_report,
    with_order_total,
)
from tillsift.sources.tables import read_sales, read_table


def flatten_assessment(payments: DataFrame) -> DataFrame:
    """Flatten the fraud assessment struct into the ``fraude`` and ``score`` columns."""
    return payments.select("*", "avaliacao_fraude.*").drop("avaliacao_fraude")


def order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order row with its total."""
    return with_order_total(read_table(spark, data_dir, "pedidos"))


def orders_in_year(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the order rows created in ``year``."""
    return filter_by_creation_year(read_table(spark, data_dir, "pedidos"), year)


def declined_legitimate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every declined but legitimate payment with its fraud score."""
    return flatten_assessment(
        filter_false_declines(read_table(spark, data_dir, "pagamentos"))
    )


def order_payment_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to payments across all years and outcomes, using the report schema."""
    return join_orders_payments(*read_sales(spark, data_dir))


def report_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all orders to their payments and sort by the report sort keys."""
    return sort_report(build_counted_pairs(*read_sales(spark, data_dir)))
