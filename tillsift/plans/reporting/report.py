"""Yearly report of orders with a false decline: a declined payment assessed as legitimate.

Each report row is an order row joined to a false decline on the exact order id. Rows are not
deduplicated, so m orders and n payments produce m * n rows. Each attempt is evaluated independently:
an order that was approved on another attempt still appears. Duplicate rows are collapsed into one
row with a count for joins and sorts.
"""

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, explode, least, lit, row_number, sequence

from tillsift.functions.money import order_total
from tillsift.functions.outcomes import has_outcome
from tillsift.functions.periods import BUSINESS_ZONE, REPORT_YEAR, in_year, local_date
from tillsift.operators.copies import (
    COPY_COUNT_COL,
    explode_copies,
    explode_copies_sorted,
    join_with_counts,
)
from tillsift.operators.skew import join_lookup
from tillsift.runtime.scratch import materialize
from tillsift.schemas import REPORT_SCHEMA
from tillsift.sources.tables import read_sales, read_table

log = logging.getLogger(__name__)

# The last two columns are tie-breakers that make previews and exports deterministic.
REPORT_SORT_KEYS = ("uf", "forma_pagamento", "data_pedido", "id_pedido", "valor_total")
PREVIEW_ROWS = 20


def with_order_total(orders: DataFrame) -> DataFrame:
    """Add ``valor_total``. Rows with null, zero or negative totals are kept."""
    return orders.withColumn("valor_total", order_total())


def filter_by_creation_year(
    orders: DataFrame, year: int, zone: str = "UTC"
) -> DataFrame:
    """Return orders created in ``year`` in the given time zone, dropping null timestamps."""
    return orders.filter(in_year("data_criacao", year, zone))


def filter_by_outcome(payments: DataFrame, approved: bool, fraud: bool) -> DataFrame:
    """Return payments with the given status and fraud verdict."""
    return payments.filter(has_outcome(approved, fraud))


def filter_false_declines(payments: DataFrame) -> DataFrame:
    """Return payments that were declined despite being assessed as legitimate."""
    return filter_by_outcome(payments, approved=False, fraud=False)


def select_order_columns(orders: DataFrame) -> DataFrame:
    """Select the report columns that come from orders."""
    return with_order_total(orders).select(
        "id_pedido", "uf", "valor_total", col("data_criacao").alias("data_pedido")
    )


def select_payment_columns(payments: DataFrame) -> DataFrame:
    """Select the report columns that come from payments."""
    return payments.select("id_pedido", "forma_pagamento")


def build_counted_pairs(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return the distinct rows of :func:`join_orders_payments` with their ``n_copies`` counts."""
    pairs = join_with_counts(
        select_order_columns(orders), select_payment_columns(payments), "id_pedido"
    )
    return pairs.select(*REPORT_SCHEMA.names, COPY_COUNT_COL)


def build_counted_report(
    orders: DataFrame, payments: DataFrame, year: int, zone: str = "UTC"
) -> DataFrame:
    """Return the distinct report rows for ``year`` with their ``n_copies`` counts."""
    return build_counted_pairs(
        filter_by_creation_year(orders, year, zone), filter_false_declines(payments)
    )


def join_orders_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Inner join orders to payments on non-null order id and return the report columns."""
    return explode_copies(build_counted_pairs(orders, payments))


def report_rows(
    orders: DataFrame, payments: DataFrame, year: int, zone: str = "UTC"
) -> DataFrame:
    """Return the unsorted report rows for ``year``."""
    return explode_copies(build_counted_report(orders, payments, year, zone))


def sort_report(counted_pairs: DataFrame) -> DataFrame:
    """Explode counted pairs, sorted by state, payment method and order time (ascending, nulls first)."""
    return explode_copies_sorted(counted_pairs, REPORT_SORT_KEYS)


def build_report(
    orders: DataFrame, payments: DataFrame, year: int, zone: str = "UTC"
) -> DataFrame:
    """Build the sorted report for ``year``. Log and re-raise if a required column is missing."""
    try:
        return sort_report(build_counted_report(orders, payments, year, zone))
    except AnalysisException as error:
        log.error("Cannot build the report for %d: %s", year, error)
        raise


def count_declines_per_order(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Join each order row to its false decline count per payment method (``n_rows``).

    Summaries use this instead of the report to avoid exploding duplicates only to re-aggregate them.
    """
    declines = filter_false_declines(payments).groupBy("id_pedido", "forma_pagamento")
    return join_lookup(orders, declines.agg(count("*").alias("n_rows")), "id_pedido")


def filter_wrongly_declined_orders(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return order rows with at least one false decline, without join fan-out."""
    declined_ids = filter_false_declines(payments).select("id_pedido").distinct()
    return join_lookup(orders, declined_ids, "id_pedido", "left_semi")


def get_top_report_rows(df: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows in report order, using a per-partition top-n, not a global sort."""
    return df.orderBy(*REPORT_SORT_KEYS).limit(n)


def declined_legitimate_report(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the sorted report of a year's orders joined to their declined but legitimate payments."""
    return build_report(*read_sales(spark, data_dir), year)


def report_preview(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR, n: int = PREVIEW_ROWS
) -> DataFrame:
    """Print the first ``n`` sorted report rows untruncated, and return them with row numbers."""
    top_counted_rows = get_top_report_rows(
        build_counted_report(*read_sales(spark, data_dir), year), n
    )
    copy_index = explode(sequence(lit(1), least(COPY_COUNT_COL, lit(n))))
    top_rows = get_top_report_rows(
        top_counted_rows.withColumn(COPY_COUNT_COL, copy_index), n
    ).drop(COPY_COUNT_COL)
    # The unpartitioned window is safe because its input has at most n rows.
    row_no = row_number().over(Window.orderBy(*REPORT_SORT_KEYS))
    preview = materialize(top_rows.select(row_no.alias("row_no"), "*"), "preview")
    preview.show(n, truncate=False)
    return preview


def report_business_zone(
    spark: SparkSession,
    data_dir: str,
    year: int = REPORT_YEAR,
    zone: str = BUSINESS_ZONE,
) -> DataFrame:
    """Build the report with year boundaries in the business time zone, adding local order dates."""
    report = report_rows(*read_sales(spark, data_dir), year, zone)
    return report.withColumn("local_date", local_date("data_pedido", zone))


def declined_legitimate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count declined but legitimate payments across all years, with or without a matching order."""
    payments = read_table(spark, data_dir, "pagamentos")
    return filter_false_declines(payments).agg(count("*").alias("n_payments"))
