"""Track report completeness as late files arrive, to decide when a month can be closed."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnull

from tillsift.functions.periods import REPORT_YEAR, month_label, month_index, utc_date
from tillsift.plans.reporting.report import (
    filter_by_creation_year,
    filter_false_declines,
)
from tillsift.runtime.scratch import materialize
from tillsift.sources.lines import FeedFormat, order_feed, payment_feed
from tillsift.sources.tables import read_table


def _parse_valid_records(feed: FeedFormat, lines: DataFrame, *fields: str) -> DataFrame:
    parsed = feed.parse(feed.records(lines)).select(
        "id_pedido", *fields, "recebido_em", "reason"
    )
    return materialize(parsed, feed.name).filter(isnull("reason"))


def compute_completeness(
    order_lines: DataFrame, payment_lines: DataFrame, year: int
) -> DataFrame:
    """Count report rows by order month and the UTC arrival date of the later source record.

    ``complete_share`` is the cumulative fraction of the month's rows available after that date.
    Malformed records are excluded.
    """
    arrival_date = utc_date("recebido_em")
    order_counts = (
        filter_by_creation_year(
            _parse_valid_records(order_feed(), order_lines, "data_criacao"), year
        )
        .groupBy(
            "id_pedido",
            month_index("data_criacao").alias("month"),
            arrival_date.alias("order_on"),
        )
        .agg(count("*").alias("n_orders"))
    )
    decline_counts = (
        filter_false_declines(
            _parse_valid_records(
                payment_feed(), payment_lines, "status", "avaliacao_fraude"
            )
        )
        .groupBy("id_pedido", arrival_date.alias("decline_on"))
        .agg(count("*").alias("n_declines"))
    )
    # Both sides are pre-aggregated by date, which bounds join fan-out for ids with many attempts.
    daily_counts = (
        order_counts.join(decline_counts, "id_pedido")
        .groupBy("month", greatest("order_on", "decline_on").alias("arrival_date"))
        .agg(F.sum(col("n_orders") * col("n_declines")).alias("n_rows"))
    )
    month_window = Window.partitionBy("month")
    cumulative_rows = F.sum("n_rows").over(month_window.orderBy("arrival_date"))
    return daily_counts.select(
        month_label(col("month")).alias("order_month"),
        "arrival_date",
        "n_rows",
        (cumulative_rows / F.sum("n_rows").over(month_window)).alias("complete_share"),
    )


def report_completeness(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Compute the completeness of each report month after each feed delivery."""
    order_lines = read_table(spark, data_dir, "pedidos_csv")
    return compute_completeness(
        order_lines, read_table(spark, data_dir, "pagamentos_json"), year
    )
