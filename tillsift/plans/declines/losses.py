"""The cost of false declines: affected products, affected customers and lost sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from tillsift.functions.aggregates import any_true
from tillsift.functions.money import cents, order_total
from tillsift.functions.outcomes import is_false_decline
from tillsift.functions.periods import REPORT_YEAR
from tillsift.operators.filters import filter_not_null
from tillsift.operators.ranking import top_per_key
from tillsift.operators.running import (
    sum_before,
    sum_over_group,
    with_running_aggregates,
)
from tillsift.operators.skew import join_lookup
from tillsift.plans.reporting.report import (
    filter_by_creation_year,
    filter_wrongly_declined_orders,
)
from tillsift.sources.tables import read_sales

TOP_PRODUCTS = 5


def rank_products(
    orders: DataFrame, payments: DataFrame, year: int, top_n: int = TOP_PRODUCTS
) -> DataFrame:
    """Return each state's ``top_n`` products by wrongly declined order rows, then by name."""
    valid_orders = filter_not_null(
        filter_by_creation_year(orders, year), "produto"
    ).select("id_pedido", "uf", "produto", order_total().alias("total"))
    product_totals = (
        filter_wrongly_declined_orders(valid_orders, payments)
        .groupBy("uf", "produto")
        .agg(count("*").alias("n_orders"), F.sum("total").alias("total_value"))
    )
    ranked = top_per_key(
        product_totals, ["uf"], [desc("n_orders"), "produto"], top_n, "rank_no"
    )
    return ranked.select("uf", "rank_no", "produto", "n_orders", "total_value")


def rank_customers(orders: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Rank all customers by wrongly declined order value in cents, breaking ties by id.

    ``cumulative_share`` is the fraction of all wrongly declined value at or above each rank.
    Orders without a positive total are excluded.
    """
    order_totals = (
        filter_not_null(filter_by_creation_year(orders, year), "id_cliente")
        .select("id_pedido", "id_cliente", cents(order_total()).alias("cents"))
        .filter(col("cents") > 0)
    )
    customer_totals = (
        filter_wrongly_declined_orders(order_totals, payments)
        .groupBy("id_cliente")
        .agg(count("*").alias("n_orders"), F.sum("cents").alias("declined_cents"))
    )
    ranked = with_running_aggregates(
        customer_totals.withColumn("largest_first", -col("declined_cents")),
        keys=[],
        order=["largest_first", "id_cliente"],
        n_above=sum_before(lit(1)),
        cents_above=sum_before("declined_cents"),
        all_cents=sum_over_group("declined_cents"),
    )
    cumulative_cents = col("cents_above") + col("declined_cents")
    return ranked.select(
        *customer_totals.columns,
        (col("n_above") + 1).alias("rank_no"),
        (cumulative_cents / col("all_cents")).alias("cumulative_share"),
    )


def find_unrecovered(orders: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Return the year's order rows with a false decline and no approved payment at any time."""
    unrecovered = (
        payments.filter(is_false_decline() | col("status"))
        .groupBy("id_pedido")
        .agg(
            any_true(col("status")).alias("approved"),
            count("*").alias("n_false_declines"),
            F.max("data_processamento").alias("last_declined_at"),
        )
        .filter(~col("approved"))
        .drop("approved")
    )
    order_details = filter_by_creation_year(orders, year).select(
        "id_pedido",
        "id_cliente",
        "uf",
        order_total().alias("valor_total"),
        col("data_criacao").alias("data_pedido"),
    )
    return join_lookup(order_details, unrecovered, "id_pedido")


def top_declined_products_by_state(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report the five products with the most wrongly declined orders in each state."""
    return rank_products(*read_sales(spark, data_dir), year)


def declined_value_concentration(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Rank all customers by wrongly declined value to prioritize outreach."""
    return rank_customers(*read_sales(spark, data_dir), year)


def unrecovered_declined_orders(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Report lost sales: legitimate orders that were declined and never approved on any attempt."""
    return find_unrecovered(*read_sales(spark, data_dir), year)
