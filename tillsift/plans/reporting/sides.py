"""Both sides of the report join, filtered, projected and unioned into one table.

Jobs that persist their inputs between steps use this table. It is much smaller than the feeds, and
a single write scans both feeds in parallel.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, StructField, StructType

from tillsift.operators.copies import COPY_COUNT_COL, join_with_counts
from tillsift.operators.filters import filter_not_null
from tillsift.plans.reporting.report import (
    filter_by_creation_year,
    filter_false_declines,
    select_order_columns,
    select_payment_columns,
)
from tillsift.schemas import REPORT_SCHEMA

# Feed fields required by the report.
ORDER_FIELDS = ["id_pedido", "valor_unitario", "quantidade", "data_criacao", "uf"]
PAYMENT_FIELDS = ["id_pedido", "forma_pagamento", "status", "avaliacao_fraude"]

JOIN_SIDES_SCHEMA = StructType([*REPORT_SCHEMA, StructField("is_order", BooleanType())])


def union_report_sides(
    orders: DataFrame, payments: DataFrame, year: int, zone: str = "UTC"
) -> DataFrame:
    """Union the year's orders and all false declines with an ``is_order`` flag. Supports streaming."""
    order_side = select_order_columns(
        filter_by_creation_year(orders, year, zone)
    ).withColumn("is_order", lit(True))
    payment_side = select_payment_columns(filter_false_declines(payments)).withColumn(
        "is_order", lit(False)
    )
    sides = order_side.unionByName(payment_side, allowMissingColumns=True)
    return filter_not_null(sides, "id_pedido").select(JOIN_SIDES_SCHEMA.names)


def join_report_sides(order_source: DataFrame, payment_source: DataFrame) -> DataFrame:
    """Join the orders in one unioned table to the payments in another, returning counted pairs.

    The copy count column is optional in either input.
    """
    orders = order_source.filter(col("is_order")).drop("is_order", "forma_pagamento")
    payments = payment_source.filter(~col("is_order")).drop(
        "uf", "valor_total", "data_pedido"
    )
    return join_with_counts(orders, payments, "id_pedido").select(
        *REPORT_SCHEMA.names, COPY_COUNT_COL
    )
