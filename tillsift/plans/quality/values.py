"""Value checks on typed data: column profiling, business rules and price outliers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    explode,
    grouping,
    isnull,
    least,
    lit,
    size,
    when,
)

from tillsift.functions.money import is_positive
from tillsift.functions.outcomes import has_valid_score, verdict
from tillsift.functions.text import is_not_blank, normalize_name
from tillsift.operators.ranking import exact_percentile, compute_value_ranks
from tillsift.operators.skew import join_lookup
from tillsift.runtime.scratch import materialize_if_large, new_scratch_path
from tillsift.schemas import get_leaf_paths
from tillsift.sources.tables import read_sales, read_table, replace_table

OUTLIER_FACTOR = 5


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, null, exact distinct and most-frequent-value counts for each leaf field.

    One grouping set per field counts all values in a single scan and preserves their types.
    """
    paths = get_leaf_paths(df.schema)
    fields = [f"field_{i}" for i in range(len(paths))]
    column_name = coalesce(
        *(when(grouping(field) == 0, path) for field, path in zip(fields, paths))
    )
    # Fields outside a row's grouping set are null, so the grouped value is null if all fields are.
    is_null = least(lit(True), *(isnull(field) for field in fields))
    value_counts = (
        df.select(paths)
        .toDF(*fields)
        .groupingSets([[field] for field in fields], *fields)
        .agg(column_name.alias("column_name"), count("*").alias("n"))
        .select("column_name", is_null.alias("is_null"), "n")
    )
    # Add a zero-count row per field so that an empty table still produces a profile.
    zero_counts = df.sparkSession.range(1).select(
        explode(lit(paths)), lit(True), lit(0)
    )
    null_count = when(col("is_null"), col("n")).otherwise(0)
    return (
        value_counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(null_count).alias("n_null"),
            count_if(~col("is_null")).alias("n_distinct"),
            F.max(col("n") - null_count).alias("top_count"),
        )
    )


def _apply_rules(df: DataFrame, rules: dict[str, Column], path: str) -> DataFrame:
    failed_rules = array(
        *(when(~condition.eqNullSafe(True), rule) for rule, condition in rules.items())
    )
    checked_rows = df.withColumn("failed_rules", array_compact(failed_rules))
    violations = replace_table(checked_rows.filter(size("failed_rules") > 0), path)
    return (
        violations.agg(
            *(count_if(array_contains("failed_rules", r)).alias(r) for r in rules)
        )
        .unpivot([], list(rules), "rule_name", "n_failed")
        .select("rule_name", df.agg(count("*")).scalar().alias("n_checked"), "n_failed")
    )


def check_value_rules(
    orders: DataFrame, payments: DataFrame, states: DataFrame, output_dir: str
) -> DataFrame:
    """Count the rows that fail each rule. A rule that evaluates to null counts as a failure.

    Writes failing rows, with ``failed_rules``, to ``pedidos`` and ``pagamentos`` under ``output_dir``.
    """
    order_rules = {
        "order_id": is_not_blank("id_pedido"),
        "order_price": is_positive(col("valor_unitario")),
        "order_quantity": col("quantidade") > 0,
        "order_time": col("data_criacao").isNotNull(),
        "order_uf": col("regiao").isNotNull(),
    }
    payment_rules = {
        "payment_id": is_not_blank("id_pedido"),
        "payment_amount": is_positive(col("valor_pagamento")),
        "payment_status": col("status").isNotNull(),
        "payment_verdict": verdict().isNotNull(),
        "payment_score": has_valid_score(),
    }
    orders_with_region = join_lookup(orders, states, "uf", "left").select(
        *orders.columns, "regiao"
    )
    order_counts = _apply_rules(
        orders_with_region, order_rules, f"{output_dir}/pedidos"
    )
    return order_counts.unionByName(
        _apply_rules(payments, payment_rules, f"{output_dir}/pagamentos")
    )


def find_price_outliers(orders: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Return order rows priced at least ``factor`` times above or below their product's exact median.

    Product matching ignores case and padding. For an even count, the lower median is used.
    """
    order_prices = orders.filter(
        is_not_blank("produto") & is_positive(col("valor_unitario"))
    ).select(
        "id_pedido", normalize_name("produto").alias("product_key"), "valor_unitario"
    )
    medians = (
        compute_value_ranks(order_prices, ["product_key"], "valor_unitario")
        .groupBy("product_key")
        .agg(exact_percentile("valor_unitario", 50).alias("median_price"))
    )
    price = col("valor_unitario").cast("double")
    median = col("median_price").cast("double")
    return (
        join_lookup(
            order_prices, materialize_if_large(medians, "medians"), "product_key"
        )
        .filter((price >= median * factor) | (price * factor <= median))
        .select(*order_prices.columns, "median_price")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every order and payment field for nulls, distinct values and skew."""
    order_profile, payment_profile = (
        profile_columns(read_table(spark, data_dir, table_name)).select(
            lit(table_name).alias("table_name"), "*"
        )
        for table_name in ("pedidos", "pagamentos")
    )
    return order_profile.unionByName(payment_profile)


def value_rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and store the rows whose values would silently drop or distort report rows."""
    states = read_table(spark, data_dir, "estados")
    output_dir = output_dir or new_scratch_path(spark, "violations")
    return check_value_rules(*read_sales(spark, data_dir), states, output_dir)


def order_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose unit price is far enough from the product median to distort totals."""
    return find_price_outliers(read_table(spark, data_dir, "pedidos"))
