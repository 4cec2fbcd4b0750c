"""Derived report views: rollups, exclusion reasons, conflicting verdicts and audit samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    grouping_id,
    least,
    lit,
    nvl2,
    sha2,
    struct,
    when,
)

from tillsift.functions.aggregates import any_true, sum_columns
from tillsift.functions.money import order_total
from tillsift.functions.outcomes import has_outcome, is_false_decline, verdict
from tillsift.functions.periods import REPORT_YEAR, in_year
from tillsift.operators.ranking import top_per_key
from tillsift.operators.skew import join_lookup
from tillsift.plans.reporting.report import (
    filter_by_creation_year,
    count_declines_per_order,
    select_order_columns,
)
from tillsift.sources.tables import read_sales, read_table

SAMPLE_SIZE = 5
SAMPLE_SEED = "audit:"


def build_rollup(
    orders: DataFrame, payments: DataFrame, states: DataFrame, year: int
) -> DataFrame:
    """Roll up report rows, distinct orders and total value by region, state and payment method.

    ``depth`` is the number of columns a row is grouped by, which distinguishes subtotals from groups
    with null keys. The grand total (depth 0) is returned even if the report is empty.
    """
    rollup_cols = ["regiao", "uf", "forma_pagamento"]
    decline_counts = count_declines_per_order(
        select_order_columns(filter_by_creation_year(orders, year)).drop("data_pedido"),
        payments,
    )
    totals = (
        join_lookup(decline_counts, states, "uf", "left")
        .rollup(*rollup_cols)
        .agg(
            (len(rollup_cols) - bit_count(grouping_id())).alias("depth"),
            F.sum("n_rows").alias("n_rows"),
            count_distinct("id_pedido").alias("n_orders"),
            F.sum(col("valor_total") * col("n_rows")).alias("total_value"),
        )
    )
    default_total = orders.sparkSession.sql(
        "SELECT 0 AS depth, 0L AS n_rows, 0L AS n_orders"
    )
    return (
        totals.unionByName(default_total, allowMissingColumns=True)
        .groupBy("depth", *rollup_cols)
        .agg(*sum_columns("n_rows", "n_orders", "total_value"))
    )


def explain_exclusions(orders: DataFrame, payments: DataFrame, year: int) -> DataFrame:
    """Count every order row by state and ``reason``: ``reported``, or the first rule it fails."""
    payment_reasons = payments.groupBy("id_pedido").agg(
        when(any_true(is_false_decline()), "reported")
        .when(any_true(has_outcome(approved=False, fraud=True)), "judged_fraud")
        .when(any_true(~col("status")), "no_verdict")
        .otherwise("not_declined")
        .alias("reason")
    )
    total = order_total().alias("total")
    # Only orders in the report year need payment data, so the others skip the join.
    out_of_scope = orders.filter(
        col("data_criacao").isNull() | ~in_year("data_criacao", year)
    ).select(
        "uf",
        total,
        nvl2("data_criacao", lit("other_year"), lit("no_date")).alias("reason"),
    )
    unmatched_reason = nvl2("id_pedido", lit("no_payment"), lit("no_id"))
    in_scope = join_lookup(
        filter_by_creation_year(orders, year).select("id_pedido", "uf", total),
        payment_reasons,
        "id_pedido",
        "left",
    ).select("uf", "total", coalesce("reason", unmatched_reason).alias("reason"))
    return (
        in_scope.unionByName(out_of_scope)
        .groupBy("uf", "reason")
        .agg(count("*").alias("n_orders"), F.sum("total").alias("total_value"))
    )


def find_conflicting_verdicts(
    orders: DataFrame, payments: DataFrame, year: int
) -> DataFrame:
    """Return one row per reported id with another attempt, approved or not, flagged as fraud."""
    processed_at = col("data_processamento")
    conflicts = (
        payments.filter(is_false_decline() | verdict())
        .groupBy("id_pedido")
        .agg(
            count_if(~verdict()).alias("n_false_declines"),
            count_if(verdict()).alias("n_flagged"),
            F.min(when(~verdict(), processed_at)).alias("first_false_decline_at"),
            F.min(when(verdict(), processed_at)).alias("first_flagged_at"),
            any_true(col("status")).alias("flagged_approved"),
        )
        .filter((col("n_false_declines") > 0) & (col("n_flagged") > 0))
    )
    return conflicts.join(
        filter_by_creation_year(orders, year).select("id_pedido").distinct(),
        "id_pedido",
    )


def draw_audit_sample(
    orders: DataFrame,
    payments: DataFrame,
    year: int,
    sample_size: int = SAMPLE_SIZE,
    seed: str = SAMPLE_SEED,
) -> DataFrame:
    """Draw a stratified sample of up to ``sample_size`` reported ids per state and payment method.

    Ids are ranked by the SHA-256 of the seed and the id, so the sample is reproducible. ``weight``
    is the number of ids in the stratum that each sampled id represents.
    """
    decline_counts = count_declines_per_order(
        filter_by_creation_year(orders, year).select("id_pedido", "uf"), payments
    )
    stratum = struct("uf", "forma_pagamento").alias("stratum")
    population = decline_counts.select(stratum, "id_pedido").distinct()
    sampling_hash = sha2(concat(lit(seed), "id_pedido"), 256)
    sample = top_per_key(
        population, ["stratum"], [sampling_hash], sample_size, "draw_no"
    )
    stratum_sizes = population.groupBy("stratum").agg(count("*").alias("n_members"))
    weight = col("n_members") / least("n_members", lit(sample_size))
    return sample.join(stratum_sizes, "stratum").select(
        "stratum.*", "id_pedido", "draw_no", "n_members", weight.alias("weight")
    )


def report_rollup(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Build the management summary by region, state and method, with subtotals and a grand total."""
    return build_rollup(
        *read_sales(spark, data_dir), read_table(spark, data_dir, "estados"), year
    )


def report_exclusion_reasons(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Count all orders by state and reason: reported, or the first rule that excludes them."""
    return explain_exclusions(*read_sales(spark, data_dir), year)


def report_conflicting_verdicts(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Find reported orders that have another payment attempt flagged as fraud."""
    return find_conflicting_verdicts(*read_sales(spark, data_dir), year)


def report_audit_sample(
    spark: SparkSession, data_dir: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Draw a reproducible, weighted sample of reported orders, stratified by state and method."""
    return draw_audit_sample(*read_sales(spark, data_dir), year)
