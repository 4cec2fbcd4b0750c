"""Tests that sketch-based estimates match the exact values within their error bounds."""

from collections import Counter, defaultdict

import pytest

from tests.comparison import run_sql, sorted_rows
from tests.rows import to_tuples
from tillsift.plans.declines.estimates import (
    PERCENTILES,
    approx_affected_customers,
    approx_declined_value_quantiles,
)
from tillsift.plans.quality.keys import approx_hot_keys, find_heavy_hitters

DECLINED_ORDERS = """
    SELECT uf, strftime(data_criacao, '%Y-%m') AS month, id_cliente,
        valor_unitario::DOUBLE * quantidade AS total
    FROM pedidos
    WHERE year(data_criacao) = 2025 AND id_pedido IN (
        SELECT id_pedido FROM pagamentos WHERE NOT status AND NOT avaliacao_fraude.fraude)
"""


def test_customer_counts_are_within_five_percent(spark, any_data, tmp_path):
    exact = defaultdict(set)
    known_customers_sql = f"FROM ({DECLINED_ORDERS}) WHERE id_cliente IS NOT NULL"
    for uf, month, customer, _ in sorted_rows(run_sql(known_customers_sql, any_data)):
        exact["uf_month", uf, month].add(customer)
        exact["uf", uf, None].add(customer)
        exact["month", None, month].add(customer)
        exact["all", None, None].add(customer)
    estimates = to_tuples(
        approx_affected_customers(spark, any_data, store=str(tmp_path))
    )
    assert Counter(row[:3] for row in estimates) == Counter(exact.keys())
    for *group, n_customers in estimates:
        assert n_customers == pytest.approx(len(exact[tuple(group)]), rel=0.05, abs=3)
    assert spark.read.parquet(str(tmp_path)).count() == sum(
        key[0] == "uf_month" for key in exact
    )


def test_quantiles_are_observed_totals_within_half_percent_rank_error(spark, any_data):
    totals_by_uf = defaultdict(list)
    finite_totals_sql = (
        f"SELECT uf, total FROM ({DECLINED_ORDERS}) WHERE isfinite(total)"
    )
    for uf, total in sorted_rows(run_sql(finite_totals_sql, any_data)):
        totals_by_uf[uf].append(total)
    estimates = to_tuples(approx_declined_value_quantiles(spark, any_data))
    assert Counter(row[:2] for row in estimates) == Counter(
        (u, p) for u in totals_by_uf for p in PERCENTILES
    )
    for uf, pct, n_orders, estimate in estimates:
        assert n_orders == len(totals_by_uf[uf]) and estimate in totals_by_uf[uf]
        assert (
            100 * sum(total < estimate for total in totals_by_uf[uf])
            <= (pct + 0.5) * n_orders
        )
        assert (
            100 * sum(total <= estimate for total in totals_by_uf[uf])
            >= (pct - 0.5) * n_orders
        )


def assert_heavy_hitters(estimates: list[tuple], exact_counts: Counter) -> None:
    total = exact_counts.total()
    assert {value for value, n in exact_counts.items() if n >= 0.005 * total} <= {
        row[0] for row in estimates
    }
    for value, n_estimate, n_total in estimates:
        assert n_total == total and exact_counts[value] >= 0.004 * total
        assert abs(n_estimate - exact_counts[value]) <= 0.001 * total


def test_hot_key_counts_are_within_error_bounds(spark, any_data):
    estimates = to_tuples(approx_hot_keys(spark, any_data))
    for column in ("pagamentos.id_pedido", "pedidos.id_cliente", "pedidos.produto"):
        sql = f"SELECT {column}::VARCHAR FROM {column.split('.')[0]} WHERE {column} IS NOT NULL"
        exact_counts = Counter(run_sql(sql, any_data)[0].to_pylist())
        assert_heavy_hitters(
            [row[1:] for row in estimates if row[0] == column], exact_counts
        )


def test_heavy_hitter_thresholds_on_high_cardinality_data(spark):
    keys_df = spark.range(200_000, numPartitions=8).selectExpr(
        "CASE WHEN id % 200 = 0 THEN -1 WHEN id < 800 THEN -2 ELSE id END AS key"
    )
    exact_counts = Counter(str(key) for (key,) in to_tuples(keys_df))
    assert_heavy_hitters(to_tuples(find_heavy_hitters(keys_df, "key")), exact_counts)
