"""Tests for the report's row selection and sort order."""

from datetime import date
from itertools import product

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, explode, lit, sequence, spark_partition_id

from tests.rows import at, to_sorted_tuples, order, payment, to_tuples, write_tables
from tillsift import build_report
from tillsift.plans.reporting.report import (
    filter_by_creation_year,
    declined_legitimate_count,
    declined_legitimate_report,
    report_business_zone,
    report_preview,
    report_rows,
    with_order_total,
    filter_by_outcome,
)
from tillsift.runtime.scratch import materialize
from tillsift.schemas import REPORT_SCHEMA
from tillsift.sources.tables import table_path


@pytest.mark.parametrize("ansi", [True, False])
def test_order_total_is_price_cast_to_double_times_quantity(tables, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    price_quantity_pairs = [
        (250.0, 4),
        (19.99, 3),
        (80.0, 0),
        (5.0, -2),
        (None, 1),
        (5.0, None),
    ]
    orders = tables.orders(
        *(order(price=price, quantity=n) for price, n in price_quantity_pairs)
    )
    totals = [total for (total,) in to_tuples(with_order_total(orders), "valor_total")]
    assert totals == [1000.0, 59.96999931335449, 0.0, -10.0, None, None]


def test_year_filter_boundaries_have_microsecond_precision(tables):
    orders = tables.orders(
        order("before", "2024-12-31T23:59:59.999999"),
        order("first", "2025-01-01T00:00:00"),
        order("last", "2025-12-31T23:59:59.999999"),
        order("after", "2026-01-01T00:00:00"),
        order("undated", None),
    )
    assert to_sorted_tuples(filter_by_creation_year(orders, 2025), "id_pedido") == [
        ("first",),
        ("last",),
    ]


def test_year_filter_supports_business_time_zone(spark, tables, tmp_path):
    orders = [
        order("eve", "2025-12-31T23:30:00-03:00"),
        order("early", "2025-01-01T02:59:59"),
    ]
    data_dir = write_tables(
        tmp_path, pedidos=orders, pagamentos=[payment("eve"), payment("early")]
    )
    report_df = report_business_zone(spark, data_dir)
    assert to_sorted_tuples(report_df, "id_pedido", "local_date") == [
        ("eve", date(2025, 12, 31))
    ]
    assert to_sorted_tuples(
        filter_by_creation_year(tables.orders(*orders), 2025), "id_pedido"
    ) == [("early",)]


@pytest.mark.parametrize(("approved", "fraud"), list(product([True, False], repeat=2)))
def test_outcome_filter_matches_exact_flags_and_excludes_nulls(tables, approved, fraud):
    flags = product([True, False, None], repeat=2)
    payments = tables.payments(
        *(payment(f"{a} {f}", approved=a, fraud=f) for a, f in flags),
        payment("unassessed", approved=approved) | {"avaliacao_fraude": None},
    )
    assert to_sorted_tuples(
        filter_by_outcome(payments, approved, fraud), "id_pedido"
    ) == [(f"{approved} {fraud}",)]


def test_report_includes_only_falsely_declined_orders_created_in_year(tables):
    orders = tables.orders(
        order("declined", uf="PE", price=42.5, quantity=2),
        order("approved"),
        order("fraud"),
        order("unpaid"),
        order("old", "2024-06-01T00:00:00"),
    )
    payments = tables.payments(
        payment("declined", "2026-01-02T00:00:00", method="BOLETO", amount=1.0),
        payment("approved", approved=True),
        payment("fraud", fraud=True),
        payment("old"),
        payment("no order"),
    )
    report_df = build_report(orders, payments, 2025)
    assert report_df.schema == REPORT_SCHEMA
    assert to_tuples(report_df) == [
        ("declined", "PE", "BOLETO", 85.0, at("2025-03-01T12:00:00"))
    ]


def test_duplicate_join_keys_fan_out_and_later_approval_is_ignored(tables):
    orders = tables.orders(order(), order())
    payments = tables.payments(payment(), payment(), payment(), payment(approved=True))
    assert build_report(orders, payments, 2025).count() == 6


@pytest.mark.parametrize("threshold", ["10MB", "-1"], ids=["default", "no broadcasts"])
@pytest.mark.parametrize("build", [build_report, report_rows])
def test_duplicate_rows_are_balanced_across_partitions(
    spark, tables, configure, build, threshold
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)

    def replicate_to_single_file(df, n_copies):
        copies_df = df.withColumn(
            "copy", explode(sequence(lit(1), lit(n_copies)))
        ).drop("copy")
        return materialize(copies_df.coalesce(1), "copies")

    orders = replicate_to_single_file(tables.orders(order()), 200)
    report_df = build(
        orders, replicate_to_single_file(tables.payments(payment()), 100_000), 2025
    )
    partition_sizes = [
        n for _, n in to_tuples(report_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 20_000_000
    assert max(partition_sizes) <= 1.01 * 20_000_000 / min(
        8, spark.sparkContext.defaultParallelism
    )


def test_join_keys_match_exactly_and_nulls_never_match(tables):
    orders = tables.orders(order("a"), order(None), order(""))
    payments = tables.payments(payment("A"), payment("a "), payment(None), payment(""))
    assert to_tuples(build_report(orders, payments, 2025), "id_pedido") == [("",)]


def test_rows_sort_by_state_method_and_time_with_nulls_first(tables):
    states = [None, "B", "Z", "a", "Á"]
    methods = [None, "BOLETO", "PIX"]
    expected = list(
        product(states, methods, ["2025-01-05T00:00:00", "2025-11-05T00:00:00"])
    )
    numbered = list(enumerate(reversed(expected)))
    orders = tables.orders(*(order(str(n), time, uf) for n, (uf, _, time) in numbered))
    payments = tables.payments(
        *(payment(str(n), method=method) for n, (_, method, _) in numbered)
    )
    actual = to_tuples(
        build_report(orders, payments, 2025), "uf", "forma_pagamento", "data_pedido"
    )
    assert actual == [(uf, method, at(time)) for uf, method, time in expected]


@pytest.mark.parametrize(
    "missing", ["id_pedido", "quantidade", "data_criacao", "avaliacao_fraude", "fraude"]
)
def test_missing_column_logs_and_raises_error(spark, tables, tmp_path, caplog, missing):
    assessment = col("avaliacao_fraude").dropFields(missing)
    payments = tables.payments(payment()).withColumn("avaliacao_fraude", assessment)
    for table_name, df in (
        ("pedidos", tables.orders(order())),
        ("pagamentos", payments),
    ):
        df.drop(missing).write.parquet(table_path(tmp_path, table_name))
    with pytest.raises(AnalysisException, match=missing):
        declined_legitimate_report(spark, str(tmp_path))
    assert "Cannot build the report for 2025" in caplog.text


def test_preview_prints_first_twenty_rows_untruncated(spark, tmp_path, capsys):
    ids = [f"{n:02}-" + "x" * 40 for n in range(25)]
    data_dir = write_tables(
        tmp_path, pedidos=map(order, ids[::-1]), pagamentos=map(payment, ids)
    )
    preview_df = report_preview(spark, data_dir)
    stdout = capsys.readouterr().out
    assert to_tuples(preview_df, "row_no", "id_pedido") == list(
        enumerate(ids[:20], start=1)
    )
    assert [order_id for order_id in ids if order_id in stdout] == ids[:20]


def test_count_includes_false_declines_regardless_of_year_or_id(spark, tmp_path):
    payments = [payment(), payment(), payment(None, None), payment(fraud=None)]
    data_dir = write_tables(tmp_path, pagamentos=payments)
    assert to_tuples(declined_legitimate_count(spark, data_dir)) == [(3,)]
