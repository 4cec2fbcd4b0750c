"""Tests for the behaviour of data quality checks beyond the counts they return.

All malformed input in this module is synthetic.
"""

import math

import pytest

from tests.rows import (
    HEADER,
    to_sorted_tuples,
    csv_line,
    make_feed_line_rows,
    json_line,
    order,
    payment,
)
from tillsift.plans.quality.feeds import (
    MalformedFeedError,
    check_emptiness,
    validate_files,
)
from tillsift.plans.quality.keys import find_orphan_payments
from tillsift.plans.quality.values import check_value_rules
from tillsift.schemas import STATES_SCHEMA


def test_warns_on_empty_feed_but_not_empty_file(tables, caplog):
    orders = tables.lines(make_feed_line_rows("header only", ["", HEADER]))
    payments = tables.lines(
        make_feed_line_rows("one", [json_line(payment())]),
        make_feed_line_rows("none", [" "]),
    )
    assert to_sorted_tuples(check_emptiness(orders, payments)) == [
        ("pagamentos", None, 1, False),
        ("pagamentos", "none", 0, True),
        ("pagamentos", "one", 1, False),
        ("pedidos", None, 0, True),
        ("pedidos", "header only", 0, True),
    ]
    assert caplog.messages == ["Feed pedidos is empty."]


def test_strict_validation_reports_malformed_file_and_line(tables):
    payments = tables.lines(make_feed_line_rows("payments", [json_line(payment())]))
    valid_lines = make_feed_line_rows("good", [HEADER, csv_line(order())])
    malformed_lines = make_feed_line_rows(
        "bad", [HEADER, "", csv_line(order(customer="someone")), "too;short"]
    )
    assert validate_files(tables.lines(valid_lines), payments, strict=True).count() == 2
    with pytest.raises(
        MalformedFeedError, match="pedidos: bad has 2 malformed .* line 3"
    ):
        validate_files(
            tables.lines(valid_lines, malformed_lines), payments, strict=True
        )


def test_invalid_rows_are_written_with_failed_rules(spark, tables, tmp_path):
    orders = tables.orders(order("good"), order(" ", price=math.nan, uf="sp"))
    payments = tables.payments(
        payment("good"), payment("bad", approved=None, score=1.5)
    )
    states = tables.of(STATES_SCHEMA, [{"uf": "SP", "regiao": "Sudeste"}])
    check_value_rules(orders, payments, states, str(tmp_path))
    reader = spark.read.schema("id_pedido string, failed_rules array<string>")
    assert to_sorted_tuples(reader.parquet(f"{tmp_path}/*")) == [
        (" ", ["order_id", "order_price", "order_uf"]),
        ("bad", ["payment_status", "payment_score"]),
    ]


def test_orphan_matching_ignores_only_padding_and_ascii_case(tables):
    orders = tables.orders(order("ab "), order("Ab"), order("é-x"))
    payments = tables.payments(
        payment(" AB"), payment("é-X"), payment("É-x"), payment("Ab")
    )
    orphans_df = find_orphan_payments(orders, payments)
    expected = [(" AB", "Ab"), ("É-x", None), ("é-X", "é-x")]
    assert to_sorted_tuples(orphans_df, "id_pedido", "likely_order_id") == expected
