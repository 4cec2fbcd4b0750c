"""Boundary tests for each analysis, small enough to verify by hand."""

import math
from datetime import date, timedelta

import pytest

from tests.rows import (
    HEADER,
    at,
    to_sorted_tuples,
    csv_line,
    make_feed_line_rows,
    json_line,
    order,
    payment,
)
from tillsift.plans.customers.loyalty import find_reorder_chains, compute_return_rates
from tillsift.plans.customers.velocity import compute_velocity
from tillsift.plans.declines.incidents import find_incidents
from tillsift.plans.declines.rates import find_hotspots
from tillsift.plans.fraud.network import find_rings, propagate_risk
from tillsift.plans.fraud.scores import (
    choose_thresholds,
    compute_auc,
    get_order_margins,
)
from tillsift.plans.payments.recovery import estimate_recovery
from tillsift.plans.payments.retries import (
    count_by_attempt,
    find_double_charges,
    match_next_approval,
)
from tillsift.plans.payments.settlement import (
    count_open_orders,
    compute_delay_percentiles,
    reconcile,
)
from tillsift.plans.payments.unidentified import match_unidentified
from tillsift.plans.quality.completeness import compute_completeness
from tillsift.plans.quality.values import find_price_outliers
from tillsift.schemas import MARGINS_SCHEMA


def after(**offset: float) -> str:
    """Return the ISO timestamp at the given offset from the start of March 2025."""
    return (at("2025-03-01") + timedelta(**offset)).isoformat()


def approval(order_id: str, processed: str = after(), **overrides) -> dict:
    return payment(order_id, processed, approved=True, **overrides)


def test_decline_matches_approval_at_same_timestamp_but_not_earlier(tables):
    payments_df = tables.payments(
        *(payment("a", after(seconds=s)) for s in (-1.5, 0, 1)),
        approval("a", method="PIX"),
        approval("a", method=None),
    )
    matches = to_sorted_tuples(
        match_next_approval(payments_df), "wait_seconds", "approved_method"
    )
    assert matches == [(None, None), (0.0, None), (1.5, None)]


def test_attempts_end_at_first_approval_and_overflow_into_last_bucket(tables):
    payments_df = tables.payments(
        *(payment("gives up", after(minutes=n)) for n in range(5)),
        *(payment("succeeds", after(minutes=n)) for n in (0, 0, 1)),
        approval("succeeds"),
    )
    counts_df = count_by_attempt(payments_df, last_no=3)
    actual = to_sorted_tuples(
        counts_df, "attempt_no", "n_attempts", "n_approved", "n_gave_up"
    )
    assert actual == [(1, 2, 0, 0), (2, 2, 1, 0), (3, 3, 0, 1)]


def test_double_charge_requires_same_amount_within_ten_minutes(tables):
    payments_df = tables.payments(
        *(approval("a", after(seconds=s)) for s in (0, 0, 600, 1200.001)),
        approval("a", after(seconds=1), amount=11.0),
    )
    actual = to_sorted_tuples(
        find_double_charges(payments_df), "previous_at", "charged_at"
    )
    assert actual == [(at(after()), at(after(seconds=600)))]


def test_reconciliation_allows_one_cent_tolerance(tables):
    amounts = {
        "paid": 10.01,
        "overpaid": 10.02,
        "underpaid": 9.98,
        "no_total": 1,
        "no_order": 1,
    }
    orders_df = tables.orders(
        *map(order, ["paid", "overpaid", "underpaid", "unpaid"]),
        order("no_total", price=math.inf),
    )
    payments = [
        approval(order_id, amount=amount) for order_id, amount in amounts.items()
    ]
    reconciled_df = reconcile(
        orders_df, tables.payments(*payments, *payments, payment("unpaid"))
    )
    assert to_sorted_tuples(
        reconciled_df, "id_pedido", "settlement"
    ) == to_sorted_tuples((n, n) for n in [*amounts, "unpaid"])


def test_order_is_open_until_payment_date(tables):
    orders_df = tables.orders(
        order("old", "2024-12-30", price=0.125), order(None, "2025-12-31T23:59")
    )
    payments_df = tables.payments(approval("old", "2025-01-03T23:59"), approval(None))
    assert to_sorted_tuples(
        count_open_orders(orders_df, payments_df, 2025), "as_of_date", "open_cents"
    ) == [
        (date(2025, 1, 1), 13),
        (date(2025, 1, 2), 13),
        (date(2025, 12, 31), 1000),
    ]


def test_percentiles_are_not_interpolated(tables):
    orders_df = tables.orders(order("a", after()), order("a", after(days=1)))
    payments_df = tables.payments(
        *(payment("a", after(seconds=10 * n)) for n in range(-1, 9))
    )
    assert to_sorted_tuples(compute_delay_percentiles(orders_df, payments_df)) == [
        ("PIX", False, 10, 1, 30.0, 70.0, 80.0)
    ]


def test_price_differing_from_lower_median_by_factor_of_five_is_outlier(tables):
    prices = [2.0, 2.5, 10.0, 20.0, 49.0, 50.0, 0.0, math.nan]
    orders_df = tables.orders(
        *(order(price=p, product=" lamp" if p < 5 else "LAMP") for p in prices)
    )
    outliers = to_sorted_tuples(
        find_price_outliers(orders_df), "valor_unitario", "median_price"
    )
    assert outliers == [(2.0, 10.0), (50.0, 10.0)]


def test_velocity_window_includes_start_and_excludes_current_timestamp(tables):
    orders_df = tables.orders(
        *(order(str(d), after(days=d)) for d in (0, 0, 1, 30, 31.5))
    )
    payments_df = tables.payments(payment("0", after(days=1), fraud=True))
    assert [
        row[2:] for row in to_sorted_tuples(compute_velocity(orders_df, payments_df))
    ] == [
        (0, 0, None, 0),
        (2, 2, 86_400.0, 0),
        (0, 3, 29 * 86_400.0, 1),
        (0, 1, 1.5 * 86_400, 1),
    ]


def test_reorder_within_48_hours_of_lost_order_extends_chain(tables):
    hours = {"a": 0, "b": 48, "c": 50, "d": 51, "e": 99.5}
    orders_df = tables.orders(
        *(order(order_id, after(hours=h)) for order_id, h in hours.items())
    )
    payments_df = tables.payments(*map(payment, "abcde"), approval("c"))
    chains_df = find_reorder_chains(orders_df, payments_df)
    assert to_sorted_tuples(chains_df, "first_order_id", "n_orders", "recovered") == [
        ("a", 3, True)
    ]


def test_returning_customer_requires_distinct_later_order_within_90_days(tables):
    second_orders = {1: ("b", 90), 2: ("b", 90.001), 3: ("a", 5), 4: ("b", 0)}
    orders_df = tables.orders(
        *(order("a", after(), customer=customer) for customer in second_orders),
        *(
            order(order_id, after(days=d), customer=customer)
            for customer, (order_id, d) in second_orders.items()
        ),
    )
    cohorts_df = compute_return_rates(orders_df, tables.payments(payment("a")))
    assert to_sorted_tuples(cohorts_df) == [("2025-03", "lost", 4, 1, 0.25)]


def test_segment_at_minimum_lift_is_hotspot(tables):
    # 15 of 20 orders are falsely declined in SP and 9 of 20 in RJ: 0.75 for SP vs. 0.6 overall.
    cases = [
        (f"{uf}{n}", n < n_declined)
        for uf, n_declined in (("SP", 15), ("RJ", 9))
        for n in range(20)
    ]
    orders_df = tables.orders(
        *(order(order_id, uf=order_id[:2]) for order_id, _ in cases)
    )
    payments_df = tables.payments(
        *(payment(order_id, approved=not declined) for order_id, declined in cases)
    )
    assert (
        to_sorted_tuples(find_hotspots(orders_df, payments_df, 2025), "uf", "lift")
        == [("SP", 1.25)] * 4
    )


def test_consecutive_anomalous_days_form_one_incident_per_normalized_method(tables):
    baseline = [approval(f"usual {n}") for n in range(100)]
    outage = [
        payment(f"{day} {n}", after(days=day), method=["PIX", "pix", "PIX "][n % 3])
        for day in (1, 2, 4)
        for n in range(25)
    ]
    incidents_df = find_incidents(tables.payments(*baseline, *outage, *outage))
    assert to_sorted_tuples(
        incidents_df, "forma_pagamento", "first_date", "last_date", "n_excess"
    ) == [
        (
            "PIX",
            date(2025, 3, 2),
            date(2025, 3, 3),
            pytest.approx(25 + 25 * (1 - 25 / 125)),
        ),
        ("PIX", date(2025, 3, 5), date(2025, 3, 5), pytest.approx(25 * (1 - 50 / 150))),
    ]


def test_no_incident_for_single_payment_single_retried_order_or_small_baseline(tables):
    payments_df = tables.payments(
        *(approval(f"usual {n}") for n in range(5000)),
        payment("alone", after(days=1)),
        *[payment("retrying", after(days=3))] * 500,
        payment("first", approved=True, method="NEW"),
        *(payment(str(n), after(days=1), method="NEW") for n in range(4)),
    )
    assert find_incidents(payments_df).isEmpty()


def test_recovery_curve_right_censors_recent_declines(tables):
    payments_df = tables.payments(
        *(payment(order_id, after()) for order_id in ("quick", "slow", "never")),
        payment("recent", after(hours=2)),
        approval("quick", after(minutes=5)),
        approval("slow", after(hours=2.5)),
    )
    curve = to_sorted_tuples(
        estimate_recovery(payments_df), "hour_no", "n_waiting", "recovered_share"
    )
    assert curve == [(1, 4, 1 / 4), (3, 2, 1 - 3 / 4 * 1 / 2)]


def test_unidentified_payment_matches_latest_unpaid_order_within_72_hours(tables):
    order_offsets = [("twice", 0), ("twice", 1), ("b", 2), ("a", 2), ("paid", 3)]
    orders_df = tables.orders(
        *(order(order_id, after(hours=hours)) for order_id, hours in order_offsets)
    )
    unidentified = [
        approval(None, after(hours=hours)) for hours in (0, 1, 73, 74, 74.001)
    ]
    payments_df = tables.payments(payment("a"), approval("paid"), *unidentified * 2)
    columns = (
        "data_processamento",
        "n_candidates",
        "likely_order_id",
        "wrongly_declined",
    )
    assert [
        row[1:]
        for row in to_sorted_tuples(
            match_unidentified(orders_df, payments_df), *columns
        )
    ] == [
        *[(1, "twice", False)] * 2,
        (3, "a", True),
        (2, "a", True),
        (0, None, False),
    ]


def test_auc_gives_tied_scores_half_credit(tables):
    labeled_scores = [
        (True, 0.5),
        (True, 0.9),
        (False, 0.5),
        (False, 0.1),
        (False, 1.5),
        (None, 0.3),
    ]
    payments_df = tables.payments(
        *(payment(fraud=fraud, score=score) for fraud, score in labeled_scores)
    )
    assert to_sorted_tuples(compute_auc(payments_df)) == [("PIX", 2, 2, 3.5 / 4)]


@pytest.mark.parametrize(
    ("margin_pct", "expected"), [(5, (11, 500.0)), (None, (61, 1000.0))]
)
def test_minimum_cost_threshold_increases_with_margin_and_ignores_retries(
    tables, margin_pct, expected
):
    payments_df = tables.payments(
        *(payment("passes on its second try", score=score) for score in (0.9, 0.1)),
        payment("fraud", fraud=True, score=0.5),
        *[payment("dear", score=0.6, amount=100.0)] * 30,
    )
    products_df = tables.of(
        MARGINS_SCHEMA, [{"produto": "LAMP", "margem_pct": margin_pct}]
    )
    thresholds_df = choose_thresholds(
        payments_df, get_order_margins(tables.orders(order("dear")), products_df)
    )
    assert to_sorted_tuples(thresholds_df, "threshold_pct", "cost_cents") == [expected]


def test_rings_and_risk_propagation_link_customers_by_hour_bucket(tables):
    order_specs = [
        (1, 0, "bad"),
        (2, 59, "bad"),
        (2, 60, "good"),
        (3, 119, "good"),
        (4, 120, "bad"),
    ]
    orders_df = tables.orders(
        *(order(i, after(minutes=m), customer=c) for c, m, i in order_specs)
    )
    payments_df = tables.payments(payment("bad", fraud=True))
    assert to_sorted_tuples(find_rings(orders_df, payments_df)) == [
        (1, 1, 2),
        (2, 1, 2),
    ]
    risks = to_sorted_tuples(
        propagate_risk(orders_df, payments_df, steps=1), "id_cliente", "risk"
    )
    assert risks == [(1, 1.0), (2, 0.875), (3, 0.25), (4, 1.0)]


def test_report_row_is_complete_once_both_order_and_payment_arrive(tables):
    order_lines_df = tables.lines(
        make_feed_line_rows("orders", [HEADER, csv_line(order())], "2025-04-02")
    )
    payment_lines_df = tables.lines(
        make_feed_line_rows("early", [json_line(payment())] * 3, "2025-04-01"),
        make_feed_line_rows("late", [json_line(payment())], "2025-09-01"),
    )
    assert to_sorted_tuples(
        compute_completeness(order_lines_df, payment_lines_df, 2025)
    ) == [
        ("2025-03", date(2025, 4, 2), 3, 0.75),
        ("2025-03", date(2025, 9, 1), 1, 1.0),
    ]
