"""Tests for fitted models, using brute-force results, optimality conditions and holdout data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.comparison import assert_same_table, run_sql, sorted_rows
from tests.rows import at, to_sorted_tuples, order, payment, to_tuples, write_tables
from tillsift import build_report
from tillsift.models.anomalies import payment_anomaly_ranking, rank_anomalies
from tillsift.models.calibration import fraud_score_calibration
from tillsift.models.decline_odds import fit_decline_odds
from tillsift.models.decline_recovery import FEATURES as DECLINE_FEATURES
from tillsift.models.decline_recovery import (
    decline_recovery_model,
    build_decline_features,
    score_declines,
)
from tillsift.models.forecast import false_decline_forecast, forecast_declines
from tillsift.models.fraud_verdict import fraud_verdict_model, score_orders
from tillsift.models.segments import (
    customer_segments,
    profile_customers,
    segment_customers,
)
from tillsift.sources.tables import read_sales, read_table

DECLINED_IDS_SQL = (
    "SELECT id_pedido FROM pagamentos WHERE NOT status AND NOT avaliacao_fraude.fraude"
)
FRAUD_LABELS_SQL = """
    SELECT id_pedido, (
        SELECT bool_or(avaliacao_fraude.fraude) FROM pagamentos p WHERE p.id_pedido = o.id_pedido
    ) AS is_fraud
    FROM pedidos o WHERE id_pedido IS NOT NULL
    GROUP BY id_pedido HAVING min(data_criacao) >= '2025-10-01'
"""
RECOVERIES_SQL = """
    SELECT *, EXISTS (
        FROM pagamentos p WHERE p.id_pedido = d.id_pedido AND status
        AND data_processamento > declined_at
        AND data_processamento <= declined_at + INTERVAL 168 HOUR
    ) AS recovered
    FROM (
        SELECT id_pedido, min(data_processamento) AS declined_at FROM pagamentos
        WHERE NOT status AND NOT avaliacao_fraude.fraude GROUP BY id_pedido
    ) d
    WHERE declined_at >= '2025-10-01' AND id_pedido IN (SELECT id_pedido FROM pedidos)
"""
ODDS_CASES_SQL = """
    SELECT uf, forma_pagamento, bool_or(NOT status AND NOT avaliacao_fraude.fraude) IS TRUE
    FROM pedidos JOIN pagamentos USING (id_pedido)
    WHERE year(data_criacao) = 2025 AND uf IS NOT NULL AND forma_pagamento IS NOT NULL
    GROUP BY id_pedido, uf, forma_pagamento
"""
CUSTOMER_PROFILES_SQL = f"""
    SELECT id_cliente, count(*) AS n_orders,
        sum(if(isfinite(total) AND total > 0, total, 0)) AS spend,
        count(*) FILTER (id_pedido IN ({DECLINED_IDS_SQL})) / count(*) AS declined_share
    FROM (SELECT *, valor_unitario::DOUBLE * quantidade AS total FROM pedidos)
    WHERE id_cliente IS NOT NULL GROUP BY id_cliente
"""
DAILY_DECLINES_SQL = f"""
    SELECT uf, data_criacao::DATE, count(DISTINCT id_pedido) FROM pedidos
    WHERE id_pedido IN ({DECLINED_IDS_SQL}) GROUP BY ALL
"""
SCORE_COUNTS_SQL = """
    SELECT forma_pagamento, round(avaliacao_fraude.score::DOUBLE * 10000)::INTEGER AS score_points,
        count(*) AS n_payments, count(*) FILTER (avaliacao_fraude.fraude) AS n_fraud
    FROM pagamentos
    WHERE forma_pagamento IS NOT NULL AND avaliacao_fraude.fraude IS NOT NULL
        AND avaliacao_fraude.score BETWEEN 0 AND 1
    GROUP BY ALL
"""


def area_under_roc(predictions: list[tuple]) -> float:
    labelled = pd.DataFrame(
        [row for row in predictions if row[0] is not None], columns=["y", "p"]
    )
    n_pos = labelled.y.sum()
    n_neg = (~labelled.y).sum()
    return (labelled.p.rank()[labelled.y].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize(
    ("query", "sql", "least_area"),
    [
        (fraud_verdict_model, FRAUD_LABELS_SQL, 0.73),
        (decline_recovery_model, RECOVERIES_SQL, 0.67),
    ],
    ids=["verdict", "recovery"],
)
def test_classifier_scores_all_holdout_rows_and_meets_min_auc(
    spark, any_data, query, sql, least_area
):
    result_df = query(spark, any_data)
    label_col, probability_col = result_df.columns[-2:]
    assert_same_table(result_df.drop(probability_col), run_sql(sql, any_data))
    predictions = to_tuples(result_df, label_col, probability_col)
    assert all(0 <= probability <= 1 for _, probability in predictions)
    label_counts = Counter(label for label, _ in predictions)
    if min(label_counts[True], label_counts[False]) >= 100:
        assert area_under_roc(predictions) >= least_area


def test_model_fits_after_building_report_in_same_session(spark, odd_data):
    assert not build_report(*read_sales(spark, odd_data), 2025).isEmpty()
    assert to_tuples(fraud_verdict_model(spark, odd_data))


def test_saved_verdict_model_scores_orders_without_payments(spark, odd_data, tmp_path):
    holdout_df = fraud_verdict_model(spark, odd_data, store=str(tmp_path))
    rescored_df = score_orders(read_table(spark, odd_data, "pedidos"), str(tmp_path))
    assert set(to_tuples(holdout_df.drop("is_fraud"))) < set(to_tuples(rescored_df))


def test_saved_recovery_model_reproduces_scores(spark, odd_data, tmp_path):
    holdout_df = decline_recovery_model(spark, odd_data, store=str(tmp_path))
    rescored_df = score_declines(*read_sales(spark, odd_data), str(tmp_path))
    assert set(to_tuples(holdout_df.drop("recovered"))) < set(to_tuples(rescored_df))


def test_decline_features_do_not_leak_later_payments(tables):
    declines = [
        payment(order_id, "2025-03-01T00:00:00") for order_id in ("lost", "paid")
    ]
    later_approval = payment(
        "paid", "2025-03-01T00:00:00.000001", approved=True, method="BOLETO"
    )
    orders = tables.orders(order("lost"), order("paid"))
    features_df = build_decline_features(
        orders, tables.payments(*declines, later_approval)
    )
    lost, paid = to_sorted_tuples(features_df, "recovered", *DECLINE_FEATURES)
    assert (lost[0], paid[0]) == (False, True) and lost[1:] == paid[1:]


@pytest.fixture
def entangled_data(tmp_path) -> str:
    """Dataset with over 3,000 (state, payment method) pairs and nearly collinear factors."""
    samples = [(str(n), n % 400, n % 400 // 4 + n // 400 % 8) for n in range(6400)]
    payments = [
        payment(
            order_id,
            approved=(int(order_id) * 7 + uf) % 11 > uf % 9,
            method=f"m{method}",
        )
        for order_id, uf, method in samples
    ]
    orders = [order(order_id, uf=f"s{uf}") for order_id, uf, _ in samples]
    return write_tables(tmp_path, pedidos=orders, pagamentos=payments)


@pytest.mark.parametrize("folder", ["odd_data", "entangled_data"])
def test_decline_odds_minimise_regularised_log_loss(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    odds_rows = to_tuples(fit_decline_odds(*read_sales(spark, data_dir), 2025))
    weights = {(factor, value): math.log(odds) for factor, value, _, odds in odds_rows}
    gradient = {
        term: 0.001 * weight * (term[0] != "intercept")
        for term, weight in weights.items()
    }
    samples = sorted_rows(run_sql(ODDS_CASES_SQL, data_dir))
    term_counts = Counter()
    for uf, method, label in samples:
        terms = [("intercept", None), ("uf", uf), ("forma_pagamento", method)]
        term_counts.update(terms)
        error = 1 / (1 + math.exp(-sum(map(weights.get, terms)))) - label
        for term in terms:
            gradient[term] += error / len(samples)
    assert {row[:2]: row[2] for row in odds_rows} == term_counts
    assert max(map(abs, gradient.values())) < 1e-10


def test_decline_odds_are_empty_for_single_class_input(tables):
    assert fit_decline_odds(
        tables.orders(order()), tables.payments(payment()), 2025
    ).isEmpty()


def test_calibration_matches_isotonic_max_min_formula(spark, odd_data):
    result_df = fraud_score_calibration(spark, odd_data)
    assert_same_table(
        result_df.drop("fraud_probability"), run_sql(SCORE_COUNTS_SQL, odd_data)
    )
    points_by_method = defaultdict(list)
    for method, _, *point in to_sorted_tuples(result_df):
        points_by_method[method].append(point)
    for points in points_by_method.values():
        n_payments, n_fraud, probabilities = np.array(points).T
        for index, probability in enumerate(probabilities):
            starts, ends = range(index + 1), range(index + 1, len(n_payments) + 1)
            expected = max(
                min(n_fraud[i:j].sum() / n_payments[i:j].sum() for j in ends)
                for i in starts
            )
            assert probability == pytest.approx(expected)


def test_segments_have_low_inertia_and_match_nearest_centroid(
    spark, any_data, sample_data
):
    result_df = customer_segments(spark, any_data)
    assert_same_table(
        result_df.drop("segment"), run_sql(CUSTOMER_PROFILES_SQL, any_data)
    )
    pdf = result_df.toArrow().to_pandas()
    if pdf.empty:
        return
    features = pd.concat(
        [np.log1p(pdf[["n_orders", "spend"]]), pdf.declined_share], axis=1
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    assigned_sq_dist = ((features.values - centroids.loc[pdf.segment].values) ** 2).sum(
        axis=1
    )
    nearest_sq_dist = (
        ((features.values[:, None] - centroids.values) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(pdf.segment) <= set(range(5))
    assert np.mean(assigned_sq_dist <= nearest_sq_dist + 1e-12) >= 0.95
    if any_data == sample_data(0.1):
        assert assigned_sq_dist.sum() <= 0.35 * (features.values**2).sum()


def test_identical_customer_profiles_share_one_segment(tables):
    orders = tables.orders(*(order(customer=n, price=19.99) for n in range(7)))
    segments_df = segment_customers(profile_customers(orders, tables.payments()))
    assert len(set(to_tuples(segments_df, "segment"))) == 1


def test_forecast_beats_four_week_seasonal_naive_baseline(spark, any_data):
    counts = Counter(
        {row[:2]: row[2] for row in sorted_rows(run_sql(DAILY_DECLINES_SQL, any_data))}
    )
    rows = to_tuples(false_decline_forecast(spark, any_data))
    states = run_sql("SELECT uf FROM estados", any_data)[0].to_pylist()
    days = [at("2026-01-01").date() + timedelta(n) for n in range(28)]
    expected = [(uf, day, counts[uf, day]) for uf in states for day in days]
    assert to_sorted_tuples(row[:3] for row in rows) == to_sorted_tuples(expected)
    assert all(0 <= forecast < math.inf for *_, forecast in rows)
    if sum(row[2] for row in rows) >= 500:
        baseline_sse = sum(
            (n - counts[uf, day - timedelta(28)]) ** 2 for uf, day, n, _ in rows
        )
        assert sum((n - forecast) ** 2 for *_, n, forecast in rows) < baseline_sse


def test_forecast_ignores_data_after_training_year(spark, odd_data):
    orders, payments = read_sales(spark, odd_data)
    states = read_table(spark, odd_data, "estados")
    cutoff = at("2026-01-01")
    train_orders = orders.where(col("data_criacao") < cutoff)
    train_payments = payments.where(col("data_processamento") < cutoff)
    expected_df = forecast_declines(train_orders, train_payments, states, 2025).drop(
        "n_actual"
    )
    assert_same_table(
        false_decline_forecast(spark, odd_data).drop("n_actual"), expected_df.toArrow()
    )


def test_all_legitimate_payments_are_ranked_by_anomaly_score(spark, any_data):
    ranked_df = payment_anomaly_ranking(spark, any_data)
    columns = [
        "id_pedido",
        "data_processamento",
        "forma_pagamento",
        "valor_pagamento",
        "status",
    ]
    legitimate_sql = (
        f"SELECT {', '.join(columns)} FROM pagamentos WHERE NOT avaliacao_fraude.fraude"
    )
    assert_same_table(ranked_df.select(columns), run_sql(legitimate_sql, any_data))
    pdf = ranked_df.drop("data_processamento").toArrow().to_pandas()
    priority = pdf.anomaly_score - 1000 * pdf.is_further_attempt
    assert pdf.rank_no.tolist() == priority.rank(method="min", ascending=False).tolist()
    top_attempts = pdf[~pdf.is_further_attempt].dropna(subset="id_pedido")
    max_scores = pdf.groupby("id_pedido").anomaly_score.max()
    assert sorted(zip(top_attempts.id_pedido, top_attempts.anomaly_score)) == sorted(
        max_scores.items()
    )
    assert pdf[pdf.rank_no <= 100].id_pedido.dropna().is_unique


def test_injected_anomalies_rank_first_with_expected_reason(tables):
    inliers = [
        payment(str(n), f"2025-03-01T12:{5 + n % 9:02}", amount=9 + n % 3)
        for n in range(200)
    ]
    anomalies = [
        payment("amount", amount=9000.0),
        payment("amount_vs_order"),
        payment("delay", "2025-06-01T12:05:00"),
        payment("time_of_day", "2025-03-01T06:05:00"),
        payment("retries"),
    ]
    orders = tables.orders(
        *(order(row["id_pedido"]) for row in inliers),
        *(order(order_id, price=9000.0) for order_id in ("amount", "amount_vs_order")),
        *map(order, ["delay", "retries"]),
        order("time_of_day", "2025-03-01T06:00:00"),
    )
    ranked_df = rank_anomalies(
        orders, tables.payments(*inliers, *anomalies, *anomalies[-1:] * 9_999)
    )
    top_df = ranked_df.where(col("rank_no") <= len(anomalies))
    assert to_sorted_tuples(top_df, "id_pedido", "main_reason") == to_sorted_tuples(
        (row["id_pedido"],) * 2 for row in anomalies
    )
