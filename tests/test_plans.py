"""Tests for the physical plan properties that determine how the report scales."""

import re

import pytest

from tillsift.plans.payments.retries import method_switch_matrix
from tillsift.plans.reporting.report import (
    build_counted_report,
    declined_legitimate_report,
    get_top_report_rows,
)
from tillsift.plans.reporting.summaries import report_audit_sample
from tillsift.sources.tables import read_sales


@pytest.fixture
def plan_of(capsys, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.maxMetadataStringLength", 1000)

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_report_pushes_down_filters_and_prunes_columns(spark, odd_data, plan_of):
    plan = plan_of(build_counted_report(*read_sales(spark, odd_data), 2025))
    pushed_filters = " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan))
    for predicate in (
        "GreaterThanOrEqual(data_criacao",
        "LessThan(data_criacao",
        "EqualTo(status,",
        "EqualTo(avaliacao_fraude.fraude,",
    ):
        assert predicate in pushed_filters
    read_schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan))
    assert not re.search(
        "produto|id_cliente|valor_pagamento|data_processamento|score", read_schemas
    )


@pytest.mark.usefixtures("as_if_large")
def test_report_aggregates_both_sides_before_salted_join(spark, odd_data, plan_of):
    plan = plan_of(build_counted_report(*read_sales(spark, odd_data), 2025))
    assert plan.count("partial_count") == 2
    assert len(re.findall(r"Exchange hashpartitioning\(id_pedido.*salt", plan)) == 2
    assert plan.count(" Exchange") == 4
    assert not re.search(r"BroadcastHashJoin \[id_pedido|Cartesian|Python", plan)


def test_report_explodes_duplicates_after_single_sort_shuffle(spark, odd_data, plan_of):
    plan = plan_of(declined_legitimate_report(spark, odd_data))
    operators = re.findall(r"Generate|Sort|Exchange|Subquery", plan)
    assert operators[:4] == ["Generate", "Generate", "Sort", "Exchange"]
    assert len(re.findall("Exchange (?!SinglePartition)", plan)) == 1


def test_preview_uses_top_n_instead_of_global_sort(spark, odd_data, plan_of):
    plan = plan_of(
        get_top_report_rows(build_counted_report(*read_sales(spark, odd_data), 2025))
    )
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_audit_sample_applies_window_group_limit_before_shuffle(
    spark, odd_data, plan_of
):
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_of(report_audit_sample(spark, odd_data))
    )


def test_attempts_are_deduplicated_and_sequenced_in_one_shuffle(
    spark, odd_data, plan_of
):
    assert (
        plan_of(method_switch_matrix(spark, odd_data)).count(
            "hashpartitioning(id_pedido"
        )
        == 1
    )
