"""Tests that skew-aware operators match standard ones and spread hot keys across partitions."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, repeat, spark_partition_id

from tests.rows import to_sorted_tuples, to_tuples
from tillsift.operators import skew
from tillsift.operators.components import connected_components
from tillsift.operators.copies import (
    counted,
    explode_copies,
    explode_copies_sorted,
    join_with_counts,
)
from tillsift.operators.numbering import position_columns, with_row_number
from tillsift.operators.running import (
    max_before,
    min_after,
    min_before,
    sum_before,
    sum_over_group,
    with_running_aggregates,
)
from tillsift.operators.skew import find_hot_keys, join_lookup, sort_balanced
from tillsift.runtime.scratch import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark) -> DataFrame:
    """900 rows, with key 0 and the null key each accounting for a third. Some values are null."""
    return spark.range(900, numPartitions=8).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 + 1 END AS key",
        "id * 7 % 900 AS place",
        "nullif(id * id % 11, 4) AS value",
    )


@pytest.fixture
def unmerged(configure):
    """Disable AQE partition coalescing so small test inputs keep all their shuffle partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[-1] for row in to_tuples(df.select("*", spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_finds_hot_keys_including_null(skewed):
    _, hot_df = find_hot_keys(skewed, "key").part(skewed)
    assert to_sorted_tuples(hot_df.select("key").distinct()) == [(None,), (0,)]


@pytest.mark.usefixtures("unmerged")
@pytest.mark.parametrize("broadcast_keys", [skew.BROADCAST_HOT_KEYS, 10])
def test_lookup_join_salts_any_number_of_hot_keys(spark, monkeypatch, broadcast_keys):
    monkeypatch.setattr(skew, "BROADCAST_HOT_KEYS", broadcast_keys)
    df = spark.range(1500 * 40).selectExpr("id % 1500 AS key", "id")
    joined_df = join_lookup(df, spark.range(1500).toDF("key"), "key")
    key_partition_pairs = to_tuples(joined_df.select("key", spark_partition_id()))
    partitions_per_key = Counter(key for key, _ in set(key_partition_pairs))
    assert len(key_partition_pairs) == 1500 * 40 and len(partitions_per_key) == 1500
    assert min(partitions_per_key.values()) > 2


def test_no_broadcast_hint_when_lookup_is_small_only_on_disk(spark, configure, capsys):
    configure("spark.sql.autoBroadcastJoinThreshold", 100_000)
    for width, expect_hint in ((1, True), (10_000, False)):
        lookup_df = spark.range(100).withColumn("text", repeat(lit("x"), width))
        join_lookup(
            spark.range(100_000), materialize(lookup_df, "lookup"), "id"
        ).explain("extended")
        assert ("strategy=broadcast" in capsys.readouterr().out) == expect_hint


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(80).selectExpr("nullif(id % 50, 7) AS key", "id AS found")
    assert to_sorted_tuples(
        join_lookup(skewed, lookup_df, "key", how)
    ) == to_sorted_tuples(skewed.join(lookup_df, "key", how))


@pytest.mark.usefixtures("unmerged")
def test_lookup_join_spreads_exact_duplicates_across_partitions(spark):
    duplicates_df = spark.range(3200, numPartitions=32).selectExpr("id % 1 AS key")
    assert (
        max_partition_fraction(
            join_lookup(duplicates_df, spark.range(5).toDF("key"), "key")
        )
        < 0.35
    )


@pytest.mark.usefixtures("unmerged")
def test_join_with_skew_on_both_sides_is_correct_and_balanced(spark, skewed):
    right_df = spark.range(120).selectExpr(
        "greatest(id - 60, 0) AS key", "id % 7 AS other"
    )
    joined_df = join_with_counts(skewed, right_df, "key")
    assert to_sorted_tuples(explode_copies(joined_df)) == to_sorted_tuples(
        skewed.join(right_df, "key")
    )
    assert max_partition_fraction(joined_df) < 0.25


@pytest.mark.usefixtures("unmerged")
def test_join_balances_key_skewed_only_by_fan_out(spark):
    left_df, right_df = (
        spark.range(25).selectExpr("id % 1 AS key", f"id AS {side}") for side in "ab"
    )
    joined_df = join_with_counts(left_df, right_df, "key")
    assert to_sorted_tuples(joined_df) == [
        (0, a, b, 1) for a in range(25) for b in range(25)
    ]
    assert max_partition_fraction(joined_df) < 0.25


def test_join_rejects_mismatched_key_types(spark, skewed):
    with pytest.raises(TypeError, match="bigint and int"):
        join_with_counts(skewed, spark.sql("SELECT 0 AS key"), "key")


def test_counting_duplicates_preserves_signed_zero_and_nan(spark):
    values = [0.0, -0.0, -0.0, -1.5, float("nan"), None]
    df = spark.createDataFrame([(value,) for value in values], "value double")
    actual = [value for (value,) in to_tuples(explode_copies(counted(df)))]
    assert sorted(map(repr, actual)) == sorted(map(repr, values))


@pytest.mark.parametrize("heavy", [0, 7_000, 19_999])
def test_sorted_explode_balances_one_heavily_duplicated_row(spark, heavy):
    df = spark.range(20_000).selectExpr(
        "id", f"if(id = {heavy}, 60001L, 1L) AS n_copies"
    )
    result_df = explode_copies_sorted(df, ["id"])
    assert [n for (n,) in to_tuples(result_df)] == sorted(
        [*range(20_000), *[heavy] * 60_000]
    )
    assert max_partition_fraction(result_df) < 1.5 / min(
        8, spark.sparkContext.defaultParallelism
    )


@pytest.mark.usefixtures("unmerged")
def test_sort_spreads_duplicates_across_partitions(spark):
    df = spark.range(2400, numPartitions=8).selectExpr(
        "if(id % 4 = 0, id, 1000) AS value"
    )
    assert to_tuples(sort_balanced(df, "value")) == to_sorted_tuples(df)
    assert max_partition_fraction(sort_balanced(df, "value")) < 0.3


@pytest.mark.parametrize("fan_out", [1, 2])
def test_sort_partition_count_scales_with_fan_out(
    spark, configure, monkeypatch, fan_out
):
    n_cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", 4 * n_cores)
    # Each range partition holds 100 IDs of 8 bytes each.
    monkeypatch.setattr(skew, "SOURCE_BYTES_PER_RANGE", 800)
    df = spark.range(100 * n_cores).selectExpr("-id AS value")
    assert (
        sort_balanced(df, "value", fan_out=fan_out).rdd.getNumPartitions()
        == fan_out * n_cores
    )


@pytest.mark.usefixtures("unmerged")
@pytest.mark.parametrize(
    ("keys", "distinct"), [(["key"], False), (["key"], True), ([], False)]
)
def test_running_aggregates_match_brute_force(skewed, keys, distinct):
    rows, expected = to_tuples(skewed), []
    for key, position, value in rows:
        group = [(p, v) for k, p, v in rows if v is not None and (k == key or not keys)]
        before = [v for p, v in group if p < position]
        after = [v for p, v in group if p > position]
        extremes = (
            min(before, default=None),
            max(before, default=None),
            min(after, default=None),
        )
        expected.append(
            (key, position, value, sum(before), *extremes, sum(v for _, v in group))
        )
    result_df = with_running_aggregates(
        skewed.union(skewed) if distinct else skewed,
        keys,
        ["place"],
        distinct=distinct,
        sum_before=sum_before("value"),
        min_before=min_before("value"),
        max_before=max_before("value"),
        min_after=min_after("value"),
        total=sum_over_group("value"),
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(expected)
    assert max_partition_fraction(result_df) < 0.25


@pytest.mark.usefixtures("unmerged")
def test_assigns_global_and_per_key_row_numbers(skewed):
    sorted_df = materialize(
        skewed.orderBy("key", "place").select("*", *position_columns()), "placed"
    )
    key_counts, expected = Counter(), []
    for row_number, row in enumerate(to_sorted_tuples(skewed), start=1):
        key_counts[row[0]] += 1
        expected.append((*row, row_number, key_counts[row[0]]))
    assert (
        to_sorted_tuples(
            with_row_number(sorted_df, among=sorted_df, overall=[], in_key=["key"])
        )
        == expected
    )
    subset_df = with_row_number(
        sorted_df.filter("value = 1"), among=sorted_df, overall=[], in_key=["key"]
    )
    assert to_sorted_tuples(subset_df) == [row for row in expected if row[2] == 1]


def flood_fill_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    labels = {node: node for edge in edges if edge[0] != edge[1] for node in edge}
    while mismatched_edges := [
        (a, b) for a, b in edges if labels.get(a) != labels.get(b)
    ]:
        for a, b in mismatched_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((1100, spoke) for spoke in range(1000, 1200)),
        *((rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(90)),
        (5000, 5000),
    ]
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        flood_fill_components(edges).items()
    )
