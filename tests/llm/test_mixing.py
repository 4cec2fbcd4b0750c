"""Test that each source stays within one block of its target share in every prefix of a mix."""

import math
from collections import Counter
from collections.abc import Iterator
from fractions import Fraction
from itertools import count, islice, takewhile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit

from tests.llm.corpora import documents, random_text, table, add_conflicting_columns
from tests.rows import to_sorted_tuples, to_tuples
from tillsift.llm import pfair
from tillsift.llm.mixing import mix_documents, schedule_mix, add_tempered_shares


def assert_proportionate(sources: list, weights: dict) -> None:
    allocated = Counter()
    total_weight = sum(weights.values())
    for n_slots, source in enumerate(sources, start=1):
        allocated[source] += 1
        assert all(
            abs(allocated[s] - Fraction(n_slots * w, total_weight)) < 1
            for s, w in weights.items()
        )


def brute_force_schedule(shares: list[int]) -> Iterator[tuple[int, int]]:
    """Yield ``(source, block)`` per slot, scanning released blocks for the earliest deadline."""
    weights = [Fraction(share, sum(shares)) for share in shares]
    allocated = Counter()
    for slot in count():
        released = (
            s for s, weight in enumerate(weights) if allocated[s] // weight <= slot
        )
        source = min(released, key=lambda s: math.ceil((allocated[s] + 1) / weights[s]))
        yield source, allocated[source]
        allocated[source] += 1


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(1, 4) | st.integers(1, 90), min_size=1, max_size=8),
    st.integers(1, 40),
)
def test_chunked_schedule_matches_sequential_schedule(shares, chunk_size):
    blocks, backlog_times = [], {}
    for start in range(0, 200, chunk_size):
        slots = range(start, start + chunk_size)
        blocks += pfair.earliest_deadline_first(shares, slots, backlog_times)
        backlog_times |= pfair.backlog_times(shares, slots)
    assert [(b.source, b.number) for b in blocks] == list(
        islice(brute_force_schedule(shares), len(blocks))
    )
    assert all(
        block.release <= slot < block.deadline for slot, block in enumerate(blocks)
    )
    assert_proportionate([block.source for block in blocks], dict(enumerate(shares)))


@pytest.mark.parametrize("stretch_slots", [7, 100, pfair.SLOTS_PER_CHUNK])
def test_distributed_schedule_matches_sequential_schedule(spark, stretch_slots):
    shares = [1_000_003, 700_001, 1_009, 2_003, 4_001, 1]
    block_counts = [900, 800, 3, 3, 4, 1]
    rows = zip(map(str, count()), shares, block_counts)
    sources = table(spark, "source string, share long, n_blocks long", rows)
    reference = takewhile(
        lambda entry: entry[1] < block_counts[entry[0]], brute_force_schedule(shares)
    )
    expected = [
        (slot, str(source), block) for slot, (source, block) in enumerate(reference)
    ]
    assert (
        to_sorted_tuples(
            pfair.schedule(sources, stretch_slots), "slot", "source", "block"
        )
        == expected
    )


def test_converts_weights_to_integer_shares():
    assert pfair.to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2]
    assert pfair.to_integer_shares([1 / 3] * 3) == [1, 1, 1]
    assert pfair.to_integer_shares([1e-9, 1]) == [1, 10**9]
    assert pfair.to_integer_shares([1e-300, 1]) == [1, pfair.SHARE_RESOLUTION]


def test_rare_source_is_included_without_truncating_mix(spark):
    doc_counts = {"a": 101, "b": 97, "rare": 1}
    docs = documents(
        spark, [(n, "x", s) for n, s in enumerate(Counter(doc_counts).elements())]
    )
    assert mix_documents(docs, doc_counts, block_size=1).count() == 199


def test_schedules_all_sources_at_high_cardinality(spark):
    docs = spark.range(130_000).selectExpr(
        "id AS doc_id", "'x' AS text", "id AS source"
    )
    slot_stats = schedule_mix(docs).agg(count_distinct("slot"), F.max("slot"))
    assert to_tuples(slot_stats) == [(130_000, 129_999)]


def test_only_sources_above_the_mean_are_tempered(spark):
    block_counts = table(spark, "n_blocks long", [[270], [29], [1]])
    assert to_sorted_tuples(add_tempered_shares(block_counts)) == [
        (1, 1),
        (29, 29),
        (270, 165),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_mix_follows_weights_until_a_source_is_exhausted(spark):
    sources = ["hot"] * 400 + ["rare"] * 30 + [None] * 100 + ["unwanted"] * 5
    docs = documents(spark, [(n, "text", source) for n, source in enumerate(sources)])
    weights = {"hot": 5, "rare": 2, None: 3}
    schedule = schedule_mix(docs, weights | {"absent": 7}, size=lit(1), block_size=1)
    assert to_sorted_tuples(schedule, "doc_id") == [(n,) for n in range(len(sources))]

    mix = to_sorted_tuples(
        schedule.filter("in_mix"),
        "slot",
        "source",
        "release",
        "deadline",
        "target_weight",
    )
    assert [row[0] for row in mix] == list(range(len(mix)))
    assert all(release <= slot < deadline for slot, _, release, deadline, _ in mix)
    assert {(row[1], row[4]) for row in mix} == {
        ("hot", 0.5),
        ("rare", 0.2),
        (None, 0.3),
    }
    assert_proportionate([row[1] for row in mix], weights)
    assert Counter(row[1] for row in mix)["rare"] == 30


def test_blocks_are_contiguous_per_source_regardless_of_partitioning(spark, configure):
    rows = [(n, random_text(n, n % 40), f"s{n % 3}") for n in range(200)]
    rows += [
        (200, "long " * 50_000, "s0"),
        (None, None, "s1"),
        *[(7, "again", "s2")] * 2,
    ]
    columns = "source", "block", "block_offset", "text", "doc_id", "slot"
    actual = to_sorted_tuples(
        schedule_mix(documents(spark, rows), block_size=500), *columns
    )
    cumulative_sizes = Counter()
    for source, block, offset, text, *_ in actual:
        assert block * 500 + offset == cumulative_sizes[source]
        cumulative_sizes[source] += len(text or "x")
    assert len(actual) == len(rows)
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        to_sorted_tuples(
            schedule_mix(documents(spark, rows[::-1]), block_size=500), *columns
        )
        == actual
    )


def test_mix_documents_interleaves_sources_and_preserves_columns(spark):
    docs = add_conflicting_columns(
        documents(spark, [(n, "x", "ab"[n % 4 == 0]) for n in range(40)])
    )
    mixed = mix_documents(docs, {"a": 1, "b": 1}, block_size=1)
    assert mixed.columns == docs.columns
    assert to_tuples(mixed, "source", "slot") == [
        (source, "slot") for source in "ab" * 10 + "a"
    ]


def test_empty_input_or_unmatched_weights_return_empty_mix(spark):
    assert schedule_mix(documents(spark, [])).isEmpty()
    docs = documents(spark, [(1, "x", "a")])
    assert to_tuples(schedule_mix(docs, {"b": 1}), "slot", "in_mix") == [(None, False)]
    with pytest.raises(ValueError, match="not negative"):
        schedule_mix(docs, {"a": -1})
