"""Test that pieces match the tokenizer's ids and packings are valid and near their lower bounds."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import documents, random_text, table, add_conflicting_columns
from tests.rows import to_sorted_tuples, to_tuples
from tillsift.llm.bins import best_fit_decreasing, lower_bound
from tillsift.llm.corpus import read_corpus, row_order
from tillsift.llm.packing import (
    TOKENIZER,
    tokenize_documents,
    pack,
    pack_in_order,
    packed_pieces,
)
from tillsift.llm.tokens import PLAIN_LETTERS, tokenize_and_split, tokenizer_file


def brute_force_min_bins(
    lengths: list[int], capacity: int, bin_loads: tuple = ()
) -> int:
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = {
        (*bin_loads[:n], load + first, *bin_loads[n + 1 :])
        for n, load in enumerate((*bin_loads, 0))
    }
    return min(
        brute_force_min_bins(rest, capacity, loads)
        for loads in candidates
        if max(loads) <= capacity
    )


def count_valid_sequences(placements, capacity: int) -> int:
    """Count sequences in ``(sequence, offset, length)`` rows; fail on gaps, overlap or overflow."""
    sequence_lengths = Counter()
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


@settings(deadline=None)
@given(
    st.integers(1, 24).flatmap(
        lambda c: st.tuples(st.just(c), st.lists(st.integers(1, c)))
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = np.array(case[1][:8], np.int64)
    n_bins = count_valid_sequences(
        zip(*best_fit_decreasing(lengths, capacity), lengths), capacity
    )
    assert (
        lower_bound(lengths, capacity)
        <= brute_force_min_bins(lengths.tolist(), capacity)
        <= n_bins
    )


@pytest.mark.parametrize(
    ("lengths", "bound"), [([51] * 10, 10), ([34] * 10, 5), ([70, 35] * 4, 6)]
)
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert lower_bound(np.array(lengths), 100) == bound


def test_best_fit_assigns_item_to_tightest_bin():
    bin_ids, offsets = best_fit_decreasing(np.array([2, 12, 9, 9]), 20)
    assert (bin_ids.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [18, 0, 0, 9])


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_token_ids_match_reference_tokenizer(spark, sample_data, name, by_word):
    rng = random.Random(1)
    fragments = [
        *PLAIN_LETTERS,
        *" .,'sΣİ7\u0301\u00a0\x1c\x00😀\n" * 6,
        "<|endoftext|>",
    ]
    texts = [None, "", " ", "it's a b", random_text(1, 30_000), "x" * 5_000]
    texts += ["".join(rng.choices(fragments, k=400)) for _ in range(40)]
    texts += [
        text for (text,) in to_tuples(read_corpus(spark, sample_data(0.001)), "text")
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]

    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, piece in enumerate(np.split(ids, range(64, len(ids), 64))):
            expected.append(
                (doc_id, piece_index, 64 * piece_index, len(piece), piece.tobytes())
            )
    docs = add_conflicting_columns(documents(spark, rows))
    assert to_sorted_tuples(
        tokenize_and_split(docs, tokenizer_file(name), 64, 1, by_word)
    ) == to_sorted_tuples(expected)


@pytest.mark.usefixtures("as_if_large")
def test_repacking_partitions_above_lower_bound_reduces_sequence_count(spark):
    rng = random.Random(2)
    pieces = table(
        spark, "length long", [[rng.randint(150, 480)] for _ in range(2_000)]
    )
    sequence_counts = []
    for exchanges in (0, 3):
        packing = pack(pieces, 1_000, partition_pieces=40, exchanges=exchanges)
        placements = to_tuples(packing.pieces, "sequence_id", "offset", "length")
        assert sorted(placement[2:] for placement in placements) == to_sorted_tuples(
            pieces
        )
        sequence_counts.append(count_valid_sequences(placements, 1_000))
    certificates = to_tuples(
        packing.certificates, "exchange", "n_sequences", "lower_bound"
    )
    assert all(n_sequences >= bound for _, n_sequences, bound in certificates)
    assert (
        sum(n for exchange, n, _ in certificates if exchange == 0)
        == sequence_counts[0]
        > sequence_counts[1]
    )


def test_partitions_at_lower_bound_are_not_repacked(spark):
    packing = pack(table(spark, "length long", [[60]] * 50), 100, partition_pieces=10)
    assert set(to_tuples(packing.certificates, "exchange")) == {(0,)}


def test_sample_corpus_packing_overhead_is_under_one_percent(spark, sample_data):
    placements = to_tuples(
        packed_pieces(spark, sample_data(0.01)), "sequence_id", "offset", "length"
    )
    assert (
        count_valid_sequences(placements, 4096)
        < 1.01 * sum(placement[2] for placement in placements) / 4096
    )


def test_sequences_concatenate_pieces_in_offset_order(spark):
    pieces = table(
        spark, "length long, ids binary", [(1, b"c"), (4, b"full"), (3, b"aaa")]
    )
    assert to_sorted_tuples(pack(pieces, 4).sequences(), "ids", "starts") == [
        (b"aaac", [0, 3]),
        (b"full", [0]),
    ]


def test_pack_leaves_invalid_lengths_unassigned_and_preserves_columns(spark):
    pieces = add_conflicting_columns(
        table(spark, "length long", [[None], [0], [2], [2], [5]])
    )
    expected = [(None, None), (0, None), (2, 0), (2, 2), (5, None)]
    actual = to_sorted_tuples(pack(pieces, 4).pieces, "length", "offset", "item")
    assert actual == [(*placement, "item") for placement in expected]


def test_empty_input_returns_no_pieces(spark):
    assert pack(tokenize_documents(documents(spark, []))).pieces.isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_sequences_follow_sort_order_across_partitions(spark):
    rows = [(i * 7 % 300, 1 + i % 9) for i in range(300)]
    pieces = table(spark, "rank long, length long", rows).repartition(4)
    packed = pack(
        pieces, capacity=20, partition_pieces=50, exchanges=0, order=["rank"]
    ).pieces
    partition_ids = [
        rank // 50
        for *_, rank in to_sorted_tuples(packed, "sequence_id", "offset", "rank")
    ]
    assert partition_ids == [i // 50 for i in range(300)]


@pytest.mark.parametrize("is_stored", [True, False])
def test_preserves_document_order_when_large_files_are_read_first(
    spark, tmp_path, is_stored
):
    docs = spark.range(60, numPartitions=6).selectExpr(
        "-id AS doc_id",
        "array_join(sequence(0, id * 5), ' ') AS text",
        "'other' AS place",
    )
    if is_stored:
        docs.write.parquet(f"{tmp_path}/docs")
        docs = spark.read.parquet(f"{tmp_path}/docs")
    pieces = pack_in_order(docs, row_order(docs), partition_pieces=10)
    packed = to_sorted_tuples(pieces, "sequence_id", "offset", "doc_id")
    assert [-doc_id // 10 for *_, doc_id in packed] == [i // 10 for i in range(60)]
