"""Tests for substring deduplication against a brute-force comparison of all windows."""

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import documents, random_text, add_conflicting_columns, words
from tests.rows import to_sorted_tuples, to_tuples
from tillsift.llm.lempel_ziv import find_duplicate_spans, compute_window_signatures
from tillsift.llm.substrings import remove_repeated_passages
from tillsift.runtime.scratch import materialize

short_word_lists = st.lists(st.sampled_from([b"a", b"b"]), max_size=30)


def sliding_windows(tokens: list, window: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + window])
        for start in range(len(tokens) - window + 1)
    ]


def brute_force_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    tokenized = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, tokens in sorted(row for row in tokenized if row[0] is not None):
        for passage in sliding_windows(tokens, window):
            first_doc_ids.setdefault(passage, doc_id)
    results = []
    for doc_id, tokens in tokenized:
        masked_tokens = list(tokens)
        for start, passage in enumerate(sliding_windows(tokens, window)):
            if doc_id is not None and first_doc_ids[passage] < doc_id:
                masked_tokens[start : start + window] = [None] * window
        results.append(
            (doc_id, len(tokens), b" ".join(filter(None, masked_tokens)).decode())
        )
    return to_sorted_tuples(results)


@given(short_word_lists, st.lists(short_word_lists, max_size=3), st.integers(1, 6))
def test_duplicate_spans_cover_exactly_the_windows_found_in_blocks(
    tokens, blocks, window
):
    known = {passage for block in blocks for passage in sliding_windows(block, window)}
    starts = [
        n
        for n, passage in enumerate(sliding_windows(tokens, window))
        if passage in known
    ]
    covered = [
        n for span in find_duplicate_spans(tokens, blocks, window) for n in range(*span)
    ]
    assert covered == sorted({start + n for start in starts for n in range(window)})


def test_finds_match_across_lz_factor_boundary():
    tokens = b"a b c d e f g".split()
    assert find_duplicate_spans(tokens, [tokens[:5], tokens[3:]], 4) == [(0, 7)]


@pytest.mark.parametrize("window", [1, 7, 50])
def test_window_signature_is_position_independent(window):
    tokens = random_text(1, 120).encode().split()
    signatures = [
        compute_window_signatures(passage, window)
        for passage in sliding_windows(tokens, window)
    ]
    assert [(a[0], h[0]) for a, h in signatures] == list(
        zip(*compute_window_signatures(tokens, window))
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("window", "vocabulary"), [(50, 5_000), (12, 2), (3, 12)])
def test_dedup_matches_brute_force_on_overlapping_documents(spark, window, vocabulary):
    rng = random.Random(window)
    texts = [words(n, 400, vocabulary) for n in range(5)]
    for n in range(80):
        tokens = words(f"own {n}", rng.randrange(30), vocabulary)
        for source in rng.choices(texts, k=rng.randrange(4)):
            start = rng.randrange(len(source) + 1)
            tokens += source[
                start : start + rng.choice([window - 1, window, window + 1, 300])
            ]
        texts.append(tokens + texts[0][:70] * (n % 3 == 0))
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), map(" ".join, texts)))
    result_df = remove_repeated_passages(documents(spark, rows), window)
    assert to_sorted_tuples(
        result_df, "doc_id", "n_words", "text"
    ) == brute_force_substring_dedup(rows, window)


def test_dedup_handles_edge_case_rows(spark):
    passage = random_text("passage", 50)
    long_text = random_text("long", 60_000)
    rows = [
        *[(None, passage), (1, None), (2, ""), (3, " \t\n")],
        *[(4, f"{passage} {passage}")] * 2,
        (4, f"other {passage}"),
        (5, "é\u00a0x " + passage.replace(" ", "\v\r\n") + " end"),
        (5, passage.upper()),
        *[
            (6, long_text),
            (7, f"start {long_text}"),
            (8, "echo " * 700),
            (9, "echo " * 900),
        ],
    ]
    result_df = materialize(
        remove_repeated_passages(add_conflicting_columns(documents(spark, rows))),
        "found",
    )
    assert to_sorted_tuples(
        result_df, "doc_id", "n_words", "text"
    ) == brute_force_substring_dedup(rows, 50)
    assert to_tuples(result_df.filter("doc_id = 7"), "spans") == [
        ([{"start": 1, "stop": 60_001}],)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_three_joins_reuse_one_text_shuffle(spark, capsys):
    rows = [(n, f"{random_text(n, 9)} {random_text('shared')}") for n in range(3)]
    result_df = remove_repeated_passages(
        materialize(documents(spark, rows), "documents")
    )
    result_df.collect()
    result_df.explain()
    assert (
        len(re.findall(r"ReusedExchange \[doc_id\S* text", capsys.readouterr().out))
        == 2
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "too short")]], ids=["no rows", "no windows"]
)
def test_input_without_windows_is_unchanged(spark, rows):
    assert (
        to_sorted_tuples(
            remove_repeated_passages(documents(spark, rows)), "doc_id", "text"
        )
        == rows
    )
