"""Test SimHash against a reference implementation, and clustering against all-pairs comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    documents,
    random_text,
    table,
    add_conflicting_columns,
    words,
)
from tests.rows import to_sorted_tuples, to_tuples
from tests.test_operators import flood_fill_components
from tillsift.llm.corpus import read_corpus
from tillsift.llm.pivots import find_near_duplicate_edges
from tillsift.llm.simhash import (
    fingerprint,
    near_copies,
    cluster_near_duplicates,
    remove_near_duplicates,
)


def reference_simhash(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [
        tokens[start : start + 3]
        for start in range(max(len(tokens) - 2, min(len(tokens), 1)))
    ]
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_pairs(fingerprints, max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints, 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    components = flood_fill_components(
        brute_force_near_pairs({fp for _, fp in fingerprints}, 2)
    )
    canonical_ids = {}
    for doc_id, fp in sorted(row for row in fingerprints if row[0] is not None):
        canonical_ids.setdefault(components.get(fp, fp), doc_id)
    return to_sorted_tuples(
        (doc_id, fp, canonical_ids.get(components.get(fp, fp)))
        for doc_id, fp in fingerprints
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \n",
        "One",
        "one\tTWO",
        "a b c d",
        "É\u00a0x y z",
        "la " * 70_000,
        random_text(1, 999),
    ],
    ids=lambda text: text[:10],
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(0, 256), (1, 1), (2, 8), (3, 256)]
)
def test_connected_components_match_brute_force(spark, max_distance, cell_rows):
    rng = random.Random(max_distance)
    fingerprints = [0, -1, *(rng.getrandbits(64) for _ in range(40))]
    for _ in range(400):
        flipped_bits = rng.sample(range(64), rng.randint(1, max_distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    # These fingerprints share all bits outside the mask, which skews them into a single cell.
    fingerprints += [rng.getrandbits(24) & 0x555555 for _ in range(150)]
    fingerprints = {(fp + 2**63) % 2**64 - 2**63 for fp in fingerprints}
    edges = find_near_duplicate_edges(
        table(spark, "fingerprint long", zip(fingerprints)), max_distance, cell_rows
    )
    expected = flood_fill_components(brute_force_near_pairs(fingerprints, max_distance))
    assert flood_fill_components(to_tuples(edges)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_clusters_edge_case_rows_and_transitive_near_duplicates(spark):
    tokens = words("drift", 1500)
    rows = [(None, "no id"), (None, ""), (900, None), (901, " ")]
    for n in range(60):
        tokens[n * 20] = "edited"
        rows += [
            ((n * 37) % 60, " ".join(tokens)),
            (100 + n // 2, "the same text again"),
        ]
    actual = cluster_near_duplicates(add_conflicting_columns(documents(spark, rows)))
    actual = to_tuples(actual, "doc_id", "fingerprint", "leader.doc_id")
    unsigned = to_sorted_tuples(
        (doc_id, fp % 2**64, canonical_id) for doc_id, fp, canonical_id in actual
    )
    assert unsigned == brute_force_clusters(rows)
    assert len({row[2] for row in actual}) < len({row[1] for row in actual})


def test_sample_corpus_clusters_match_brute_force(spark, sample_data):
    rows = to_tuples(read_corpus(spark, sample_data(0.001)), "doc_id", "text")
    expected = [
        (doc_id, f"{fp:016x}", canonical_id)
        for doc_id, fp, canonical_id in brute_force_clusters(rows)
    ]
    assert to_sorted_tuples(near_copies(spark, sample_data(0.001))) == expected


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [
        (2, "a b c"),
        *[(1, "A b c")] * 2,
        (1, "other"),
        (None, "a b c"),
        (None, "no id"),
    ]
    docs = add_conflicting_columns(documents(spark, rows))
    deduped = remove_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert to_sorted_tuples(deduped, "doc_id", "text") == [
        (None, "no id"),
        (1, "A b c"),
        (1, "other"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_near_duplicates(documents(spark, [])).isEmpty()
