"""Tests for dual-tree vector search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest

from tests.llm.corpora import table, add_conflicting_columns
from tests.rows import to_sorted_tuples
from tillsift.llm.cover_tree import CoverTree, search
from tillsift.llm.vector_search import top_inner_products

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def make_clustered_vectors(n: int, dim: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(n)
    centres = rng.normal(0, 50, (12, dim))
    return np.rint(centres[rng.integers(0, 12, n)] + rng.normal(0, noise, (n, dim)))


def brute_force_top_k(points: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = points @ points[query_id]
        top_ids = [n for n in np.argsort(-scores, kind="stable") if n != query_id][:k]
        results += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, start=1)
        ]
    return results


def test_cover_tree_satisfies_covering_nesting_and_separation_invariants():
    tree = CoverTree.build(np.arange(2_000), make_clustered_vectors(2_000, 5, 4))
    assert sorted(tree.ids) == list(range(2_000))
    for node in np.arange(len(tree.size))[:, None]:
        (centre,), (radius,) = tree.ball(node)
        assert (
            np.linalg.norm(tree.points[tree.members(node)] - centre, axis=1).max()
            == radius
        )
        if len(children := tree.children(node)):
            centres, radii = tree.ball(children)
            distances = np.linalg.norm(centres[:, None] - centres, axis=2)
            assert tree.members(children).tolist() == tree.members(node).tolist()
            assert (centres[0] == centre).all()
            assert distances[np.triu_indices(len(children), 1)].min() >= radii.max()


def test_search_prunes_most_candidates_on_clustered_data(monkeypatch):
    points = make_clustered_vectors(4_000, 8, 1)
    scored_counts = []
    original_members = CoverTree.members
    data_tree = CoverTree.build(np.arange(4_000), points)
    query_tree = CoverTree.build(np.arange(2_000), points[:2_000])

    def count_members(tree, nodes):
        scored_counts.append(tree.size[nodes].sum())
        return original_members(tree, nodes)

    monkeypatch.setattr(CoverTree, "members", count_members)
    n_groups = len(list(search(query_tree, data_tree, 5, np.full(2_000, -np.inf))))
    assert sum(scored_counts) < 0.25 * n_groups * 4_000


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("width", "noise", "k"), [(2, 2, 7), (16, 60, 20), (4, 0, 300)]
)
def test_blockwise_search_matches_brute_force(spark, width, noise, k):
    points = make_clustered_vectors(2_400, width, noise)
    points[::3] = points[0]
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, k, block_rows=200
    )
    assert to_sorted_tuples(result_df) == brute_force_top_k(
        points, range(0, 2_400, 10), k
    )


def test_search_handles_edge_case_vectors(spark):
    invalid_rows = [
        (None, [9.0]),
        (6, None),
        (7, [None]),
        (8, [math.nan]),
        (9, [1.0, -math.inf]),
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [0.0]),
        *[(2, [3.0])] * 2,
        (3, []),
        (4, [-1.0] * 500),
        *invalid_rows,
    ]
    vectors_df = add_conflicting_columns(table(spark, VECTOR_SCHEMA, rows))
    result_df = top_inner_products(
        vectors_df.filter("vec_id NOT BETWEEN 2 AND 4"), vectors_df, 20
    )
    assert to_sorted_tuples(result_df) == [
        (1, 1, 2, 3.0),
        (1, 2, 3, 0.0),
        (1, 3, 4, -3.0),
    ]


@pytest.mark.parametrize(("n_queries", "n_data"), [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_candidates(spark, n_queries, n_data):
    queries_df, vectors_df = (
        table(spark, VECTOR_SCHEMA, [(1, [1.0])] * n) for n in (n_queries, n_data)
    )
    assert top_inner_products(queries_df, vectors_df, 3).isEmpty()
