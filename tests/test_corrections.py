"""Tests for merging corrections into stored orders.

All malformed input in this module is synthetic.
"""

from itertools import permutations

import pytest

from tests.rows import at, to_sorted_tuples, correction, order
from tillsift.jobs.corrections import OrderStore, build_history

ORDERS = [
    order("moved"),
    order("moved", uf="RJ"),
    order("cancelled"),
    order("kept"),
    order("kept"),
]
BATCHES = [
    [
        correction(1, "2025-04-01", order("moved", uf="AC")),
        correction(2, "2025-04-01", order("cancelled", uf="AC")),
        correction(3, "2025-04-01", order("revived"), cancelled=True),
    ],
    [
        correction(4, "2025-04-01", order("moved", uf=None)),
        correction(0, "2025-05-01", order("cancelled"), cancelled=True),
    ],
    [
        correction(5, "2025-05-01", order("revived")),
        correction(6, "2025-05-01", order(None)),
    ],
]
MERGED = [
    ("kept", "SP", None),
    ("kept", "SP", None),
    ("moved", None, 4),
    ("revived", "SP", 5),
]


@pytest.fixture
def store(spark, tables, tmp_path) -> OrderStore:
    order_store = OrderStore(spark, str(tmp_path))
    order_store.start(tables.orders(*ORDERS))
    return order_store


@pytest.mark.parametrize("batches", list(permutations(BATCHES)))
def test_merge_is_idempotent_and_independent_of_batch_order(tables, store, batches):
    for batch in (*batches, batches[0]):
        store.merge(tables.corrections(*batch))
    assert to_sorted_tuples(store.read(), "id_pedido", "uf", "id_correcao") == MERGED


def test_interrupted_merge_is_not_visible_until_retried(tables, store, tmp_path):
    store.merge(tables.corrections(*BATCHES[0], *BATCHES[1]))
    committed_rows = to_sorted_tuples(store.read())
    partial_batch_dir = tmp_path / "corrected" / "batch_id=1"
    partial_batch_dir.mkdir()
    (partial_batch_dir / "part-00000.snappy.parquet").write_text("half a file")
    assert to_sorted_tuples(store.read()) == committed_rows
    store.merge(tables.corrections(*BATCHES[2]))
    assert to_sorted_tuples(store.read(), "id_pedido", "uf", "id_correcao") == MERGED


def test_history_version_is_valid_until_next_version(tables):
    first = correction(8, "2025-04-01", order())
    second = correction(9, "2025-04-01", order())
    last = correction(1, "2025-06-01", order(), cancelled=True)
    corrections_df = tables.corrections(last, second, first, first)
    history_df = build_history(tables.orders(order(), order()), corrections_df)
    april, june = at("2025-04-01"), at("2025-06-01")
    assert to_sorted_tuples(
        history_df, "version_no", "valid_from", "valid_to", "is_current"
    ) == [
        (0, None, april, False),
        (1, april, april, False),
        (2, april, june, False),
        (3, june, None, False),
    ]
