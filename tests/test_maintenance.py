"""Tests for table repair and compaction, including reruns after an interruption.

All malformed input in this module is synthetic.
"""

from pathlib import Path

import pytest

from tests.counters import count_rows_read
from tests.rows import to_sorted_tuples, order, payment
from tillsift.jobs import compaction
from tillsift.jobs.compaction import append_payments, compact_payments
from tillsift.sources.tables import replace_table

FILE_COUNT_COLUMNS = "pay_month", "n_payments", "n_files_before", "n_files_after"


@pytest.fixture
def fragmented(tables, tmp_path) -> str:
    """Path to a table with one file for January and three each for March and undated payments."""
    append_payments(
        tables.payments(payment(processed="2025-01-31T23:59:59")), str(tmp_path)
    )
    for _ in range(3):
        append_payments(tables.payments(payment(), payment(None, None)), str(tmp_path))
    return str(tmp_path)


def test_compaction_rewrites_only_fragmented_partitions(spark, fragmented):
    rows_before = spark.read.parquet(fragmented).orderBy("pay_month").toArrow()
    january_files = set(Path(fragmented, "pay_month=2025-01").iterdir())
    expected = [(None, 3, 3, 1), ("2025-01", 1, 1, 1), ("2025-03", 3, 3, 1)]
    assert (
        to_sorted_tuples(compact_payments(spark, fragmented), *FILE_COUNT_COLUMNS)
        == expected
    )
    assert spark.read.parquet(fragmented).orderBy("pay_month").toArrow() == rows_before
    assert set(Path(fragmented, "pay_month=2025-01").iterdir()) == january_files


def test_compaction_counts_files_without_scanning_rows(spark, fragmented):
    def run_compaction():
        compact_payments(spark, fragmented).collect()

    n_rows, n_fragmented_rows, n_months = 7, 6, 3
    # Rows in fragmented partitions are read twice: to stage them and to write them back.
    # The totals scan every row and produce one row per month.
    assert (
        count_rows_read(spark, run_compaction)
        == 2 * n_fragmented_rows + n_rows + n_months
    )
    assert count_rows_read(spark, run_compaction) == n_rows + n_months


def test_totals_include_nulls_and_duplicates_but_ignore_hidden_files(
    spark, tables, tmp_path
):
    dated_rows = [
        payment(),
        payment(),
        payment(""),
        payment(None),
        payment("A", approved=None),
    ]
    payments = tables.payments(*dated_rows, payment(None, None, fraud=None)).coalesce(1)
    for batch_df in (payments, tables.payments(), payments):
        append_payments(batch_df, str(tmp_path))
    (tmp_path / "pay_month=2025-03/_note").touch()
    totals_df = compact_payments(spark, str(tmp_path))
    assert to_sorted_tuples(
        totals_df, *FILE_COUNT_COLUMNS, "n_orders", "n_false_declines"
    ) == [
        (None, 2, 2, 1, 0, 0),
        ("2025-03", 10, 2, 1, 3, 8),
    ]


def test_empty_table_has_no_totals(spark, tables, tmp_path):
    append_payments(tables.payments(), str(tmp_path))
    assert compact_payments(spark, str(tmp_path)).isEmpty()


def test_large_partition_is_compacted_near_target_file_size(spark, tables, tmp_path):
    payments = tables.payments(
        *(payment(f"{n * 7919 % 10007:x}" * 8) for n in range(6000))
    )
    append_payments(payments.repartition(40), str(tmp_path))
    ((_, n_payments, n_files_before, n_files_after),) = to_sorted_tuples(
        compact_payments(spark, str(tmp_path), 20_000), *FILE_COUNT_COLUMNS
    )
    file_sizes = [
        file.stat().st_size for file in tmp_path.glob("pay_month=*/*.parquet")
    ]
    assert (n_payments, n_files_before, n_files_after) == (6000, 40, len(file_sizes))
    assert (
        1 < n_files_after <= 1 + sum(file_sizes) / 10_000 and max(file_sizes) < 25_000
    )


@pytest.mark.parametrize(
    ("n_writes", "lost"),
    [(1, "_compaction-*/_SUCCESS"), (1, None), (2, "pay_month=2025-03/*"), (2, None)],
    ids=[
        "in the draft",
        "after the draft",
        "in the replacement",
        "after the replacement",
    ],
)
def test_interrupted_compaction_recovers_without_data_loss_after_append(
    spark, tables, fragmented, monkeypatch, n_writes, lost
):
    completed_writes = []

    def write_and_interrupt(*args, **kwargs):
        completed_writes.append(replace_table(*args, **kwargs))
        if len(completed_writes) == n_writes:
            raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(compaction, "replace_table", write_and_interrupt)
        compact_payments(spark, fragmented)
    for lost_file in Path(fragmented).glob(lost or "nothing"):
        lost_file.unlink()
    append_payments(tables.payments(payment(), payment(None, None)), fragmented)
    actual = to_sorted_tuples(
        compact_payments(spark, fragmented), "pay_month", "n_payments", "n_files_after"
    )
    assert actual == [(None, 4, 1), ("2025-01", 1, 1), ("2025-03", 4, 1)]
