"""Tests that streaming results match batch results regardless of batching, arrival order or restarts.

All malformed input in this module is synthetic.
"""

import os
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_same_table, run_sql
from tests.rows import (
    to_arrow_table,
    at,
    to_sorted_tuples,
    make_feed_line_rows,
    json_line,
    order,
    payment,
)
from tillsift.catalog import equivalent_sql, named_queries
from tillsift.runtime.sizes import get_source_sizes
from tillsift.sources.batches import UpsertTable
from tillsift.sources.history import CompactedHistory
from tillsift.sources.tables import (
    STREAM_OPTIONS,
    TABLE_SCHEMAS,
    stream_table,
    table_path,
)
from tillsift.streaming.bursts import stream_retry_bursts
from tillsift.streaming.ingest import stream_payments_ingest
from tillsift.streaming.monitors import stream_declined_value_by_state
from tillsift.streaming.order_state import OrderStateTracker
from tillsift.streaming.report import stream_report
from tillsift.streaming.timeouts import UnpaidOrderMonitor, stream_unpaid_timeouts

STREAMING_QUERIES = [
    query for name, query in named_queries().items() if name.startswith("stream_")
]


class StreamHarness:
    """Manage a streaming query's source directory and store, and simulate file arrivals."""

    def __init__(self, folder: Path):
        self.data = str(folder / "data")
        self.store = str(folder / "store")
        for name in TABLE_SCHEMAS:
            Path(table_path(self.data, name)).mkdir(parents=True)

    def add(self, table: str, *rows: dict) -> None:
        folder = Path(table_path(self.data, table))
        file_index = len(list(folder.iterdir()))
        # Write to a hidden file, then rename it, so a running stream never reads a partial file.
        pq.write_table(to_arrow_table(rows, TABLE_SCHEMAS[table]), folder / "_arriving")
        (folder / "_arriving").rename(folder / f"{file_index}.parquet")

    def copy(self, data_dir: str, pattern: str, age_days: int = 0) -> None:
        for file in Path(data_dir).glob(pattern):
            dest_path = shutil.copy(file, Path(self.data, file.parent.name))
            mtime = os.path.getmtime(dest_path) - age_days * 86_400
            os.utime(dest_path, (mtime, mtime))

    def forget_commit(self, batch_id: int) -> None:
        """Delete a batch's commit log entry to simulate a crash between its writes and its commit."""
        commits_dir = Path(self.store, "checkpoint", "commits")
        (commits_dir / str(batch_id)).unlink()
        (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def arrivals(tmp_path) -> StreamHarness:
    return StreamHarness(tmp_path)


@pytest.mark.parametrize(
    "query", [stream_report, stream_unpaid_timeouts, stream_declined_value_by_state]
)
def test_history_compaction_limits_files_read_per_batch(
    spark, arrivals, monkeypatch, query
):
    file_counts = []
    original_look_back = CompactedHistory.look_back

    def look_back_spy(*args):
        history_df = original_look_back(*args)
        file_counts.append(len(history_df.inputFiles()))
        return history_df

    monkeypatch.setattr(CompactedHistory, "look_back", look_back_spy)
    monkeypatch.setitem(STREAM_OPTIONS, "maxFilesPerTrigger", 1)
    days = [f"2025-03-{day:02}T12:00:00" for day in range(1, 11)]
    arrivals.add(
        "pedidos",
        *(order(order_id, day) for day in days for order_id in (day, "stuck")),
    )
    for day in days[::2] + days[1::2]:
        arrivals.add("pagamentos", payment(day, day), payment("stuck", day))
    result_df = query(spark, arrivals.data, store=arrivals.store)
    assert file_counts == [1, 2, 3, 1, 2, 3, 4, 2, 3]
    assert_same_table(result_df, run_sql(equivalent_sql(query), arrivals.data))


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="pagamentos"):
        stream_table(spark, str(tmp_path), "pagamentos")


def test_late_payment_does_not_overwrite_newer_status_in_running_stream(
    spark, arrivals
):
    tracker = OrderStateTracker(spark, arrivals.store)
    payments_df = stream_table(spark, arrivals.data, "pagamentos")
    stream = tracker.start(payments_df, trigger={"processingTime": "100 milliseconds"})
    try:
        for count, row in enumerate(
            [payment(approved=True), payment(processed="2025-01-01")], 1
        ):
            arrivals.add("pagamentos", row)
            stream.processAllAvailable()
            assert to_sorted_tuples(tracker.read(), "n_payments", "last_status") == [
                (count, True)
            ]
    finally:
        stream.stop()


def test_late_decline_merges_two_bursts(spark, arrivals):
    def add_declines_and_get_bursts(*minutes: int) -> list[tuple]:
        arrivals.add(
            "pagamentos", *(payment(processed=f"2025-03-01T00:{m:02}") for m in minutes)
        )
        bursts_df = stream_retry_bursts(spark, arrivals.data, arrivals.store)
        intervals = to_sorted_tuples(bursts_df, "started_at", "ended_at", "n_declines")
        return [(start.minute, end.minute, n) for start, end, n in intervals]

    assert add_declines_and_get_bursts(0, 1, 2, 22, 23, 24, 50) == [
        (0, 2, 3),
        (22, 24, 3),
    ]
    assert add_declines_and_get_bursts(12) == [(0, 24, 7)]
    assert add_declines_and_get_bursts(22, 40, 40) == [(0, 24, 8), (40, 50, 3)]


def test_alert_is_retracted_only_by_approval_within_deadline(spark, arrivals):
    def get_alerts() -> list[tuple]:
        active_alerts_df = stream_unpaid_timeouts(spark, arrivals.data, arrivals.store)
        return to_sorted_tuples(active_alerts_df, "id_pedido", "n_payments")

    arrivals.add("pedidos", order("a", "2025-03-01"), order("b", "2025-03-01"))
    arrivals.add("pagamentos", payment("a"))
    assert get_alerts() == [("a", 1), ("b", 0)]
    assert (
        UnpaidOrderMonitor(spark, arrivals.store).read(as_of=at("2025-03-03")).isEmpty()
    )

    on_time_approval = payment("a", "2025-03-04T00:00:00", approved=True)
    arrivals.add(
        "pagamentos",
        on_time_approval,
        payment("b", "2025-03-04T00:00:00.000001", approved=True),
    )
    assert get_alerts() == [("b", 0)]


def test_orders_and_payments_are_aggregated_in_single_scan(
    spark, arrivals, monkeypatch
):
    scan_counts = []
    original_write = UpsertTable.write

    def write_spy(table, counts_df, batch_id):
        scan_counts.append(len(get_source_sizes(counts_df)))
        return original_write(table, counts_df, batch_id)

    monkeypatch.setattr(UpsertTable, "write", write_spy)
    for table, row in (("pedidos", order()), ("pagamentos", payment())):
        arrivals.add(table, row)
        alerts_df = stream_unpaid_timeouts(spark, arrivals.data, arrivals.store)
    assert to_sorted_tuples(alerts_df, "id_pedido", "n_payments") == [("a", 1)]
    assert scan_counts == [1, 1]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("n_retries", [0, 50], ids=["ordinary id", "hot id"])
def test_payment_counts_handle_nulls_duplicates_and_order_at_deadline(
    spark, arrivals, n_retries
):
    start, deadline = "2025-03-01", "2025-03-04"
    keys = [
        ("a", start),
        ("a", start),
        ("a", deadline),
        ("a", None),
        (None, start),
        ("", start),
    ]
    arrivals.add("pedidos", *(order(*key) for key in keys), order("alone", start))
    arrivals.add(
        "pagamentos",
        *(payment(*key) for key in keys),
        *(payment("a", f"2025-03-02T00:{minute:02}") for minute in range(n_retries)),
        payment("a", "2025-02-28T23:59:59.999999", approved=True),
        payment("a", deadline, fraud=None),
        payment("", deadline, approved=None),
        payment("no order", start),
    )
    assert to_sorted_tuples(
        stream_unpaid_timeouts(spark, arrivals.data, arrivals.store)
    ) == [
        ("", at(start), at(deadline), 2, 1),
        ("a", at(start), at(deadline), 4 + n_retries, 3 + n_retries),
        ("a", at(deadline), at("2025-03-07"), 2, 1),
        ("alone", at(start), at(deadline), 0, 0),
    ]


def test_ingest_partitions_by_month_and_counts_payments_late_after_45_days(
    spark, arrivals
):
    timestamps = ["2025-03-01T00:00:00", "2025-02-28T23:59:59.999999", None]
    lines = [json_line(payment(processed=ts)) for ts in timestamps]
    arrivals.add(
        "pagamentos_json", *make_feed_line_rows("file", lines, arrived="2025-04-15")
    )
    totals_df = stream_payments_ingest(spark, arrivals.data, arrivals.store)
    late_counts = {
        str(day): n_late
        for day, n_late in to_sorted_tuples(totals_df, "pay_date", "n_late")
    }
    assert late_counts == {"None": 0, "2025-02-28": 1, "2025-03-01": 0}
    partition_dirs = {path.name for path in Path(arrivals.store, "payments").iterdir()}
    assert {"pay_month=2025-02-01", "pay_month=2025-03-01"} < partition_dirs


def test_ingest_fails_on_malformed_record(spark, arrivals):
    lines = [json_line(payment()), json_line(payment(score="low"))]
    arrivals.add("pagamentos_json", *make_feed_line_rows("march", lines))
    with pytest.raises(StreamingQueryException, match=r"\(score\) in march, line 2"):
        stream_payments_ingest(spark, arrivals.data, arrivals.store)
