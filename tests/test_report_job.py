"""Tests for the jobs that read feed directories and write the report.

All malformed input in this module is synthetic.
"""

import logging
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import (
    AnalysisException,
    SparkRuntimeException,
    StreamingQueryException,
)

from tests.counters import count_rows_read
from tests.rows import (
    HEADER,
    at,
    to_sorted_tuples,
    csv_line,
    json_line,
    order,
    payment,
    to_tuples,
    write_file,
)
from tests.test_feeds import SUBTLY_BAD_PAYMENTS
from tillsift import ReportSettings, run_report_job
from tillsift.jobs.loads import load_orders, load_payments
from tillsift.jobs.refresh import refresh_report
from tillsift.schemas import REPORT_SCHEMA


@pytest.fixture
def settings(tmp_path) -> ReportSettings:
    for feed in ("orders", "payments"):
        (tmp_path / feed).mkdir()
    return ReportSettings(
        *(str(tmp_path / name) for name in ("orders", "payments", "report"))
    )


def write_feed_files(
    settings: ReportSettings, name: str, orders=(), payments=()
) -> None:
    write_file(
        Path(settings.orders_path, f"{name}.csv.gz"), [HEADER, *map(csv_line, orders)]
    )
    write_file(
        Path(settings.payments_path, f"{name}.json.gz"), map(json_line, payments)
    )


def test_job_writes_and_prints_report(spark, settings, capsys, caplog):
    long_id = "declined-" + "x" * 40
    write_feed_files(
        settings,
        "march",
        [order(long_id), order("paid")],
        [payment("paid", approved=True)],
    )
    write_feed_files(settings, "april", payments=[payment(long_id)])
    run_report_job(spark, settings)
    report_df = spark.read.parquet(settings.output_path)
    assert report_df.schema == REPORT_SCHEMA
    assert to_tuples(report_df) == [
        (long_id, "SP", "PIX", 10.0, at("2025-03-01T12:00:00"))
    ]
    assert long_id in capsys.readouterr().out and "is empty" not in caplog.text


def test_output_is_globally_sorted_across_part_files(spark, configure, settings):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    states = [f"{n * 37 % 200:03}" for n in range(200)]
    write_feed_files(
        settings, "all", [order(uf, uf=uf) for uf in states], map(payment, states)
    )
    run_report_job(spark, settings)
    files = sorted(Path(settings.output_path).glob("*.parquet"))
    assert len(files) > 1
    assert [
        uf for file in files for uf in pq.read_table(file)["uf"].to_pylist()
    ] == sorted(states)


def test_empty_feeds_log_warnings_and_produce_empty_report(spark, settings, caplog):
    write_file(Path(settings.orders_path, "header-only.csv.gz"), [HEADER])
    run_report_job(spark, settings)
    report_df = spark.read.parquet(settings.output_path)
    assert (report_df.schema, report_df.count()) == (REPORT_SCHEMA, 0)
    for path in (settings.orders_path, settings.payments_path):
        assert f"Feed {path} is empty" in caplog.text


@pytest.mark.parametrize(
    ("orders", "payments", "empty", "n_rows"),
    [
        ([], [payment()], ["orders"], 0),
        ([order()], [], ["payments"], 0),
        (
            [order(None), order(created=None)],
            [payment(None), payment(approved=None)],
            [],
            0,
        ),
        ([order("a")], [payment("b")], [], 0),
        ([order(uf=None)] * 2, [payment(method=None)] * 3, [], 6),
    ],
    ids=["no orders", "no payments", "only nulls", "no match", "repeats"],
)
def test_warns_only_for_feeds_without_records(
    spark, settings, tmp_path, caplog, orders, payments, empty, n_rows
):
    write_feed_files(settings, "all", orders, payments)
    assert run_report_job(spark, settings).count() == n_rows
    warnings = [message for message in caplog.messages if "is empty" in message]
    assert warnings == [f"Feed {tmp_path / feed} is empty." for feed in empty]


def test_empty_feed_check_does_not_rescan_records(spark, settings):
    write_feed_files(settings, "matched", [order()], [payment()])
    rows_read_before = count_rows_read(spark, lambda: run_report_job(spark, settings))
    write_feed_files(settings, "unmatched", [order("b")] * 100, [payment("c")] * 100)
    rows_read_after = count_rows_read(spark, lambda: run_report_job(spark, settings))
    # Each additional record is read once for parsing and once for the join.
    assert rows_read_after - rows_read_before == 2 * 200


@pytest.mark.parametrize(
    ("feed", "line"),
    [
        ("orders", "a;LAMP;10;1;2025-03-01T12:00:00"),
        *(
            ("payments", line)
            for line, reason in SUBTLY_BAD_PAYMENTS.items()
            if reason == "not_object"
        ),
    ],
)
def test_malformed_record_fails_every_job_and_preserves_existing_output(
    spark, settings, tmp_path, feed, line
):
    load = load_orders if feed == "orders" else load_payments
    refresh_settings = replace(settings, output_path=str(tmp_path / "live"))
    jobs = {
        "report": lambda: run_report_job(spark, settings),
        "table": lambda: load(spark, str(tmp_path / feed), str(tmp_path / "table")),
        "live/report": lambda: refresh_report(spark, refresh_settings, 1),
    }
    write_feed_files(settings, "good", [order()], [payment()])
    for job in jobs.values():
        job()
    write_file(
        tmp_path / feed / "bad.gz", [HEADER, line] if feed == "orders" else [line]
    )
    for output, job in jobs.items():
        with pytest.raises(
            (SparkRuntimeException, StreamingQueryException), match="in bad.gz"
        ):
            job()
        assert to_sorted_tuples(
            spark.read.parquet(str(tmp_path / output)), "id_pedido"
        ) == [("a",)]


def test_missing_feed_logs_and_raises_error(spark, settings, caplog):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        run_report_job(
            spark, replace(settings, orders_path=f"{settings.orders_path}-missing")
        )
    assert "orders-missing" in caplog.text


@pytest.mark.parametrize("output", ["orders", "payments/report", "."])
def test_rejects_output_path_overlapping_feed(spark, settings, tmp_path, output):
    write_feed_files(settings, "all", [order()], [payment()])
    with pytest.raises(ValueError, match="overlaps"):
        run_report_job(
            spark, replace(settings, output_path=f"file://{tmp_path}/{output}")
        )
    assert Path(settings.orders_path, "all.csv.gz").exists()


def test_refresh_is_incremental_and_idempotent(spark, settings):
    write_feed_files(
        settings,
        "1",
        [order("both"), order("order first")],
        map(payment, ["both", "late"]),
    )
    assert to_sorted_tuples(
        refresh_report(spark, settings, 1), "id_pedido", "run_no"
    ) == [("both", 1)]

    # Processed files are never reread, so later corruption goes undetected.
    write_feed_files(settings, "1", [order(price="damaged")])
    write_feed_files(
        settings, "2", [order("late")], map(payment, ["order first", "both"])
    )
    expected = [("both", 1), ("both", 2), ("late", 2), ("order first", 2)]
    for _ in range(2):
        assert (
            to_sorted_tuples(refresh_report(spark, settings, 2), "id_pedido", "run_no")
            == expected
        )


@pytest.mark.parametrize("change", [{"year": 2024}, {"zone": "America/Sao_Paulo"}])
def test_refresh_rejects_changed_year_or_time_zone(spark, settings, change):
    write_feed_files(settings, "1", [order()], [payment()])
    refresh_report(spark, settings, 1)
    with pytest.raises(ValueError, match="was started with"):
        refresh_report(spark, replace(settings, **change), 2)


def test_failed_refresh_resumes_after_malformed_file_is_fixed(spark, settings):
    write_feed_files(
        settings,
        "1",
        [order(), order("b", "2020-01-01T00:00:00", price="?")],
        [payment()],
    )
    with pytest.raises(StreamingQueryException, match="Malformed order"):
        refresh_report(spark, settings, 1)
    write_feed_files(settings, "1", [order()], [payment()])
    assert to_sorted_tuples(
        refresh_report(spark, settings, 1), "id_pedido", "run_no"
    ) == [("a", 1)]
