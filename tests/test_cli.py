"""Tests for the CLI and its settings.

All malformed input in this module is synthetic.
"""

import json

import pytest

from tests.rows import (
    to_sorted_tuples,
    csv_line,
    json_line,
    order,
    payment,
    write_file,
    write_tables,
)
from tillsift import ReportSettings
from tillsift.catalog import named_queries
from tillsift.cli import main

SETTINGS_YAML = """
paths:
  pedidos: {folder}/orders
  pagamentos: {folder}/payments
  output: {folder}/report
file_options:
  pedidos_csv: {{compression: gzip, header: false, sep: "|"}}
regras_negocio:
  ano_referencia: 2031
"""


@pytest.fixture
def folder(tmp_path):
    orders = [order("now"), order("later", "2031-01-01T00:00:00")]
    write_file(tmp_path / "orders" / "1.csv.gz", [csv_line(row, "|") for row in orders])
    payments = [payment("now"), payment("later")]
    write_file(tmp_path / "payments" / "1.json.gz", map(json_line, payments))
    return tmp_path


def report_flags(base_dir) -> list[str]:
    path_flags = [
        f"--{name}={base_dir}/{name}" for name in ("orders", "payments", "output")
    ]
    return [
        "report",
        *path_flags,
        "--order-option",
        "sep=|",
        "--order-option",
        "header=false",
    ]


def test_settings_apply_defaults_and_overrides():
    sections = {
        "paths": {"pedidos": "o", "pagamentos": "p", "output": "r"},
        "file_options": {"pedidos_csv": {"sep": "|", "header": False}},
    }
    settings = ReportSettings.from_sections(
        sections, output_path="other", year=None, order_options={"sep": ","}
    )
    assert settings == ReportSettings(
        "o", "p", "other", 2025, "UTC", {"sep": ",", "header": False}
    )


def test_report_runs_from_flags_without_stopping_session(spark, folder):
    main(report_flags(folder))
    assert to_sorted_tuples(spark.read.parquet(f"{folder}/output"), "id_pedido") == [
        ("now",)
    ]


@pytest.mark.parametrize("suffix", ["yaml", "json"])
def test_report_runs_from_settings_file(spark, folder, suffix):
    yaml = pytest.importorskip("yaml")
    text = SETTINGS_YAML.format(folder=folder)
    path = folder / f"settings.{suffix}"
    path.write_text(text if suffix == "yaml" else json.dumps(yaml.safe_load(text)))
    main(["report", "--settings", str(path)])
    assert to_sorted_tuples(spark.read.parquet(f"{folder}/report"), "id_pedido") == [
        ("later",)
    ]


def test_report_quarantines_malformed_records(spark, folder):
    write_file(folder / "payments" / "2.json", ["not json"])
    main([*report_flags(folder), "--quarantine", f"{folder}/aside"])
    assert to_sorted_tuples(spark.read.parquet(f"{folder}/aside/*"), "texto") == [
        ("not json",)
    ]
    assert to_sorted_tuples(spark.read.parquet(f"{folder}/output"), "id_pedido") == [
        ("now",)
    ]


def test_report_refreshes_with_run_number(spark, folder):
    main([*report_flags(folder), "--run-no", "7"])
    report_df = spark.read.parquet(f"{folder}/output/report")
    assert to_sorted_tuples(report_df, "id_pedido", "run_no") == [("now", 7)]


@pytest.mark.parametrize("kind", ["payments", "lines", "inferred"])
def test_load_writes_feed_to_table(spark, folder, kind):
    main(["load", kind, "--feed", f"{folder}/payments", "--table", f"{folder}/table"])
    assert spark.read.parquet(f"{folder}/table").count() == 2


def test_named_query_runs_with_parameters(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, pedidos=[order("old", "2024-01-01T00:00:00"), order("new")]
    )
    main(
        [
            "query",
            "orders_in_year",
            "--data",
            data_dir,
            "--year",
            "2024",
            "--output",
            f"{data_dir}/out",
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(f"{data_dir}/out"), "id_pedido") == [
        ("old",)
    ]


def test_list_prints_all_queries_with_descriptions(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(named_queries())
    assert all(descriptions.values())


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["report", "--orders", "o"], "Missing settings: payments_path, output_path"),
        (["report", "--order-option", "sep"], "expected KEY=VALUE"),
        (["query", "nothing", "--data", "d"], "There is no query nothing"),
        (
            ["query", "column_profile", "--data", "d", "--year", "2024"],
            "does not take --year",
        ),
    ],
)
def test_invalid_arguments_exit_with_error_message(capsys, arguments, message):
    with pytest.raises(SystemExit):
        main(arguments)
    assert message in capsys.readouterr().err
