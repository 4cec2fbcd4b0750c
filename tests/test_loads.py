"""Tests for loading a feed into a table: strict, quarantine and inferred-schema modes.

All malformed input in this module is synthetic.
"""

import json
from collections import defaultdict

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter

from tests.rows import (
    HEADER,
    to_sorted_tuples,
    csv_line,
    json_line,
    order,
    payment,
    to_tuples,
    write_file,
)
from tillsift import schemas
from tillsift.jobs.discovery import load_inferred
from tillsift.jobs.loads import load_orders, load_payments

parametrize_strict_loaders = pytest.mark.parametrize(
    ("load", "schema", "row", "good", "bad"),
    [
        (
            load_orders,
            schemas.ORDERS_SCHEMA,
            order(),
            [HEADER, csv_line(order())],
            "a;;;;;;someone",
        ),
        (
            load_payments,
            schemas.PAYMENTS_SCHEMA,
            payment(),
            [json_line(payment())],
            '{"status": 1}',
        ),
    ],
    ids=["orders", "payments"],
)

# Synthetic lines covering every JSON value type, plus lines that are not a single JSON object.
UNDECLARED_LINES = [
    json_line(payment()),
    '{"status": null, "Status": "ok", "count": 1, "amount": 1, "mixed": 1, "unset": null}',
    '{"count": 123456789012345678901, "amount": 1.0, "mixed": {"inner": 1}, "power": 1e3}',
    '{"origin": {"device": {"mobile": true}}, "tags": [{"inner": 1}], "empty": {}, "blank": ""}',
    '{"origin": {"device": null, "count": 2}, "tags": [], "dotted.key": 1}',
    '{"repeated": "first", "repeated": true}',
    f'{{"long_decimal": {10**19}.0, "long_integer": -{10**39}, "digits {10**19}": "\\"{10**19}"}}',
    '{"cut": ',
    '{"trailing": 1} text',
    '[{"listed": 1}]',
    "",
]


@parametrize_strict_loaders
@pytest.mark.parametrize("adaptive", [True, False])
def test_load_overwrites_table_unless_record_is_malformed(
    spark, configure, tmp_path, adaptive, load, schema, row, good, bad
):
    configure("spark.sql.adaptive.enabled", adaptive)
    feed_dir = tmp_path / "feed"
    table_path = str(tmp_path / "table")
    write_file(feed_dir / "1.gz", good)
    for _ in range(2):
        load(spark, str(feed_dir), table_path)
    write_file(feed_dir / "2.gz", [*good, bad])
    with pytest.raises(SparkRuntimeException, match="Malformed"):
        load(spark, str(feed_dir), table_path)
    stored_df = spark.read.parquet(table_path)
    assert (stored_df.schema, stored_df.toArrow().to_pylist()) == (schema, [row])


@parametrize_strict_loaders
def test_failed_initial_load_leaves_no_output(
    spark, tmp_path, load, schema, row, good, bad
):
    write_file(tmp_path / "feed" / "1.gz", [*good, bad])
    with pytest.raises(SparkRuntimeException, match="Malformed"):
        load(spark, str(tmp_path / "feed"), str(tmp_path / "table"))
    assert [path.name for path in tmp_path.iterdir()] == ["feed"]


def test_reload_writes_rows_once(spark, tmp_path, monkeypatch):
    write_file(tmp_path / "feed" / "1.gz", [json_line(payment())] * 3)
    load_payments(spark, str(tmp_path / "feed"), str(tmp_path / "table"))
    row_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count(writer, path, **options):
        original_write(writer, path, **options)
        row_counts.append(spark.read.parquet(path).count())

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count)
    assert (
        load_payments(spark, str(tmp_path / "feed"), str(tmp_path / "table")).count()
        == 3
    )
    assert sum(row_counts) == 3 and (tmp_path / "table" / "_SUCCESS").exists()
    assert sorted(path.name for path in tmp_path.iterdir()) == ["feed", "table"]


@pytest.mark.parametrize("load", [load_orders, load_payments])
def test_load_warns_on_empty_feed(spark, tmp_path, caplog, load):
    write_file(tmp_path / "feed" / "blank.gz", ["", "  "])
    assert load(spark, str(tmp_path / "feed"), str(tmp_path / "table")).isEmpty()
    assert "is empty" in caplog.text


def brute_force_infer_fields(records: list[dict], prefix: str = "") -> list[tuple]:
    type_names = {
        bool: "boolean",
        int: "integer",
        float: "decimal",
        list: "array",
        dict: "object",
    }
    values_by_path = defaultdict(list)
    for record in records:
        for key, value in record.items():
            values_by_path[prefix + key] += [] if value is None else [value]
    fields = []
    for path, values in values_by_path.items():
        types = set(map(type, values))
        types = {float} if types == {int, float} else types
        field_type = (
            type_names.get(types.pop(), "string") if len(types) == 1 else "string"
        )
        is_declared = path in schemas.PAYMENTS_SCHEMA.names + schemas.get_leaf_paths(
            schemas.PAYMENTS_SCHEMA
        )
        fields.append((path, field_type, len(values), is_declared))
        fields += (
            brute_force_infer_fields(values, f"{path}.")
            if field_type == "object"
            else []
        )
    return fields


def parse_json_objects(lines: list[str]) -> list[dict]:
    def try_parse(line: str):
        try:
            return json.loads(line)
        except ValueError:
            return None

    return [value for value in map(try_parse, lines) if isinstance(value, dict)]


@pytest.mark.parametrize(
    "lines", [UNDECLARED_LINES * 2, [""]], ids=["odd lines", "no record"]
)
def test_inferred_load_lists_all_fields(spark, tmp_path, lines):
    write_file(tmp_path / "feed" / "1.json.gz", lines)
    feed = load_inferred(spark, str(tmp_path / "feed"), str(tmp_path / "table"))
    assert to_sorted_tuples(feed.fields) == to_sorted_tuples(
        brute_force_infer_fields(parse_json_objects(lines))
    )
    assert feed.records.count() == len(parse_json_objects(lines))


def test_inferred_load_infers_types_of_undeclared_fields(spark, tmp_path):
    write_file(tmp_path / "feed" / "1.json.gz", UNDECLARED_LINES[1:4])
    typed_df = load_inferred(
        spark, str(tmp_path / "feed"), str(tmp_path / "table")
    ).typed()
    result_df = typed_df.selectExpr(
        "payment.amount",
        "payment.origin.device.mobile",
        "record:Status::string AS status",
    )
    assert to_tuples(result_df) == [
        (1.0, None, "ok"),
        (1.0, None, None),
        (None, True, None),
    ]


def test_inferred_load_preserves_large_integers_and_dotted_keys(spark, tmp_path):
    record = {"a.b": 1, "a": {"b.c": True}, "wide": 2**70, "wider": 2**130}
    write_file(tmp_path / "feed" / "1.json.gz", [json.dumps(record)])
    feed = load_inferred(spark, str(tmp_path / "feed"), str(tmp_path / "table"))
    assert to_tuples(feed.typed(), "payment") == [(record,)]
    assert to_tuples(feed.typed("a.b"), "payment") == [({"a.b": 1},)]


def test_inferred_load_includes_rare_field_in_wide_schema(spark, tmp_path):
    wide_record = {f"key{n}": n for n in range(1100)}
    write_file(tmp_path / "feed" / "1.json.gz", [json.dumps(wide_record)] * 2)
    write_file(
        tmp_path / "feed" / "2.json.gz", ["not json", json.dumps({"status": True})]
    )
    feed = load_inferred(spark, str(tmp_path / "feed"), str(tmp_path / "table"))
    assert feed.fields.count() == 1101
    typed_df = feed.typed()
    assert set(typed_df.schema["payment"].dataType.names) == {*wide_record, "status"}
    assert to_sorted_tuples(typed_df, "payment.status", "payment.key1099") == [
        (None, 1099)
    ] * 2 + [(True, None)]
