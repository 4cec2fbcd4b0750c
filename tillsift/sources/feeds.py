"""Fail-fast readers for the two feeds: orders as CSV and payments as JSON Lines.

A feed is a file, a directory or a glob. Compression is inferred from each file's extension, so
plain and gzip files can be mixed. The readers load raw lines and use the same parsers as the feed
checks and the quarantine, because Spark's built-in parsers would drop a second JSON object on a
line and pad a truncated order.

The query fails with the file name and the reason if a record is not exactly one complete record or
if any of the requested ``fields`` has an invalid value. Options are those of Spark's readers.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    format_string,
    inline,
    isnull,
    raise_error,
    struct,
    to_json,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillsift.functions.text import is_not_blank
from tillsift.schemas import ORDERS_SCHEMA, PAYMENTS_SCHEMA
from tillsift.sources import records
from tillsift.sources.dialects import ORDER_OPTIONS, is_on
from tillsift.sources.lines import dealt_out
from tillsift.sources.tables import STREAM_OPTIONS

log = logging.getLogger(__name__)

# With these options, Spark's CSV reader only skips blank lines and headers, without parsing fields.
RAW_LINE_CSV_OPTIONS = {"sep": "\x00\x01\x02", "quote": "", "mode": "FAILFAST"}
MAX_ERROR_CHARS = 500

Reader = DataFrameReader | DataStreamReader


def read_orders(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] = ORDERS_SCHEMA.names,
    **options,
) -> DataFrame:
    """Read an order feed. Fields are matched by position, regardless of the header names."""
    return _load_orders(spark.read, path, fields, ORDER_OPTIONS | options)


def read_payments(
    spark: SparkSession,
    path: str,
    fields: Sequence[str] = PAYMENTS_SCHEMA.names,
    **options,
) -> DataFrame:
    """Read a payment feed. Keys match by exact name; missing ones are null, extra ones ignored."""
    return _payments(spark.read, path, fields, options)


def stream_orders(
    spark: SparkSession,
    folder: str,
    fields: Sequence[str] = ORDERS_SCHEMA.names,
    **options,
) -> DataFrame:
    """Streaming version of :func:`read_orders` that processes each file in a directory once."""
    reader = spark.readStream.options(**STREAM_OPTIONS)
    return _load_orders(reader, folder, fields, ORDER_OPTIONS | options)


def stream_payments(
    spark: SparkSession,
    folder: str,
    fields: Sequence[str] = PAYMENTS_SCHEMA.names,
    **options,
) -> DataFrame:
    """Streaming version of :func:`read_payments` that processes each file in a directory once."""
    return _payments(
        spark.readStream.options(**STREAM_OPTIONS), folder, fields, options
    )


def warn_if_empty(df: DataFrame, feed: str) -> None:
    """Log a warning if a feed has no records."""
    if df.isEmpty():
        log.warning("Feed %s is empty.", feed)


def _load_orders(
    reader: Reader, path: str, fields: Sequence[str], options: dict
) -> DataFrame:
    if is_on(options, "multiLine"):
        # Finding the end of a multiline record requires parsing, so the reader also splits fields.
        csv_reader = reader.schema(records.ORDER_TEXTS).options(
            **options | records.KEEP_MISCOUNTED
        )
        lines = dealt_out(
            csv_reader.csv(str(path)), _file_name_column(), struct("*").alias("raw")
        )
        parsed = records.type_orders(
            lines.withColumn("texto", to_json("raw")), fields, **options
        )
    else:
        lines = _read_non_blank_lines(reader, path, options)
        parsed = records.parse_orders(lines, fields, **options)
    return _select_fields_or_fail(parsed, "order", fields)


def _payments(
    reader: Reader, path: str, fields: Sequence[str], options: dict
) -> DataFrame:
    lines = _read_non_blank_lines(reader, path, options | {"header": False})
    return _select_fields_or_fail(
        records.parse_payments(lines, fields, **options), "payment", fields
    )


def _read_non_blank_lines(reader: Reader, path: str, options: dict) -> DataFrame:
    if is_on(options, "header") or options.keys() & {"encoding", "charset", "comment"}:
        lines = (
            reader.schema("value string")
            .options(**options | RAW_LINE_CSV_OPTIONS)
            .csv(str(path))
        )
    else:
        lines = reader.options(**options).text(str(path))
    return dealt_out(lines, _file_name_column(), col("value").alias("texto")).filter(
        is_not_blank("texto")
    )


def _file_name_column() -> Column:
    return col("_metadata.file_name").alias("arquivo")


def _select_fields_or_fail(
    parsed: DataFrame, record_type: str, fields: Sequence[str]
) -> DataFrame:
    """Select ``fields``, failing the query on a malformed record.

    The ``inline`` generator keeps filter pushdown and column pruning from bypassing the check.
    """
    message = f"Malformed {record_type} (%s) in %s: %.{MAX_ERROR_CHARS}s"
    error_expr = raise_error(format_string(message, "reason", "arquivo", "texto"))
    record = when(isnull("reason"), struct(*fields)).otherwise(error_expr)
    return parsed.select(inline(array(record)))
