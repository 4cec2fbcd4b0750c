"""Helpers for building test rows and converting them to DataFrames and feed files."""

import gzip
import json
from collections.abc import Iterable
from datetime import datetime, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillsift import schemas
from tillsift.sources.tables import TABLE_SCHEMAS, table_path

HEADER = ";".join(schemas.ORDERS_SCHEMA.names)
FILES_PER_TABLE = 3


def at(text: str | None) -> datetime | None:
    """Parse an ISO timestamp into a UTC datetime, assuming UTC if it has no offset."""
    if text is None:
        return None
    parsed = datetime.fromisoformat(text)
    return (
        parsed.astimezone(timezone.utc)
        if parsed.tzinfo
        else parsed.replace(tzinfo=timezone.utc)
    )


def order(
    order_id="a",
    created="2025-03-01T12:00:00",
    uf="SP",
    price=10.0,
    quantity=1,
    product="LAMP",
    customer=1,
) -> dict:
    """Build an order row, dated in the report year by default."""
    values = (order_id, product, price, quantity, at(created), uf, customer)
    return dict(zip(schemas.ORDERS_SCHEMA.names, values))


def payment(
    order_id="a",
    processed="2025-03-01T12:05:00",
    approved=False,
    fraud=False,
    method="PIX",
    amount=10.0,
    score=0.25,
) -> dict:
    """Build a payment row, defaulting to a false decline (declined but not fraudulent)."""
    values = (
        order_id,
        method,
        amount,
        approved,
        at(processed),
        {"fraude": fraud, "score": score},
    )
    return dict(zip(schemas.PAYMENTS_SCHEMA.names, values))


def correction(
    correction_id: int, registered_at: str, row: dict, cancelled=False
) -> dict:
    """Build a correction that replaces an order with ``row`` or cancels it."""
    return {
        "id_correcao": correction_id,
        "registrado_em": at(registered_at),
        "cancelado": cancelled,
        **row,
    }


def csv_line(row: dict, sep: str = ";") -> str:
    """Serialize an order row as a CSV line for the order feed."""

    def format_field(value) -> str:
        text = value.isoformat() if isinstance(value, datetime) else str(value)
        if sep in text or '"' in text:
            return '"' + text.replace('"', '\\"') + '"'
        return "" if value is None else text

    return sep.join(map(format_field, row.values()))


def json_line(row: dict) -> str:
    """Serialize a payment row as a JSON line for the payment feed."""
    return json.dumps(row, default=datetime.isoformat)


def write_file(path: Path, lines: Iterable[str]) -> None:
    """Write lines as UTF-8 text, compressed if the name ends in ``.gz``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def make_feed_line_rows(
    file_name: str, lines: Iterable[str], arrived: str = "2025-04-01"
) -> list[dict]:
    """Build one feed-lines table row for each line of a file."""
    return [
        {
            "arquivo": file_name,
            "num_linha": line_number,
            "recebido_em": at(arrived),
            "texto": text,
        }
        for line_number, text in enumerate(lines, start=1)
    ]


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table using the given Spark schema."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write each table's rows round-robin to Parquet files in ``data_dir`` and return its path."""
    for name, rows in tables.items():
        path = Path(table_path(data_dir, name))
        rows = list(rows)
        path.mkdir(parents=True)
        for part in range(FILES_PER_TABLE):
            table = to_arrow_table(rows[part::FILES_PER_TABLE], TABLE_SCHEMAS[name])
            pq.write_table(table, path / f"{part}.parquet")
    return str(data_dir)


def to_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples in row order. Timestamps are in UTC."""
    table = df.select(*columns or ["*"]).toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def to_sorted_tuples(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return rows as sorted tuples, nulls first, for order-insensitive comparison."""
    tuples = to_tuples(rows, *columns) if isinstance(rows, DataFrame) else rows
    return sorted(tuples, key=lambda row: [(value is not None, value) for value in row])


class Tables:
    """Factory for test DataFrames with the declared schemas."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def of(self, schema: StructType, rows: Iterable[dict]) -> DataFrame:
        return self._spark.createDataFrame(to_arrow_table(rows, schema), schema)

    def orders(self, *rows: dict) -> DataFrame:
        return self.of(schemas.ORDERS_SCHEMA, rows)

    def payments(self, *rows: dict) -> DataFrame:
        return self.of(schemas.PAYMENTS_SCHEMA, rows)

    def corrections(self, *rows: dict) -> DataFrame:
        return self.of(schemas.CORRECTIONS_SCHEMA, rows)

    def lines(self, *files: list[dict]) -> DataFrame:
        return self.of(
            schemas.FEED_LINES_SCHEMA, [row for rows in files for row in rows]
        )
