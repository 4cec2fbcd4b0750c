"""Load a whole feed into a typed Parquet table, validating every field."""

from pyspark.sql import DataFrame, SparkSession

from tillsift.jobs.guards import guarded
from tillsift.sources.feeds import read_orders, read_payments, warn_if_empty
from tillsift.sources.tables import replace_table_after_compute


def load_orders(
    spark: SparkSession, feed_path: str, table_path: str, **options
) -> DataFrame:
    """Overwrite a table with the orders from a CSV feed and return the written table.

    A wrong field count or an invalid value aborts the load without creating or modifying the table.
    """
    with guarded(spark, "The order load", reads=[feed_path], writes=[table_path]):
        return _store(read_orders(spark, feed_path, **options), feed_path, table_path)


def load_payments(
    spark: SparkSession, feed_path: str, table_path: str, **options
) -> DataFrame:
    """Overwrite a table with the payments from a JSON Lines feed and return the written table.

    A malformed line or an invalid value aborts the load without creating or modifying the table.
    """
    with guarded(spark, "The payment load", reads=[feed_path], writes=[table_path]):
        return _store(read_payments(spark, feed_path, **options), feed_path, table_path)


def _store(records: DataFrame, feed_path: str, table_path: str) -> DataFrame:
    table = replace_table_after_compute(records, table_path)
    warn_if_empty(table, feed_path)
    return table
