"""Read and write the shop's Parquet tables, which share one data directory."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsift import schemas
from tillsift.runtime import paths
from tillsift.runtime.session import PARQUET_TIMESTAMP_CONF, preferring

TABLE_SCHEMAS = {
    "pedidos": schemas.ORDERS_SCHEMA,
    "pagamentos": schemas.PAYMENTS_SCHEMA,
    "pedidos_correcoes": schemas.CORRECTIONS_SCHEMA,
    "estados": schemas.STATES_SCHEMA,
    "margens": schemas.MARGINS_SCHEMA,
    "pedidos_csv": schemas.FEED_LINES_SCHEMA,
    "pagamentos_json": schemas.FEED_LINES_SCHEMA,
    "pedidos_csv_triagem": schemas.FEED_LINES_SCHEMA,
    "pagamentos_json_triagem": schemas.FEED_LINES_SCHEMA,
}

# By default a file stream ignores files a week older than the newest, but ours arrive months late.
STREAM_OPTIONS = {"maxFileAge": "36500d"}
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema.

    Columns missing from the files are omitted, so queries on them fail instead of reading nulls.
    """
    path = table_path(data_dir, name)
    declared_schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(path)
    if df.schema == declared_schema:
        return df
    return read_parquet(
        spark, path, schemas.prune_missing_fields(declared_schema, df.schema)
    )


def read_sales(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the typed orders and payments tables."""
    return read_table(spark, data_dir, "pedidos"), read_table(
        spark, data_dir, "pagamentos"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str, **options) -> DataFrame:
    """Read a table as a file stream, rate-limited by options such as ``maxBytesPerTrigger``."""
    return stream_parquet(
        spark, table_path(data_dir, name), TABLE_SCHEMAS[name], **options
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, **options
) -> DataFrame:
    """Stream a single Parquet file, or the files in a directory as they arrive."""
    if not paths.exists(spark, path):
        raise FileNotFoundError(f"There is no table at {path}.")
    # A file stream requires a directory or a glob; a glob also works for single-file tables.
    escaped_path = re.sub(r"[*?\[\]{},\\]", r"\\\g<0>", str(path).rstrip("/"))
    parent, sep, name = escaped_path.rpartition("/")
    reader = spark.readStream.schema(schema).options(**STREAM_OPTIONS | options)
    return reader.parquet(f"{parent}{sep}{{{name}}}")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, which skips inference and allows an empty directory."""
    return spark.read.schema(schema).parquet(str(path))


def replace_table(
    df: DataFrame, path: str, partition_by: str | None = None, **options
) -> DataFrame:
    """Overwrite a Parquet directory with the DataFrame, and read it back.

    Files left by an interrupted write are also removed. The write is not atomic: the directory is
    complete only once Spark's ``_SUCCESS`` marker exists.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer = writer.options(**SUCCESS_MARKER_OPTIONS | options)
    with preferring(df.sparkSession, PARQUET_TIMESTAMP_CONF):
        writer.parquet(str(path), partitionBy=partition_by)
    written_df = read_parquet(df.sparkSession, path, df.schema)
    return written_df.select(df.columns) if partition_by else written_df


def replace_table_after_compute(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`replace_table`, but leave the path untouched if computing the DataFrame fails.

    With adaptive query execution (AQE), the rebalance shuffle finishes before the write starts and
    also evens out file sizes. Without AQE, the DataFrame is computed an extra time beforehand.
    """
    if df.sparkSession._jconf.adaptiveExecutionEnabled():
        return replace_table(df.hint("rebalance"), path)
    df.write.format("noop").mode("append").save()
    return replace_table(df, path)
