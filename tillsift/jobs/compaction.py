"""Compact the small files that repeated appends leave in a table partitioned by month.

Fragmented partitions are first copied in full to a hidden staging directory, then overwritten from
it. Any writer that finds a complete but uncommitted staging directory commits it, so a failure at
any point neither loses nor duplicates rows. Each run deletes only its own staging directory.
"""

import json
import math
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    from_json,
    lit,
    pmod,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillsift.functions.outcomes import is_false_decline
from tillsift.functions.periods import month_label, month_index
from tillsift.jobs.guards import guarded
from tillsift.runtime import paths
from tillsift.runtime.scratch import materialize
from tillsift.runtime.session import PARQUET_TIMESTAMP_CONF, preferring
from tillsift.schemas import PAYMENTS_SCHEMA
from tillsift.sources.tables import read_parquet, replace_table

TARGET_FILE_BYTES = 128 << 20
MONTH_COLUMN = "pay_month"
MONTHLY_PAYMENTS_SCHEMA = StructType(
    [*PAYMENTS_SCHEMA, StructField(MONTH_COLUMN, StringType())]
)
DRAFT, APPLIED = "_compaction-", "_APPLIED"
# The value Spark uses for a null month in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def append_payments(payments: DataFrame, table_path: str) -> None:
    """Append typed payments to a table partitioned by UTC month; null dates share a partition."""
    _commit_staged_partitions(payments.sparkSession, table_path, TARGET_FILE_BYTES)
    month_idx = month_index("data_processamento")
    with_month = payments.withColumn(
        MONTH_COLUMN, when(month_idx.isNotNull(), month_label(month_idx))
    )
    with preferring(payments.sparkSession, PARQUET_TIMESTAMP_CONF):
        with_month.write.parquet(table_path, mode="append", partitionBy=MONTH_COLUMN)


def compact_payments(
    spark: SparkSession, table_path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the table and return each month's control totals and file counts before and after.

    A partition is skipped if it has at most ``1 + 2 * partition_bytes / target_bytes`` files.
    Assumes a single writer at a time: this function or :func:`append_payments`.
    """
    _commit_staged_partitions(spark, table_path, target_bytes)
    file_sizes = _file_sizes(spark, table_path)
    n_files_before = _lookup_by_partition(
        {folder: len(sizes) for folder, sizes in file_sizes.items()}, "bigint"
    )
    with guarded(spark, "The compaction", reads=[], writes=[table_path]):
        # Compacted files may compress so much better that the partition needs another pass.
        while fragmented := _find_fragmented_partitions(file_sizes, target_bytes):
            staging_dir = f"{table_path}/{DRAFT}{uuid.uuid4().hex}"
            replace_table(
                _read_partitions(spark, table_path, fragmented),
                staging_dir,
                partition_by=MONTH_COLUMN,
            )
            _commit_staged_partitions(spark, table_path, target_bytes)
            fs, staging_path = paths.resolve_path(spark, staging_dir)
            fs.delete(staging_path.suffix("/_SUCCESS"), False)
            fs.delete(staging_path, True)
            file_sizes = _file_sizes(spark, table_path)

    totals = {
        "n_payments": count("*"),
        "n_orders": count_distinct("id_pedido"),
        "n_false_declines": count_if(is_false_decline()),
        "first_at": F.min("data_processamento"),
        "last_at": F.max("data_processamento"),
    }
    n_files = count_distinct("_metadata.file_name")
    control_totals = (
        read_parquet(spark, table_path, MONTHLY_PAYMENTS_SCHEMA)
        .groupBy(MONTH_COLUMN)
        .agg(
            *(total.alias(name) for name, total in totals.items()),
            n_files.alias("n_files_after"),
        )
        .select(
            MONTH_COLUMN,
            *totals,
            n_files_before.alias("n_files_before"),
            "n_files_after",
        )
    )
    return materialize(control_totals, "totals")


def _file_sizes(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Return the file sizes in each partition directory."""
    folders = (
        name
        for name in paths.list_child_names(spark, path)
        if name.startswith(f"{MONTH_COLUMN}=")
    )
    return {
        folder: paths.list_file_sizes(spark, f"{path}/{folder}") for folder in folders
    }


def _find_fragmented_partitions(
    file_sizes: Mapping[str, list[int]], target_bytes: int
) -> list[str]:
    partitions = file_sizes.items()
    return [
        folder
        for folder, sizes in partitions
        if len(sizes) > 1 + 2 * sum(sizes) / target_bytes
    ]


def _lookup_by_partition(by_folder: Mapping[str, object], kind: str) -> Column:
    """Look up the value for each row's month partition, as the SQL type ``kind``."""
    by_month = {
        folder.removeprefix(f"{MONTH_COLUMN}="): value
        for folder, value in by_folder.items()
    }
    lookup = from_json(lit(json.dumps(by_month)), f"map<string, {kind}>")
    return lookup[coalesce(MONTH_COLUMN, lit(NULL_PARTITION))]


def _read_partitions(
    spark: SparkSession, path: str, folders: Iterable[str]
) -> DataFrame:
    reader = spark.read.schema(MONTHLY_PAYMENTS_SCHEMA).option("basePath", path)
    return reader.parquet(*(f"{path}/{folder}" for folder in folders))


def _commit_staged_partitions(
    spark: SparkSession, table_path: str, target_bytes: int
) -> None:
    for name in paths.list_child_names(spark, table_path):
        staging_dir = f"{table_path}/{name}"
        entries = (
            paths.list_child_names(spark, staging_dir) if name.startswith(DRAFT) else []
        )
        if "_SUCCESS" in entries and APPLIED not in entries:
            compacted = _repartition_to_target_size(spark, staging_dir, target_bytes)
            replace_table(
                compacted, table_path, MONTH_COLUMN, partitionOverwriteMode="dynamic"
            )
            paths.write_file(spark, f"{staging_dir}/{APPLIED}", b"")


def _repartition_to_target_size(
    spark: SparkSession, draft: str, target_bytes: int
) -> DataFrame:
    """Repartition staged rows to one partition per output file, so one job compacts all months."""
    file_ranges, n_files = {}, 0
    for folder, sizes in _file_sizes(spark, draft).items():
        file_ranges[folder] = n_files, math.ceil(sum(sizes) / target_bytes)
        n_files = sum(file_ranges[folder])
    file_range = _lookup_by_partition(file_ranges, "array<int>")
    file_no = file_range[0] + pmod(
        F.hash("_metadata.file_path", "_metadata.row_index"), file_range[1]
    )
    with_file_no = _read_partitions(spark, draft, file_ranges).withColumn(
        "file_no", file_no
    )
    return with_file_no.repartitionById(n_files, "file_no").drop("file_no")
