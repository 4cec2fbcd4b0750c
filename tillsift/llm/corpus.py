"""Corpus table reader and document column helpers shared by several operators."""

import string

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    translate,
)

from tillsift.sources.tables import table_path


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def text_bytes() -> Column:
    """Return :func:`text_or_empty` as UTF-8 bytes, whose Python split and lower are ASCII-only."""
    return text_or_empty().cast("binary").alias("text")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_order(df: DataFrame) -> Column:
    """Return a sort key: write order for a single Parquet table, otherwise the current row order.

    A scan alone does not preserve write order, because Spark reads the largest files first.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        sort_key = struct(
            length(metadata.file_name), metadata.file_name, metadata.row_index
        )
        df.select(sort_key)
    except AnalysisException:
        return monotonically_increasing_id()
    return sort_key.cast("struct<name_length: int, file: string, row: long>")


def unwrap_with_results(df: DataFrame, struct_col: str, *result_cols: str) -> DataFrame:
    """Expand a struct into columns and add ``result_cols``, replacing fields of the same name."""
    names = [
        name
        for name in df.schema[struct_col].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(col(struct_col).getField(name).alias(name) for name in names), *result_cols
    )
