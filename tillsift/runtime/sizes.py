"""Estimate the size of a DataFrame from its source file sizes or by measuring its rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct


def get_source_sizes(df: DataFrame) -> list[int]:
    """Return each source table's size in bytes, or a very large value if the size is unknown."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return [sources.apply(i).stats().sizeInBytes() for i in range(sources.size())]


def is_small(df: DataFrame) -> bool:
    """Whether every table behind the rows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        max(get_source_sizes(df)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated uncompressed size is within the broadcast threshold.

    Only DataFrames that pass :func:`is_small` are measured.
    """
    if not is_small(df):
        return False
    (n_bytes,) = df.agg(F.sum(octet_length(struct("*").cast("string")))).first()
    return (n_bytes or 0) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
