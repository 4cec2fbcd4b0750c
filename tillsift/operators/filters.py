"""Filters that support predicate pushdown."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all the given columns are non-null.

    Unlike ``dropna``, this is pushed down to Parquet, and it keeps NaN.
    """
    return df.filter(reduce(operator.and_, map(isnotnull, columns)))
