"""General-purpose aggregate expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if


def any_true(condition: Column) -> Column:
    """Return whether any row satisfies the condition. Never null, unlike ``bool_or``."""
    return count_if(condition) > 0


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]
