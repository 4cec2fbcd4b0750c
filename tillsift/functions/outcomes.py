"""Column expressions for payment outcomes: approval status, fraud verdict and fraud score."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit, when

POINTS_PER_SCORE = 10_000


def verdict() -> Column:
    """Return the fraud flag: true for fraud, false for legitimate, null if not assessed."""
    return col("avaliacao_fraude.fraude")


def score() -> Column:
    """Return the fraud score, expected to be between 0 and 1."""
    return col("avaliacao_fraude.score")


def has_valid_score() -> Column:
    """Return whether the fraud score is present and within [0, 1]."""
    return score().between(0, 1)


def score_points() -> Column:
    """Return the score in integer basis points to avoid float32 rounding errors in comparisons."""
    return F.round(score().cast("double") * POINTS_PER_SCORE).cast("int")


def has_outcome(approved: bool, fraud: bool) -> Column:
    """Return whether the approval and fraud flags equal the given values. Nulls never match."""
    return (col("status") == approved) & (verdict() == fraud)


def is_false_decline() -> Column:
    """Return whether the attempt was declined despite being classified as legitimate."""
    return has_outcome(approved=False, fraud=False)


def outcome_name() -> Column:
    """Return ``approved_legitimate``, ``declined_fraud``, etc., or ``unknown`` if a flag is null."""
    status_label = when(col("status"), "approved").when(~col("status"), "declined")
    fraud_label = when(verdict(), "fraud").when(~verdict(), "legitimate")
    return coalesce(concat(status_label, lit("_"), fraud_label), lit("unknown"))


def decline_counts() -> tuple[Column, Column]:
    """Return the ``n_payments`` and ``n_false_declines`` aggregate expressions."""
    return (
        count("*").alias("n_payments"),
        count_if(is_false_decline()).alias("n_false_declines"),
    )
