"""Builders for small test corpora. All words, labels and conversations are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.rows import to_arrow_table

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMN_NAMES = [
    *(
        "row",
        "document",
        "identity",
        "place",
        "key",
        "value",
        "size",
        "order",
        "start",
        "item",
    ),
    *(
        "score",
        "predicted",
        "slot",
        "block",
        "offset",
        "words",
        "votes",
        "matches",
        "fingerprint",
    ),
    *("turns", "layout", "page", "host", "vector", "cell", "_metadata", "dotted.name"),
]


def table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, with at most ``n_partitions`` partitions."""
    struct_type = StructType.fromDDL(schema)
    records = (dict(zip(struct_type.names, row)) for row in rows)
    return spark.createDataFrame(
        to_arrow_table(records, struct_type), struct_type
    ).coalesce(n_partitions)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, source])`` rows."""
    return table(spark, "doc_id long, text string, source string", rows)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a literal column for each conflicting name, with the name as its value."""
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def words(seed: int | str, n: int, vocab_size: int = 5_000) -> list[str]:
    """Generate ``n`` random words."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def random_text(seed: int | str, n: int = 80) -> str:
    """Generate a string of ``n`` space-separated random words."""
    return " ".join(words(seed, n))


def make_labelled_texts(n: int) -> list[tuple[int, str, int]]:
    """Generate ``(doc_id, text, label)`` rows. Every fifth is toxic and has synthetic insults."""
    rng, rows = random.Random(3), []
    for doc_id in range(n):
        tokens = words(doc_id, rng.choice([20, 60, 400]))
        is_toxic = doc_id % 5 == 1
        for _ in range(3 * is_toxic):
            insult = rng.choice(["grumblox", "snarfelü", "Vilgrot"]) + rng.choice(
                "aeios"
            )
            tokens.insert(rng.randrange(len(tokens)), insult)
        rows.append((doc_id, " ".join(tokens), int(is_toxic)))
    return rows
