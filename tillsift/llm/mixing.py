"""Interleave corpus sources so that every prefix of the output matches the target weights.

Each source is randomly ordered and split into equal-sized blocks, and a Pfair schedule assigns each
block a slot. No task processes a whole source: it is partitioned into hash ranges, each offset by
the cumulative size of earlier ranges. The schedule is built from the range totals alone and is
combined with the documents in a single shuffle.
"""

import math
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    greatest,
    isnotnull,
    least,
    length,
    lit,
    posexplode,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from tillsift.llm import pfair
from tillsift.llm.corpus import read_corpus, text_or_empty
from tillsift.operators.skew import get_shuffle_partitions
from tillsift.runtime.scratch import materialize

# Roughly the length of one or two training sequences.
BLOCK_CHARACTERS = 16_384
RESULT_COLUMNS = (
    "target_weight",
    "block",
    "block_offset",
    "release",
    "deadline",
    "slot",
    "in_mix",
)

Source = str | None


def add_tempered_shares(block_counts: DataFrame) -> DataFrame:
    """Add a ``share`` column: full size for small sources, square-root scaling for large ones.

    A source whose ``n_blocks`` exceeds the mean gets the geometric mean of the two.
    """
    (mean_blocks,) = block_counts.agg(avg("n_blocks")).first()
    tempered_share = ceil(sqrt(col("n_blocks") * lit(mean_blocks)))
    return block_counts.withColumn("share", least("n_blocks", tempered_share))


def schedule_mix(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    size: Column | None = None,
    block_size: int = BLOCK_CHARACTERS,
    seed: int = 0,
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``, ``source``) a position in the mix.

    ``weights`` default to :func:`add_tempered_shares` and apply to ``size``, which defaults to the
    character count. A document belongs to the source ``block`` in which it starts, at
    ``block_offset``; the block's ``slot`` lies in [``release``, ``deadline``). Sampling is without
    replacement, so the mix ends as soon as any source is exhausted. It consists of the ``in_mix``
    rows, ordered by ``slot`` and ``block_offset``. After any slot, each source deviates from its
    ``target_weight`` by less than one block, ignoring document overflow into later blocks.
    Unscheduled rows have a null slot, release and deadline.

    Null is treated as a regular source. Sources with a missing or zero weight get no slots, and the
    weight of an absent source is redistributed. Null and empty texts have size 1, and long texts
    span multiple blocks. Duplicate rows and null ids are scheduled normally; rows with the same id
    and text are adjacent. Empty input returns no rows. Other columns are preserved unless their
    names collide with a result column.
    """
    input_cols = [
        col(alias).alias(name)
        for name, alias in _column_aliases(docs)
        if name.lower() not in RESULT_COLUMNS
    ]
    return _build_schedule(docs, weights, size, block_size, seed).select(
        *input_cols, *RESULT_COLUMNS
    )


def mix_documents(
    docs: DataFrame,
    weights: Mapping[Source, float] | None = None,
    size: Column | None = None,
    block_size: int = BLOCK_CHARACTERS,
    seed: int = 0,
) -> DataFrame:
    """Return the documents selected by :func:`schedule_mix`, in order, with input columns only."""
    mix = _build_schedule(docs, weights, size, block_size, seed).filter("in_mix")
    input_cols = [col(alias).alias(name) for name, alias in _column_aliases(docs)]
    return mix.orderBy("slot", "block_offset").select(input_cols)


def _column_aliases(docs: DataFrame) -> list[tuple[str, str]]:
    """Pair input columns with collision-free aliases. Unlike a struct, these allow pruning."""
    return [(name, f"given_{i}") for i, name in enumerate(docs.columns)]


def _build_schedule(
    docs: DataFrame,
    weights: Mapping[Source, float] | None,
    size: Column | None,
    block_size: int,
    seed: int,
) -> DataFrame:
    """Return the schedule columns, plus the input columns renamed by :func:`_column_aliases`."""
    size = length("text") if size is None else size
    sort_key = xxhash64(lit(seed), "doc_id", text_or_empty())
    range_bits = (2 * get_shuffle_partitions(docs)).bit_length()
    rows = docs.select(
        *(struct("*")[name].alias(alias) for name, alias in _column_aliases(docs)),
        _source_join_key(),
        greatest(size.cast("long"), lit(1)).alias("size"),
        sort_key.alias("order"),
        shiftright(sort_key, 64 - range_bits).alias("range"),
    )
    totals = rows.groupBy("source", "range").agg(F.sum("size").alias("size"))
    ranges = materialize(
        totals.withColumn("start", _preceding_size(["source"], "range")), "ranges"
    )
    # Block plan rows are shuffled with the documents. Their null order sorts first in each range.
    return (
        rows.unionByName(
            _plan_blocks(ranges, weights, block_size), allowMissingColumns=True
        )
        .withColumn("start", _preceding_size(["source", "range"], "order"))
        .withColumn("block", coalesce("block", _int_div(col("start"), block_size)))
        .withColumn(
            "plan", F.max("plan").over(Window.partitionBy("source", "range", "block"))
        )
        .filter(isnotnull("order"))
        .select("*", "plan.*", (col("start") % block_size).alias("block_offset"))
    )


def _plan_blocks(
    ranges: DataFrame, weights: Mapping[Source, float] | None, block_size: int
) -> DataFrame:
    """Build a ``plan`` row per range and block. A range's first row has its offset as ``size``."""
    last_block = _int_div(col("start") + col("size") - 1, block_size)
    counts = ranges.groupBy("source").agg((F.max(last_block) + 1).alias("n_blocks"))
    sources = (
        add_tempered_shares(counts)
        if weights is None
        else _shares_from_weights(counts, weights)
    )
    sources = materialize(sources, "sources")
    (total_shares,) = sources.agg(F.sum("share")).first()

    block_ids = sequence(_int_div(col("start"), block_size), last_block)
    weight = coalesce(col("share") / lit(total_shares), lit(0.0)).alias("target_weight")
    plan = struct(
        weight, "release", "deadline", "slot", isnotnull("slot").alias("in_mix")
    )
    size = when(col("place") == 0, col("start")).otherwise(0)
    return (
        ranges.join(sources, "source", "left")
        # Repartition before exploding, because a few ranges expand into many blocks.
        .repartition(get_shuffle_partitions(ranges), "source", "range")
        .select("*", posexplode(block_ids).alias("place", "block"))
        .join(pfair.schedule(sources), ["source", "block"], "left")
        .select("source", "range", "block", size.alias("size"), plan.alias("plan"))
    )


def _shares_from_weights(
    block_counts: DataFrame, weights: Mapping[Source, float]
) -> DataFrame:
    """Keep the sources with a positive weight, and add that weight as an integer ``share``."""
    if not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative.")
    nonzero = {source: weight for source, weight in weights.items() if weight}
    table = pa.table(
        {"source": list(nonzero), "share": pfair.to_integer_shares(nonzero.values())}
    )
    shares = block_counts.sparkSession.createDataFrame(
        table, "source string, share long"
    )
    return block_counts.join(shares.select(_source_join_key(), "share"), "source")


def _source_join_key() -> Column:
    """Encode ``source`` as a null-safe join key."""
    prefixed = concat(lit("="), col("source").cast("string"))
    return coalesce(prefixed, lit("")).alias("source")


def _preceding_size(keys: list[str], order_col: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("size").over(window) - col("size")


def _int_div(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's block, slot and ``in_mix`` flag, using tempered source weights."""
    schedule = schedule_mix(read_corpus(spark, data_dir))
    return schedule.select("doc_id", "source", *RESULT_COLUMNS)
