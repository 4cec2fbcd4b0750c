"""Bin-pack document pieces into as few training sequences as possible, with optimality bounds.

Pieces are distributed across bounded-size partitions, each packed with best-fit decreasing. A
partition that meets its lower bound is provably optimal and needs no more work. The others keep
their full sequences, and their partially filled ones are reshuffled and repacked. Packing uses
only the lengths; token ids are joined to their placements once, at the end.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    crc32,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tillsift.llm.bins import best_fit_decreasing, lower_bound
from tillsift.llm.corpus import read_corpus, unwrap_with_results
from tillsift.llm.tokens import tokenize_and_split, tokenizer_file
from tillsift.llm.workers import SMALL_BATCHES, ship_package
from tillsift.operators.running import sum_before, with_running_aggregates
from tillsift.operators.skew import get_shuffle_partitions
from tillsift.runtime.scratch import materialize
from tillsift.runtime.session import preferring

SEQUENCE_TOKENS = 4096
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

PARTITION_PIECES = 25_000
MAX_REPACK_ROUNDS = 3

PLACEMENT_SCHEMA = (
    "item long, rank long, length long, sequence_id long, offset long, is_full boolean,"
    " partition int, n_sequences long, lower_bound long"
)


@dataclass(frozen=True)
class PackingResult:
    """The packed ``pieces`` and the per-partition optimality ``certificates``.

    Each certificate holds the round number ``exchange`` (0 for the initial round), the
    ``partition``, its ``n_pieces``, the ``n_sequences`` used, and the ``lower_bound`` on that count.
    """

    pieces: DataFrame
    certificates: DataFrame

    def sequences(self) -> DataFrame:
        """Return each sequence's token ids and piece ``starts``. Requires an ``ids`` column."""
        parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
        ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
        grouped = self.pieces.groupBy("sequence_id").agg(parts)
        return grouped.select(
            "sequence_id", ids.alias("ids"), col("parts.offset").alias("starts")
        )


def pack(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_pieces: int = PARTITION_PIECES,
    exchanges: int = MAX_REPACK_ROUNDS,
    order: Sequence[str] = (),
) -> PackingResult:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and a contiguous ``offset``.

    Repacking never increases the sequence count. It stops after ``exchanges`` rounds, or when fewer
    than two partitions exceed their lower bound.

    The initial round is hash partitioned unless ``order`` lists columns. In that case it is range
    partitioned on them, and ascending sequence ids follow that order from one range to the next.
    Only repacked pieces can leave their range.

    Duplicate rows are each placed, and ties in length are broken by input order. A row whose length
    is null, not positive or over ``capacity`` is returned with a null placement. Empty input
    returns no rows. Other columns are preserved unless they share a name with an output column.
    """
    ship_package(pieces.sparkSession)
    indexed = pieces.select(
        struct("*").alias("row"),
        monotonically_increasing_id().alias("item"),
        col("length").cast("long"),
    )
    with preferring(pieces.sparkSession, SMALL_BATCHES):
        items = materialize(indexed, "pieces")
    valid_items = items.filter(col("length").between(1, capacity))
    initial_placement = {"sequence_id": col("rank"), "offset": lit(0).cast("long")}
    pending = _rank_items(valid_items, order).withColumns(initial_placement)
    n_pending = valid_items.count()

    needs_repack = (col("n_sequences") > col("lower_bound")) & ~col("is_full")
    rounds = []
    for round_index in range(exchanges + 1):
        n_partitions = max(1, math.ceil(n_pending / partition_pieces))
        partition_key = xxhash64("sequence_id", lit(round_index))
        if order and not round_index:
            partition_key = floor(
                col("rank") / max(1, math.ceil(n_pending / n_partitions))
            )
        placements = materialize(
            _repartition_and_pack(pending, partition_key, n_partitions, capacity),
            "places",
        )
        rounds.append(placements.withColumn("exchange", lit(round_index)))
        pending = placements.filter(needs_repack)
        n_pending, n_above_bound = pending.agg(
            count("*"), count_distinct("partition")
        ).first()
        if n_above_bound < 2:
            break

    history = reduce(DataFrame.union, rounds)
    final = history.filter(~needs_repack | (col("exchange") == len(rounds) - 1))
    packed = items.join(final.select("item", "sequence_id", "offset"), "item", "left")
    partitions = history.groupBy("exchange", "partition", "n_sequences", "lower_bound")
    return PackingResult(
        unwrap_with_results(packed, "row", "sequence_id", "offset"),
        partitions.agg(count("*").alias("n_pieces")),
    )


def _rank_items(items: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return each ``item`` and its ``length`` with a unique ``rank``, by ``order`` if given."""
    if not order:
        return items.select("item", "length", col("item").alias("rank"))
    sort_key = struct(*(col("row")[name].alias(name) for name in order)).alias("key")
    keyed = items.select("item", "length", sort_key)
    return with_running_aggregates(
        keyed, [], ["key", "item"], rank=sum_before(lit(1))
    ).drop("key")


def _repartition_and_pack(
    placements: DataFrame, partition_key: Column, n_partitions: int, capacity: int
) -> DataFrame:
    """Repartition and repack, moving sequences whole so they can be kept if repacking is worse."""
    partition = pmod(partition_key, n_partitions).cast("int").alias("partition")
    return (
        placements.select("item", "rank", "length", "sequence_id", "offset", partition)
        .repartitionById(
            min(n_partitions, get_shuffle_partitions(placements)), "partition"
        )
        .groupBy("partition")
        .applyInArrow(
            lambda table: _repack_partition(table, capacity), PLACEMENT_SCHEMA
        )
    )


def _repack_partition(table: pa.Table, capacity: int) -> pa.Table:
    columns = table.sort_by("rank").columns
    items, ranks, lengths, sequence_ids, offsets, partition = map(np.asarray, columns)
    first_piece_indices, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.count_nonzero(new_offsets == 0) <= np.count_nonzero(offsets == 0):
        # Use the first piece's rank as the sequence id, so partitions need no coordination.
        sequence_ids = ranks[first_piece_indices]
        offsets = new_offsets
    unique_ids, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    return pa.table(
        {
            "item": items,
            "rank": ranks,
            "length": lengths,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "is_full": np.bincount(sequence_indices, lengths)[sequence_indices]
            == capacity,
            "partition": partition,
            "n_sequences": np.full(len(items), len(unique_ids)),
            "lower_bound": np.full(len(items), lower_bound(lengths, capacity)),
        }
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_dir: str | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Split documents into pieces with the production tokenizer and checksum each piece's ids."""
    tokenizer_path = tokenizer_file(TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True, keep=keep
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_in_order(
    docs: DataFrame,
    order: Column,
    tokenizer_dir: str | None = None,
    partition_pieces: int = PARTITION_PIECES,
) -> DataFrame:
    """Pack the output of :func:`tokenize_documents` into sequences that follow ``order``."""
    keyed_docs = docs.select("doc_id", "text", order.alias("place"))
    pieces = tokenize_documents(keyed_docs, tokenizer_dir, keep=["place"])
    result = pack(pieces, partition_pieces=partition_pieces, order=["place", "piece"])
    return result.pieces.drop("place")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence id, offset and token id checksum of every piece in the corpus."""
    return pack(tokenize_documents(read_corpus(spark, data_dir)).drop("ids")).pieces
