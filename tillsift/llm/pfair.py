"""Interleave blocks from weighted sources using a Pfair schedule.

For a source of weight w, block j (zero-based) is released at slot floor(j / w) and is due before
ceil((j + 1) / w). Earliest-deadline-first scheduling meets every deadline, so after any number of
slots each source is less than one block from its exact share (Baruah et al., "Proportionate
Progress", 1996).

Slots are split into chunks that are scheduled in parallel, with the same result as a sequential
run. This works because the backlog (the number of pending blocks) depends only on the weights. A
first pass records when the backlog last had each size. At that time only that many blocks remained,
those with the latest deadlines, so each chunk can reconstruct the blocks pending at its start.
"""

import heapq
import math
from bisect import bisect_right
from collections import Counter, deque
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    sequence,
)

from tillsift.llm.workers import ship_package
from tillsift.operators.skew import get_shuffle_partitions
from tillsift.runtime.scratch import materialize

SLOTS_PER_CHUNK = 16_384
# Shares must fit in 64-bit integers. This resolution is still finer than float precision.
SHARE_RESOLUTION = 10**18

SLOT_SCHEMA = "source string, block long, release long, deadline long, slot long, is_lacking boolean"


class Block(NamedTuple):
    """A source's block and its scheduling window. Sorts by earliest deadline first."""

    deadline: int
    source: int
    number: int
    release: int


def to_integer_shares(weights: Iterable[float]) -> list[int]:
    """Convert positive weights to proportional integers, using their decimal representation."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights)
    scale = min(
        math.lcm(*((weight / total).denominator for weight in exact_weights)),
        SHARE_RESOLUTION,
    )
    return [math.ceil(weight / total * scale) for weight in exact_weights]


def schedule(sources: DataFrame, slots_per_chunk: int = SLOTS_PER_CHUNK) -> DataFrame:
    """Return the ``source``, ``block``, ``release`` and ``deadline`` of each zero-based ``slot``.

    ``sources`` has one row per ``source``, with a positive ``share`` and its ``n_blocks``. The
    schedule ends at the first slot that needs an exhausted source. Ties are broken by source.
    """
    ship_package(sources.sparkSession)
    exhaustion_time = F.min((col("n_blocks") + 1) / col("share")) * F.sum("share")
    n_sources, horizon = sources.agg(
        count("*"), coalesce(ceil(exhaustion_time), lit(0)) + 1
    ).first()
    # Sources are replicated to every chunk, so give each chunk at least as many slots as sources.
    chunk_size = max(slots_per_chunk, n_sources)
    last_chunk = (horizon - 1) // chunk_size

    def replicate_to_chunks(df: DataFrame, *bounds: Column) -> GroupedData:
        exploded = df.withColumn(
            "stretch", explode(sequence(*bounds).cast("array<long>"))
        )
        n_tasks = min(last_chunk + 1, get_shuffle_partitions(df))
        return exploded.repartition(n_tasks, "stretch").groupBy("stretch")

    def get_slot_range(chunk: pa.Table) -> range:
        start = chunk["stretch"][0].as_py() * chunk_size
        return range(start, min(start + chunk_size, horizon))

    def compute_backlogs(chunk: pa.Table) -> pa.Table:
        last_seen = backlog_times(chunk["share"].to_pylist(), get_slot_range(chunk))
        return pa.table({"backlog": list(last_seen), "time": list(last_seen.values())})

    def schedule_chunk(chunk: pa.Table, history: pa.Table) -> pa.Table:
        chunk, slots = chunk.sort_by("source"), get_slot_range(chunk)
        last_seen = dict(
            zip(history["backlog"].to_pylist(), history["time"].to_pylist())
        )
        scheduled = earliest_deadline_first(
            chunk["share"].to_pylist(), slots, last_seen
        )
        deadlines, source_indices, block_numbers, releases = map(
            pa.array, zip(*scheduled)
        )
        return pa.table(
            {
                "source": chunk["source"].take(source_indices),
                "block": block_numbers,
                "release": releases,
                "deadline": deadlines,
                "slot": slots,
                "is_lacking": block_numbers.to_numpy()
                >= chunk["n_blocks"].take(source_indices).to_numpy(),
            }
        )

    chunks = replicate_to_chunks(
        sources.select("source", "share", "n_blocks"), lit(0), lit(last_chunk)
    )
    # Send each backlog time to subsequent chunks, up to the one where that backlog size recurs.
    next_chunk = ceil(col("time") / chunk_size)
    valid_until = lead(next_chunk - 1, default=last_chunk).over(
        Window.partitionBy("backlog").orderBy("time")
    )
    times = chunks.applyInArrow(compute_backlogs, "backlog long, time long")
    times = materialize(
        times.withColumn("again", valid_until).filter(next_chunk <= last_chunk),
        "backlogs",
    )
    prior_backlogs = replicate_to_chunks(times, next_chunk, col("again"))
    slots = materialize(
        chunks.cogroup(prior_backlogs).applyInArrow(schedule_chunk, SLOT_SCHEMA),
        "slots",
    )
    (end_slot,) = slots.filter("is_lacking").agg(F.min("slot")).first()
    return slots.filter(col("slot") < lit(end_slot)).drop("is_lacking")


def backlog_times(shares: Sequence[int], slots: range) -> dict[int, int]:
    """Map each backlog size to the end time of the last slot in ``slots`` that leaves that size."""
    releases = Counter(block.release for block in _active_blocks(shares, slots))
    backlog, times = _backlog(shares, slots.start), {}
    for slot in slots:
        backlog += releases[slot] - 1
        times[backlog] = slot + 1
    return times


def earliest_deadline_first(
    shares: Sequence[int], slots: range, earlier_times: Mapping[int, int]
) -> Iterator[Block]:
    """Yield the block for each slot, given the :func:`backlog_times` of all earlier slots."""
    upcoming = deque(sorted(_active_blocks(shares, slots), key=attrgetter("release")))
    lower_backlog_times = (
        earlier_times.get(backlog, 0)
        for backlog in range(_backlog(shares, slots.start))
    )
    exceeded_since = list(accumulate(lower_backlog_times, max))
    pending: list[Block] = []
    while upcoming and upcoming[0].release < slots.start:
        min_backlog_since_release = bisect_right(exceeded_since, upcoming[0].release)
        heapq.heappush(pending, upcoming.popleft())
        if len(pending) > min_backlog_since_release:
            heapq.heappop(pending)
    for slot in slots:
        while upcoming and upcoming[0].release == slot:
            heapq.heappush(pending, upcoming.popleft())
        yield heapq.heappop(pending)


def _backlog(shares: Sequence[int], slot: int) -> int:
    """Return the number of blocks released before ``slot`` but not yet scheduled."""
    total = sum(shares)
    return sum(-(-slot * share // total) for share in shares) - slot


def _active_blocks(shares: Sequence[int], slots: range) -> Iterator[Block]:
    """Yield the blocks whose scheduling windows overlap ``slots``."""
    total = sum(shares)
    for source, share in enumerate(shares):
        for number in range(
            slots.start * share // total, -(-slots.stop * share // total)
        ):
            yield Block(
                -(-(number + 1) * total // share),
                source,
                number,
                number * total // share,
            )
