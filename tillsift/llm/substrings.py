"""Remove passages duplicated from earlier documents using relative Lempel-Ziv parsing.

Each document is split into reference blocks, which overlap so that every word window is fully
contained in one. A global index finds, for each document, blocks of earlier documents that together
cover all of its duplicate windows; no other block could extend its long factors (matches). The
document is then parsed against those blocks, and its long factors are removed.

The index has one entry per segment (consecutive windows with the same anchor), so it is about a
twentieth as long as the text. Individual windows are indexed only where different segments share
an anchor, which happens at the boundaries of duplicate passages. All joins to the text are on
``doc_id`` and in one query plan, so the text is shuffled only once.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    when,
)

from tillsift.llm.corpus import read_corpus, text_bytes
from tillsift.llm.lempel_ziv import find_duplicate_spans, compute_window_signatures
from tillsift.llm.workers import flat_map_rows, iter_row_slices, ship_package
from tillsift.operators.filters import filter_not_null
from tillsift.operators.skew import get_shuffle_partitions
from tillsift.runtime.scratch import materialize

WINDOW_WORDS = 50
BLOCK_WINDOWS = 256

ENTRY_BATCH_SIZE = 500_000
# Per-window entries keep these anchor bits, extending their hash to 88 bits in total.
ANCHOR_MASK = (1 << 24) - 1

# An entry covers the windows starting at words ``first`` to ``last``; ``content`` is their hash.
SEGMENT_COLUMNS = ["doc_id", "first", "last", "content"]
ENTRY_COLUMNS = [*SEGMENT_COLUMNS, "anchor"]
MATCHED_ENTRY_SCHEMA = (
    "doc_id long, first long, last long, content long, anchor long, is_contested boolean,"
    " met struct<doc_id: long, first: long, last: long, content: long>"
)
BLOCK_SCHEMA = "source long, block long, slice int, words binary"
PARSED_SCHEMA = "doc_id long, n_words long, spans array<struct<start: long, stop: long>>, text binary"


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every run of ``window`` words that also appears in a document with a smaller id.

    Returns each row's ``doc_id``, ``n_words``, the removed ``spans`` as half-open word ranges, and
    the remaining ``text`` joined by single spaces. Words are split on ASCII whitespace and compared
    as they appear in the input.

    Null text is treated as empty, and long texts are not truncated. Passages repeated only within a
    document, or across rows with the same id, are kept. Rows with a null id are neither
    deduplicated nor used as references. Empty input returns no rows, and other columns are ignored.
    """
    all_texts = docs.select(col("doc_id").cast("long"), text_bytes())
    texts = filter_not_null(all_texts, "doc_id")
    references = _fetch_blocks(texts, _find_reference_blocks(texts, window), window)
    null_id_texts = all_texts.filter(isnull("doc_id"))
    parser_input = null_id_texts.unionByName(
        texts.join(references, "doc_id", "left"), allowMissingColumns=True
    )
    parsed = flat_map_rows(
        parser_input, partial(_remove_duplicate_spans, window), PARSED_SCHEMA
    )
    return parsed.withColumn("text", col("text").cast("string"))


def _find_reference_blocks(texts: DataFrame, window: int) -> DataFrame:
    """Return the reference blocks (``source``, ``block``) to parse each ``doc_id`` against.

    The document needs only the block's windows from ``first`` to ``last``.
    """
    has_earlier_match = col("holder.doc_id") < col("doc_id")
    is_duplicate = (col("holder.content") == col("content")) & (
        col("holder") != struct(SEGMENT_COLUMNS)
    )
    segments = _build_index(texts, partial(_extract_segments, window), ["anchor"])
    matched_segments = materialize(
        segments.withColumn("is_copy", is_duplicate)
        .filter(when(col("is_copy"), has_earlier_match).otherwise(col("is_contested")))
        .withColumn("holder", col("holder").dropFields("content"))
        .select("doc_id", "first", "last", "is_copy", "holder"),
        "segments",
    )

    collisions = matched_segments.filter(~col("is_copy")).groupBy("doc_id")
    ranges = collisions.agg(collect_set(array("first", "last")))
    windows = _build_index(
        texts.join(ranges, "doc_id"), partial(_windows, window), ["anchor", "content"]
    )
    duplicate_windows = windows.filter(has_earlier_match)

    reference_columns = (
        "doc_id",
        col("holder.doc_id").alias("source"),
        "holder.first",
        "holder.last",
    )
    block_bounds = (floor(col(name) / BLOCK_WINDOWS) for name in ("first", "last"))
    block_start = col("block") * BLOCK_WINDOWS
    return (
        matched_segments.filter("is_copy")
        .select(*reference_columns)
        .union(duplicate_windows.select(*reference_columns))
        .withColumn("block", explode(sequence(*block_bounds)))
        .groupBy("doc_id", "source", "block")
        .agg(
            greatest(F.min("first"), block_start).alias("first"),
            least(F.max("last"), block_start + BLOCK_WINDOWS - 1).alias("last"),
        )
    )


def _build_index(
    df: DataFrame, extract_entries: Callable[..., np.ndarray], keys: list[str]
) -> DataFrame:
    """Build index entries, setting ``holder`` to an earlier entry with the same keys, else itself.

    Entries are matched within each task first, and only the earliest is matched across tasks. This
    avoids skew even when a passage appears in a third of all documents. ``is_contested`` flags
    entries whose keys collided with different content; the earliest entry reflects every collision.
    """

    def extract_and_match(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[np.ndarray] = []
        for rows in iter_row_slices(batches):
            buffer.append(np.hstack(list(starmap(extract_entries, rows))))
            if sum(entries.shape[1] for entries in buffer) >= ENTRY_BATCH_SIZE:
                yield _match_earlier_entries(np.hstack(buffer), keys)
                buffer = []
        if buffer:
            yield _match_earlier_entries(np.hstack(buffer), keys)

    ship_package(df.sparkSession)
    partition_keys = *keys, when(isnotnull("met"), col("doc_id"))
    window_spec = Window.partitionBy(*partition_keys)
    has_collision = F.min("content").over(window_spec) != F.max("content").over(
        window_spec
    )
    match_columns = {
        "holder": coalesce("met", F.min(struct(SEGMENT_COLUMNS)).over(window_spec)),
        "is_contested": F.max("is_contested").over(window_spec) | has_collision,
    }
    return (
        df.mapInArrow(extract_and_match, MATCHED_ENTRY_SCHEMA)
        .repartition(*partition_keys)
        .withColumns(match_columns)
    )


def _match_earlier_entries(entries: np.ndarray, keys: list[str]) -> pa.RecordBatch:
    """Set ``met`` to the batch's earliest entry with the same keys, or null for that entry itself.

    ``entries`` holds one entry per array column.
    """
    key_rows = [ENTRY_COLUMNS.index(key) for key in keys]
    content_row = ENTRY_COLUMNS.index("content")
    entries = entries[
        :, np.lexsort(entries[[ENTRY_COLUMNS.index("doc_id"), *key_rows]])
    ]
    is_first = np.ones(entries.shape[1], bool)
    is_first[1:] = np.diff(entries[key_rows]).any(axis=0)
    group_ids = np.cumsum(is_first) - 1
    earliest = entries[: len(SEGMENT_COLUMNS), is_first][:, group_ids]
    has_collision = (
        np.bincount(group_ids, entries[content_row] != earliest[content_row])[group_ids]
        > 0
    )
    matches = pa.StructArray.from_arrays(
        list(earliest), SEGMENT_COLUMNS, mask=pa.array(is_first)
    )
    return pa.record_batch(
        [*entries, has_collision, matches],
        names=[*ENTRY_COLUMNS, "is_contested", "met"],
    )


def _fetch_blocks(texts: DataFrame, references: DataFrame, window: int) -> DataFrame:
    """Fetch each document's reference ``blocks``, sending a block once per bucket that needs it."""
    references = references.withColumn(
        "slice", pmod(F.hash("doc_id"), get_shuffle_partitions(references))
    )
    requests = (
        references.groupBy("source", "block", "slice")
        .agg(array("block", "slice", F.min("first"), F.max("last")).alias("order"))
        .groupBy(col("source").alias("doc_id"))
        .agg(collect_list("order"))
    )
    blocks = flat_map_rows(
        texts.join(requests, "doc_id"), partial(_extract_blocks, window), BLOCK_SCHEMA
    )
    joined = references.join(blocks, ["source", "block", "slice"])
    return joined.groupBy("doc_id").agg(collect_list("words").alias("blocks"))


def _extract_segments(window: int, doc_id: int, text: bytes) -> np.ndarray:
    anchors, hashes = compute_window_signatures(text.split(), window)
    if not len(anchors):
        return np.empty((len(ENTRY_COLUMNS), 0), np.int64)
    boundaries = np.flatnonzero(anchors[1:] != anchors[:-1])
    first = np.append(0, boundaries + 1)
    last = np.append(boundaries, len(anchors) - 1)
    content_hashes = np.add.reduceat(hashes, first)
    return np.stack(
        [np.full(len(first), doc_id), first, last, content_hashes, anchors[first]]
    )


def _windows(
    window: int, doc_id: int, text: bytes, ranges: list[list[int]]
) -> np.ndarray:
    anchors, hashes = compute_window_signatures(text.split(), window)
    in_range = np.zeros(len(anchors), bool)
    for first, last in ranges:
        in_range[first : last + 1] = True
    starts = np.flatnonzero(in_range)
    doc_ids = np.full(len(starts), doc_id)
    return np.stack(
        [doc_ids, starts, starts, hashes[starts], anchors[starts] & ANCHOR_MASK]
    )


def _extract_blocks(
    window: int, doc_id: int, text: bytes, orders: list[list[int]]
) -> Iterator[tuple]:
    words = text.split()
    for block, bucket, first, last in orders:
        yield doc_id, block, bucket, b" ".join(words[first : last + window])


def _remove_duplicate_spans(
    window: int, doc_id: int | None, text: bytes, blocks: list | None
) -> Iterator[tuple]:
    words = text.split()
    spans = find_duplicate_spans(
        words, [block.split() for block in set(blocks or ())], window
    )
    retained_words, cursor = [], 0
    for start, stop in spans:
        retained_words += words[cursor:start]
        cursor = stop
    yield doc_id, len(words), spans, b" ".join(retained_words + words[cursor:])


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of duplicate words removed and a hash of the remaining text."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.stop - span.start
    )
    return remove_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        n_removed.alias("n_removed"),
        sha2("text", 256).alias("kept_sha256"),
    )
