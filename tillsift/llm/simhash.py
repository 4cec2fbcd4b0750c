"""Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Documents with identical fingerprints are collapsed into one node before edges are computed, so a
group of exact duplicates costs no more than a single document.
"""

from itertools import islice, repeat

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillsift.llm.corpus import read_corpus, text_bytes, text_or_empty
from tillsift.llm.pivots import BITS, find_near_duplicate_edges
from tillsift.llm.workers import SMALL_BATCHES, flat_map_rows
from tillsift.operators.components import connected_components
from tillsift.operators.skew import join_lookup
from tillsift.runtime.scratch import materialize
from tillsift.runtime.session import preferring

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
# Shingles per batch, small enough that the per-bit vote counts fit in 16 bits.
VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash: the bits set in more than half of the shingle hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than one
    shingle is treated as a single shingle, and text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * votes > len(hashes)).view(np.int64).item()


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and cluster representative (``leader``).

    A cluster is a connected component of fingerprints linked within ``max_distance`` bits. Its
    leader is the member with the smallest ``doc_id`` (nulls last), then the smallest ``text_hash``;
    both are fields of the ``leader`` struct. Null and empty texts have fingerprint zero and are
    clustered normally. Long texts are not truncated, and duplicate rows are all returned. Empty
    input returns no rows, and other columns are ignored.
    """
    if not 0 <= max_distance <= BITS - 2:
        raise ValueError(f"max_distance must be from 0 to {BITS - 2}.")
    fingerprinted = flat_map_rows(
        docs.select(_document_key(), text_bytes()).select("identity.*", "text"),
        lambda *row: [(*row[:-1], fingerprint(row[-1], shingle_words))],
        "is_unnamed boolean, doc_id long, text_hash long, fingerprint long",
    )
    with preferring(docs.sparkSession, SMALL_BATCHES):
        doc_fingerprints = materialize(fingerprinted, "fingerprints")
    min_doc_key = F.min(struct("is_unnamed", "doc_id", "text_hash")).alias("first")
    nodes = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(min_doc_key), "nodes"
    )

    components = connected_components(
        find_near_duplicate_edges(nodes, max_distance), "one", "other"
    )
    linked_nodes = components.toDF("fingerprint", "component").join(
        nodes, "fingerprint"
    )
    linked_nodes = materialize(linked_nodes, "linked")
    leaders = linked_nodes.groupBy("component").agg(F.min("first").alias("leader"))
    node_leaders = join_lookup(
        linked_nodes, materialize(leaders, "leaders"), "component"
    ).drop("first")
    leader = coalesce("leader", "first").alias("leader")
    clusters = nodes.join(node_leaders, "fingerprint", "left").select(
        "fingerprint", leader
    )
    clustered_docs = join_lookup(
        doc_fingerprints, materialize(clusters, "classes"), "fingerprint"
    )
    return clustered_docs.select("doc_id", "fingerprint", "leader")


def remove_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`cluster_near_duplicates` leader."""
    clusters = cluster_near_duplicates(docs, shingle_words, max_distance)
    leaders = clusters.filter(col("doc_id").eqNullSafe(col("leader.doc_id")))
    leader_keys = materialize(
        leaders.select(_to_join_keys(col("leader"))).distinct(), "staying"
    )
    keyed_docs = docs.select(
        *_to_join_keys(_document_key()), struct("*").alias("document")
    )
    return (
        keyed_docs.dropDuplicates(leader_keys.columns)
        .join(leader_keys, leader_keys.columns)
        .select("document.*")
    )


def _to_join_keys(doc_key: Column) -> list[Column]:
    """Flatten the key into non-null columns so an aggregation and a join can share one shuffle."""
    non_null_id = coalesce(doc_key.doc_id, lit(0))
    keys = {
        "is_unnamed": doc_key.is_unnamed,
        "number": non_null_id,
        "text_hash": doc_key.text_hash,
    }
    return [key.alias(name) for name, key in keys.items()]


def _document_key() -> Column:
    return struct(
        isnull("doc_id").alias("is_unnamed"),
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ).alias("identity")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate cluster."""
    return cluster_near_duplicates(read_corpus(spark, data_dir)).select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), BITS // 4, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )
