"""Link 64-bit fingerprints within a small Hamming distance using pivot distance tables.

By the triangle inequality, two fingerprints within r bits differ by at most r in their distance to
any pivot. Candidate pairs are pruned on the maximum difference between their pivot distances, and
only the remaining pairs are compared exactly.

The pivots also generate the candidates. They are grouped into families, each a bitmask over two of
the fingerprint's r + 2 bands, outside which its pivots equal the base pivot. A near-duplicate pair
matches in at least two bands, so in that family its distance vectors differ only by a constant.
Vectors equal up to a constant are hashed to one bucket (a cell), and comparisons stay within a
cell. Oversized cells are split recursively by extending the mask with bands of the unmasked bits,
which keeps cells small without losing any edges.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_set,
    explode,
    expr,
    lit,
    size,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tillsift.llm.workers import ship_package
from tillsift.operators.skew import join_lookup
from tillsift.runtime.scratch import materialize

BITS = 64
# Arbitrary but deterministic. The first is the base pivot for every family.
PIVOTS = np.array([xxh3_64_intdigest(b"%d" % i) for i in range(33)], np.uint64)
CELL_ROWS = 256


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, max_cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return edges (``one``, ``other``) that connect near-duplicate fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` would.
    ``fingerprints`` must hold distinct ``fingerprint`` values. Each task reduces its verified pairs
    to one edge per fingerprint, so a dense cluster never emits all of its pairs.
    """
    ship_package(fingerprints.sparkSession)
    members, masks = fingerprints.select(
        "fingerprint", _long_literal(0).alias("family")
    ), [0]
    finalized = []
    while masks:
        refined_masks = {mask: _refine_masks(mask, max_distance) for mask in masks}
        members = materialize(_assign_cells(members, refined_masks), "cells")
        splittable = [
            m
            for children in refined_masks.values()
            for m in children
            if _refine_masks(m, max_distance)
        ]
        cell_sizes = (
            members.filter(col("family").isin(splittable))
            .groupBy("cell", "family")
            .count()
        )
        oversized = materialize(
            cell_sizes.filter(col("count") > max_cell_rows), "crowded"
        )
        finalized.append(
            join_lookup(members, oversized.select("cell"), "cell", "left_anti")
        )
        members = join_lookup(members, oversized.select("cell"), "cell", "left_semi")
        masks = [row.family for row in oversized.select("family").distinct().collect()]

    cells = reduce(DataFrame.unionByName, finalized).groupBy("cell")
    candidates = cells.agg(collect_set("fingerprint").alias("members")).filter(
        size("members") > 1
    )
    find_edges = partial(_link_cells, max_distance)
    return candidates.select("members").mapInArrow(find_edges, "one long, other long")


def _refine_masks(mask: int, max_distance: int) -> list[int]:
    """Extend ``mask`` with each pair of bands of its unset bits; empty if too few bits remain."""
    unset_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    n_bands = max_distance + 2
    if len(unset_bits) < n_bands:
        return []
    bands = [sum(unset_bits[start::n_bands]) for start in range(n_bands)]
    return [
        _to_signed(mask | band_a | band_b) for band_a, band_b in combinations(bands, 2)
    ]


def _assign_cells(members: DataFrame, refined_masks: dict[int, list[int]]) -> DataFrame:
    """Assign each fingerprint a ``cell`` for every refinement of its current ``family`` mask."""
    map_entries = (
        f"{old}L, array({', '.join(f'{m}L' for m in new)})"
        for old, new in refined_masks.items()
    )
    mask = explode(expr(f"map({', '.join(map_entries)})[family]"))
    base, *others = map(_long_literal, PIVOTS.tolist())

    def hamming_distance(pivot: Column) -> Column:
        return bit_count(col("fingerprint").bitwiseXOR(pivot))

    pivots = (base.bitwiseXOR(other.bitwiseAND(col("family"))) for other in others)
    cell_id = xxhash64(
        "family",
        *(hamming_distance(pivot) - hamming_distance(base) for pivot in pivots),
    )
    return members.select("fingerprint", mask.alias("family")).withColumn(
        "cell", cell_id
    )


def _link_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CELL_ROWS):
            cells = batch["members"].slice(start, CELL_ROWS)
            fingerprints = cells.flatten().to_numpy()
            cell_ids = np.repeat(np.arange(len(cells)), cells.value_lengths())
            pairs = _find_near_pairs(
                fingerprints.view(np.uint64), cell_ids, max_distance
            )
            yield pa.record_batch(
                list(_to_star_edges(fingerprints[pairs])), names=["one", "other"]
            )


def _find_near_pairs(
    fingerprints: np.ndarray, cell_ids: np.ndarray, max_distance: int
) -> np.ndarray:
    """Sweep each cell by distance to the first pivot; return near pairs as a 2 x n index array."""
    distances = np.bitwise_count(fingerprints[:, None] ^ PIVOTS).astype(np.int8)
    sort_key = cell_ids * 2 * BITS + distances[:, 0]
    order = np.argsort(sort_key)
    upper_bounds = np.searchsorted(
        sort_key[order], sort_key[order] + max_distance, "right"
    )
    matches = [np.empty((2, 0), np.int64)]
    rows = np.arange(len(fingerprints))
    step = 1
    while len(rows := rows[rows + step < upper_bounds[rows]]):
        pairs = order[np.stack([rows, rows + step])]
        pairs = pairs[
            :,
            np.abs(distances[pairs[0]] - distances[pairs[1]]).max(axis=1)
            <= max_distance,
        ]
        matches.append(
            pairs[
                :,
                np.bitwise_count(np.bitwise_xor(*fingerprints[pairs])) <= max_distance,
            ]
        )
        step += 1
    return np.hstack(matches)


def _to_star_edges(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to the smallest node in its connected component."""
    nodes, edges = np.unique(pairs, return_inverse=True)
    edges = edges.reshape(pairs.shape)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    is_leaf = nodes[root] != nodes
    return nodes[is_leaf], nodes[root[is_leaf]]


def _to_signed(bits: int) -> int:
    return (bits + (1 << BITS - 1)) % (1 << BITS) - (1 << BITS - 1)


def _long_literal(bits: int) -> Column:
    return lit(_to_signed(bits)).cast("long")
