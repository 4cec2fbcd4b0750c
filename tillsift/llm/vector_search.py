"""Exact top-k maximum inner product search, using cover trees over the queries and the data.

Both sides share a top-level set of centres that partitions the space into cells. Each cell's
queries and data are split into blocks of bounded size, and each block is stored as a cover tree in
one row. A query block first searches a data block in its own cell to get a lower bound on each
query's kth best score. It then probes only the cells whose score upper bound, derived from the
covering radius, reaches the lowest of those bounds, and runs a dual-tree traversal in each.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    get,
    inline,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tillsift.llm.corpus import read_corpus
from tillsift.llm.cover_tree import CoverTree, farthest_first, score_bounds, search
from tillsift.llm.workers import flat_map_rows, ship_package
from tillsift.operators.ranking import top_per_key
from tillsift.operators.skew import get_shuffle_partitions
from tillsift.runtime.scratch import materialize

BLOCK_ROWS = 4_096
# Centres are chosen from SAMPLE_PER_CELL vectors per cell. They affect performance, not results.
MAX_CELLS, SAMPLE_PER_CELL = 512, 16

# Production settings: quantize components in steps of 1/64 and use every 20th id as a query.
QUANTUM, QUERY_STRIDE, TOP_K = 64, 20, 20

TREE_SCHEMA = "is_query boolean, cell long, part long, radius double, tree binary"
PROBE_SCHEMA = "queries binary, floors array<double>, cells array<long>"
MATCH_SCHEMA = "query_id array<long>, vec_id array<long>, score array<double>"


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` data vectors with the largest inner product for each query.

    Both inputs have ``vec_id`` and ``embedding`` columns. The output has ``query_id``, a 1-based
    ``rank``, ``vec_id`` and ``score``, which is exact for integers up to 2^53. Ties go to the
    smaller id, and a query never matches its own id.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter
    vectors, including empty ones, are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. The result is empty if either input is empty. Other columns
    are ignored.
    """
    ship_package(data.sparkSession)
    combined = _filter_valid_vectors(queries, is_query=True).union(
        _filter_valid_vectors(data, is_query=False)
    )
    points = combined.groupBy("is_query", "vec_id").agg(F.max("vector").alias("vector"))
    points = materialize(points, "points")
    centres = _select_centres(points, block_rows)
    trees = materialize(_build_trees(points, centres, block_rows), "trees")

    data_trees = trees.filter(~col("is_query"))
    radii = np.zeros(len(centres))
    n_blocks = np.zeros(len(centres), np.int64)
    for cell, radius, max_block_id in (
        data_trees.groupBy("cell").max("radius", "part").collect()
    ):
        radii[cell], n_blocks[cell] = radius, max_block_id + 1
    cell_block_count = get(lit(np.maximum(n_blocks, 1)), col("cell").cast("int"))
    blocks = data_trees.select("cell", "part", "tree")

    query_blocks = trees.filter("is_query").select(
        "cell",
        (col("part") % cell_block_count).alias("part"),
        col("tree").alias("queries"),
    )
    initial_pairs = query_blocks.join(blocks, ["cell", "part"], "left").select(
        "queries", "tree"
    )
    probes = (
        flat_map_rows(
            initial_pairs, partial(_plan_probes, k, centres, radii), PROBE_SCHEMA
        )
        .select("queries", "floors", explode("cells").alias("cell"))
        # Shuffle before exploding by part, so that no single task writes all copies of a block.
        .repartition(get_shuffle_partitions(data), "cell", xxhash64("queries"))
        .withColumn("part", explode(sequence(lit(0), cell_block_count - 1)))
        .repartition(get_shuffle_partitions(data), "cell", "part")
    )
    pairs = (
        probes.hint("merge")
        .join(blocks, ["cell", "part"])
        .select("queries", "floors", "tree")
    )
    match_arrays = flat_map_rows(pairs, partial(_probe_block, k), MATCH_SCHEMA)
    matches = match_arrays.select(inline(arrays_zip(*match_arrays.columns)))
    top_matches = top_per_key(
        matches, ["query_id"], [desc("score"), "vec_id"], k, "rank"
    )
    return top_matches.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    points = vectors.select(
        lit(is_query).alias("is_query"),
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    return points.filter(
        isnotnull("vec_id") & forall("vector", lambda x: F.abs(x) < math.inf)
    )


def _select_centres(points: DataFrame, block_rows: int) -> np.ndarray:
    n_points, dim = points.agg(count("*"), F.max(size("vector"))).first()
    if not dim:
        return np.zeros((1, 1))
    n_cells = min(MAX_CELLS, math.ceil(n_points / block_rows))
    shuffled = points.orderBy(xxhash64("is_query", "vec_id"))
    sample = _to_matrix(
        shuffled.limit(n_cells * SAMPLE_PER_CELL).toArrow()["vector"], dim
    )
    return sample[farthest_first(sample, n_cells)[0]]


def _build_trees(points: DataFrame, centres: np.ndarray, block_rows: int) -> DataFrame:
    """Build one cover tree row per block, with its covering ``radius`` from the cell centre."""
    dim = centres.shape[1]

    @arrow_udf("long")
    def find_nearest_centre(vectors: pa.Array) -> pa.Array:
        similarity = 2 * _to_matrix(vectors, dim) @ centres.T - (centres**2).sum(axis=1)
        return pa.array(similarity.argmax(axis=1))

    def build_tree(block: pa.Table) -> pa.Table:
        block = block.sort_by("vec_id")
        vectors = _to_matrix(block["vector"], dim)
        key = block.select(["is_query", "cell", "part"])
        radius = np.linalg.norm(
            vectors - centres[block["cell"][0].as_py()], axis=1
        ).max()
        tree = CoverTree.build(block["vec_id"].to_numpy(), vectors).to_bytes()
        return (
            key[:1].append_column("radius", [[radius]]).append_column("tree", [[tree]])
        )

    assigned_points = materialize(
        points.withColumn("cell", find_nearest_centre("vector")), "placed"
    )
    n_blocks = ceil(count("*") / block_rows).alias("n_parts")
    # Small enough to broadcast: at most two rows per cell.
    block_counts = broadcast(assigned_points.groupBy("is_query", "cell").agg(n_blocks))
    block_id = pmod(xxhash64("vec_id"), "n_parts")
    blocks = assigned_points.join(block_counts, ["is_query", "cell"]).withColumn(
        "part", block_id
    )
    return blocks.groupBy("is_query", "cell", "part").applyInArrow(
        build_tree, TREE_SCHEMA
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    has_value = np.arange(dim) < np.asarray(pc.list_value_length(vectors))[:, None]
    matrix = np.zeros(has_value.shape)
    matrix[has_value] = np.asarray(pc.list_flatten(vectors))
    return matrix


def _plan_probes(
    k: int, centres: np.ndarray, radii: np.ndarray, queries: bytes, home: bytes | None
) -> Iterator[tuple]:
    tree = CoverTree.from_bytes(queries)
    lower_bounds = np.full(len(tree.ids), -np.inf)
    if home is not None:
        list(search(tree, CoverTree.from_bytes(home), k, lower_bounds))
    should_probe = np.zeros(len(centres), bool)
    for leaf in np.flatnonzero(tree.n_children == 0):
        threshold = lower_bounds[tree.members(np.array([leaf]))].min()
        should_probe |= score_bounds(*tree.ball(leaf), centres, radii) >= threshold
    yield queries, lower_bounds, np.flatnonzero(should_probe)


def _probe_block(
    k: int, queries: bytes, floors: list[float], data: bytes
) -> Iterator[tuple]:
    return search(
        CoverTree.from_bytes(queries), CoverTree.from_bytes(data), k, np.array(floors)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matches for every 20th embedding, by inner product of quantized vectors."""

    def quantize(component):
        scaled = component.cast("double") * QUANTUM
        return when(F.abs(scaled) < math.inf, floor(scaled))

    embeddings = read_corpus(spark, data_dir, "embeddings")
    data = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    top_matches = top_inner_products(
        data.filter(col("vec_id") % QUERY_STRIDE == 0), data, TOP_K
    )
    return top_matches.withColumn("score", col("score").try_cast("long"))
