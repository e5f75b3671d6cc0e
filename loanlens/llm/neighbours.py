"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each vector is indexed in one cell (bucket) per hash table. A query probes the nearest few cells of
each table, and the resulting candidates are ranked exactly. The number of probes needed depends on
the data, so it is tuned by measuring recall against brute force on a sample of queries.

To handle skew, each cell is split into vector blocks and query blocks, so a hot cell is spread over
many tasks and each task emits only its top k vectors per query. Identical vectors tie for every
query, so each group of duplicates is ranked once by id rather than once per query.
"""

import logging
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    count,
    dense_rank,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from loanlens.llm.arrays import matrix_to_list_array, concat_ranges, run_offsets
from loanlens.llm.corpus import deduplicate_by_key, materialize
from loanlens.llm.cross_polytope import CrossPolytopeHash
from loanlens.operators.frames import partition_by
from loanlens.operators.joins import lookup_join

logger = logging.getLogger(__name__)

# Average vectors per cell, and the approximate number of queries or vectors per block.
CELL_VECTORS = 512
BLOCK_VECTORS = 1024
# Number of salt buckets used to pre-rank a group of identical vectors before the final ranking.
_GROUP_PARTS = 64

_SCORES_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


class ProbeConfig(NamedTuple):
    """The number of cells a query probes per table, and the recall measured at that setting."""

    probes: int
    recall: float


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < math.inf)

    is_valid = forall("embedding", is_finite) & exists("embedding", lambda x: x != 0)
    valid_vectors = df.where(is_valid).select(F.col("vec_id").cast("long"), "embedding")
    return deduplicate_by_key(valid_vectors, "vec_id", "embedding")


def _prune_duplicate_vectors(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that can't appear in the top ``k`` of any query.

    Ties go to the smaller id, and a query excludes only its own id. A vector ranked after
    ``k + 1`` identical ones is therefore always outranked by at least ``k`` and is safe to drop.
    """
    for num_salts in (_GROUP_PARTS, 1):
        window = Window.partitionBy("embedding", pmod(F.hash("vec_id"), lit(num_salts)))
        ranked = vectors.withColumn(
            "place", row_number().over(window.orderBy("vec_id"))
        )
        vectors = ranked.where(F.col("place") <= k + 1).drop("place")
    return vectors


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padded to ``width`` columns."""
    matrix = np.zeros((len(vectors), width))
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _top_k_in_block(k: int, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    """Return the top ``k`` vectors for each query.

    Matrix multiplication rounds differently across blocks, so it is only used to select candidates.
    Final scores are summed in component order so that identical vectors tie exactly.
    """
    if not len(queries) or not len(vectors):
        return _SCORES_SCHEMA.empty_table()
    embedding_cols = (queries["embedding"], vectors["embedding"])
    width = max(pc.max(pc.list_value_length(col)).as_py() for col in embedding_cols)
    query_matrix, vector_matrix = (
        _to_padded_matrix(col, width) for col in embedding_cols
    )
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = vectors["vec_id"].to_numpy()
    is_candidate = query_ids[:, None] != vec_ids
    if len(vec_ids) > k:
        approx_scores = np.where(is_candidate, query_matrix @ vector_matrix.T, -np.inf)
        tolerance = (
            4
            * width
            * np.finfo(float).eps
            * np.abs(query_matrix).sum(axis=1)
            * np.abs(vector_matrix).max()
        )
        is_candidate &= (
            approx_scores
            >= (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    rows, columns = np.nonzero(is_candidate)
    scores = np.zeros(len(rows))
    for query_component, vector_component in zip(
        query_matrix.T.copy(), vector_matrix.T.copy()
    ):
        scores += query_component[rows] * vector_component[columns]
    order = np.lexsort((vec_ids[columns], -scores, rows))
    top_k = order[concat_ranges(0, np.diff(run_offsets(rows))) < k]
    return pa.table(
        [query_ids[rows[top_k]], vec_ids[columns[top_k]], scores[top_k]],
        schema=_SCORES_SCHEMA,
    )


def _search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` among the vectors that share one of its ``cells``."""
    queries, vectors = (
        df.select("vec_id", "embedding", explode("cells").alias("cell"))
        for df in (queries, vectors)
    )

    def count_blocks(df: DataFrame, block_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / BLOCK_VECTORS).alias(f"{block_col}s")
        )

    block_counts = count_blocks(queries, "query_block").join(
        count_blocks(vectors, "vector_block"), "cell"
    )
    block_counts, tile_keys = materialize(block_counts, "cells"), (
        "cell",
        "query_block",
        "vector_block",
    )

    def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
        tiled = (
            lookup_join(df, block_counts, "cell", "inner")
            .withColumn(block_col, pmod(xxhash64("vec_id"), f"{block_col}s"))
            .withColumn(
                other_block_col,
                explode(sequence(lit(0), F.col(f"{other_block_col}s") - 1)),
            )
        )
        # Both sides may derive from the same table; re-alias to avoid ambiguous column references.
        columns = [
            F.col(name).alias(name) for name in (*tile_keys, "vec_id", "embedding")
        ]
        return partition_by(tiled.select(columns), *tile_keys).groupBy(*tile_keys)

    output_schema = from_arrow_schema(_SCORES_SCHEMA)
    # Use dense_rank so that a candidate returned by several hash tables occupies a single rank.
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        group_by_tile(queries, "query_block", "vector_block")
        .cogroup(group_by_tile(vectors, "vector_block", "query_block"))
        .applyInArrow(
            lambda left, right: _top_k_in_block(k, left, right), output_schema
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= k)
        .distinct()
    )


def _brute_force_search(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Hash-partition the vectors into cells by id and probe every cell for each query."""
    num_cells = math.isqrt(vectors.count() // BLOCK_VECTORS) + 1
    assigned_cell = array(pmod(F.hash("vec_id"), lit(num_cells)))
    all_cells = sequence(lit(0), lit(num_cells - 1))
    return _search(
        queries.withColumn("cells", all_cells),
        vectors.withColumn("cells", assigned_cell),
        k,
    )


def _with_cells(df: DataFrame, hasher: CrossPolytopeHash, probes: int) -> DataFrame:
    @arrow_udf("array<long>")
    def compute_cells(vectors: pa.Array) -> pa.Array:
        batches = (
            vectors[start : start + 256] for start in range(0, len(vectors), 256)
        )
        cell_ids = [
            hasher.probe(_to_padded_matrix(batch, hasher.width), probes)
            for batch in batches
        ]
        return matrix_to_list_array(np.concatenate(cell_ids))

    return materialize(df.withColumn("cells", compute_cells("embedding")), "vectors")


def _tune_probes(
    sample: DataFrame,
    indexed: DataFrame,
    hasher: CrossPolytopeHash,
    k: int,
    recall: float,
) -> ProbeConfig:
    """Increase the number of probes until the sampled queries reach the target ``recall``."""
    ground_truth = materialize(_brute_force_search(sample, indexed, k), "truth").join(
        indexed, "vec_id"
    )
    ground_truth = ground_truth.select("query_id", "cells").toArrow()
    if not len(ground_truth):
        return ProbeConfig(1, 1.0)
    sample_table = sample.toArrow().sort_by("vec_id")
    query_indices = np.searchsorted(
        sample_table["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
    )
    true_cells = (
        pc.list_flatten(ground_truth["cells"]).to_numpy().reshape(len(ground_truth), -1)
    )
    queries = _to_padded_matrix(sample_table["embedding"], hasher.width)
    probes = 1
    while True:
        probed = (
            hasher.probe(queries, probes) * len(sample_table)
            + np.arange(len(sample_table))[:, None]
        )
        measured_recall = (
            np.isin(true_cells * len(sample_table) + query_indices[:, None], probed)
            .any(axis=1)
            .mean()
        )
        if measured_recall >= recall:
            return ProbeConfig(probes, float(measured_recall))
        probes += math.ceil(probes / 5)


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """Like ``nearest_neighbours``, but compare every query with every vector, block by block."""
    return _brute_force_search(
        _filter_valid_vectors(queries),
        materialize(
            _prune_duplicate_vectors(_filter_valid_vectors(vectors), k), "vectors"
        ),
        k,
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    tables: int = 16,
    recall: float = 0.96,
    sampled_queries: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Find the approximate top ``k`` ``vectors`` by inner product for each of the ``queries``.

    Both inputs have vec_id and embedding columns. Returns query_id, rank (1-based), vec_id and
    score (the double-precision inner product). Ties go to the smaller vec_id, and a query never
    matches its own id. The search is tuned to reach ``recall`` on a sample of ``sampled_queries``
    queries, which is collected to the driver along with its true neighbours. Queries with fewer
    than ``k`` candidates fall back to brute force.

    Vectors that are null, empty or all zero, contain null or non-finite components, or have a null
    id are dropped. Rows are deduplicated by id, keeping the first vector. Shorter vectors are
    zero-padded. If either input is empty, no rows are returned.
    """
    if not 0 < recall <= 1:
        raise ValueError("The recall must be above 0 and at most 1.")
    vectors = materialize(
        _prune_duplicate_vectors(_filter_valid_vectors(vectors), k), "vectors"
    )
    queries = _filter_valid_vectors(queries)
    num_rows, dimensions = (
        vectors.union(queries).agg(count("*"), F.max(size("embedding"))).first()
    )
    hasher = CrossPolytopeHash(dimensions or 1, num_rows // CELL_VECTORS, tables, seed)
    indexed = _with_cells(vectors, hasher, 1)
    sample = materialize(
        queries.orderBy(xxhash64("vec_id")).limit(sampled_queries), "sample"
    )
    probe_config = _tune_probes(sample, indexed, hasher, k, recall)
    logger.info(
        "Visiting %d cells of each table, for a measured recall of %.3f.", *probe_config
    )

    neighbours = materialize(
        _search(_with_cells(queries, hasher, probe_config.probes), indexed, k),
        "neighbours",
    )
    complete_ids = neighbours.where(F.col("rank") == k).select("query_id")
    incomplete_queries = queries.join(
        complete_ids.toDF("vec_id"), "vec_id", "left_anti"
    )
    if incomplete_queries.isEmpty():
        return neighbours
    fallback_neighbours = _brute_force_search(
        materialize(incomplete_queries, "queries"), indexed, k
    )
    return neighbours.join(complete_ids, "query_id", "left_semi").unionByName(
        fallback_neighbours
    )
