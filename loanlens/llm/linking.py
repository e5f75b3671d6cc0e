"""Cluster near-duplicates from shared buckets without enumerating every pair in a bucket.

1. Identical texts are deduplicated into a single node.
2. Each bucket member is compared with the bucket's most central member, its pivot. This is linear
   in the bucket size and resolves two-member buckets and groups of near-duplicates.
3. Buckets that still span multiple components are pooled by their largest component. Texts outside
   that component are compared with the whole pool, one tile (pair of blocks) at a time. A task
   only emits links that merge two components, so its output is smaller than its input.

Similar texts that share a bucket therefore always end up in the same component, and every link is
verified on the full shingle sets. No step needs a whole bucket, pool or component in one task.
"""

from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from loanlens.llm.arrays import run_offsets
from loanlens.llm.corpus import as_one_step, materialize
from loanlens.llm.similarity import SimilarityPrefilter, Similarity
from loanlens.llm.texts import map_texts, chunk_slices
from loanlens.operators.components import connected_components
from loanlens.operators.frames import partition_by, get_shuffle_partitions
from loanlens.operators.joins import lookup_join

# Approximate limits on texts and bytes per block. A task holds two blocks in memory. Blocks use
# fewer texts when needed to give every partition work.
BLOCK_TEXTS = range(32, 1025)
BLOCK_BYTES = 1 << 21
# Pools with more outer blocks than this are first pruned of texts that cannot match any other.
LARGE_POOL_BLOCKS = 16

_LINKS_DDL = "node long, component long"


class _UnionFind:
    """Task-local union-find that skips comparing texts that are already connected."""

    def __init__(self, similarity: Similarity):
        self._similarity = similarity
        self._shingles = lru_cache(maxsize=16)(similarity.shingles)
        self._parents: dict[int, int] = {}

    def _root(self, node: int) -> int:
        while (parent := self._parents.get(node)) is not None:
            self._parents[node] = self._parents.get(parent, parent)
            node = parent
        return node

    def link(self, node: int, text: str, other_node: int, other_text: str) -> bool:
        """Union two nodes if their texts are similar, and return whether they are now connected."""
        min_root, max_root = sorted((self._root(node), self._root(other_node)))
        if min_root != max_root:
            if not self._similarity.are_alike(
                self._shingles(text), self._shingles(other_text)
            ):
                return False
            self._parents[max_root] = min_root
        return True

    def links(self) -> pa.RecordBatch:
        nodes = list(self._parents)
        columns = [
            pa.array(node_ids, pa.int64())
            for node_ids in (nodes, map(self._root, nodes))
        ]
        return pa.record_batch(columns, ["node", "component"])


def _verify_pairs(
    similarity: Similarity, pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in pairs:
        union_find = _UnionFind(similarity)
        for chunk in (
            batch[chunk_slice] for chunk_slice in chunk_slices(batch["text"])
        ):
            pair_texts = pa.concat_arrays([chunk["text"], chunk["pivot_text"]])
            prefilter = SimilarityPrefilter(
                similarity, similarity.hashes(pair_texts, np.uint32)
            )
            is_candidate = prefilter.may_be_alike(
                *np.arange(len(pair_texts)).reshape(2, -1)
            )
            for pair in zip(*chunk.filter(is_candidate).to_pydict().values()):
                union_find.link(*pair)
        yield union_find.links()


def _find_pivot_links(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Link each bucket member to the bucket's pivot if their texts are similar.

    The pivot is the member with the most shared buckets, a proxy for centrality in its cluster.
    """
    members = nodes.select(
        "node", struct(size("buckets"), "key", "node").alias("standing"), "buckets"
    ).select("node", "standing", explode("buckets").alias("bucket"))
    pivots = members.groupBy("bucket").agg(F.max("standing")["node"].alias("pivot"))
    pairs = (
        lookup_join(members, pivots, "bucket")
        .where("node != pivot")
        .select("node", "pivot")
    )
    texts = nodes.select("node", "text")
    with_pivot = lookup_join(
        pairs.distinct(), texts.toDF("pivot", "pivot_text"), "pivot", "inner"
    )
    return (
        with_pivot.join(texts, "node")
        .select("node", "text", "pivot", "pivot_text")
        .mapInArrow(partial(_verify_pairs, similarity), _LINKS_DDL)
    )


def _with_components(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup_join(nodes, components, "node")
    return joined.withColumn("component", coalesce("component", "node"))


def _build_candidate_pools(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return (pool, node, component, text) for texts in buckets left unresolved by the pivot pass."""
    sizes = components.groupBy("component").agg(count("*").alias("size"))
    labels = lookup_join(
        _with_components(nodes.drop("digest", "text"), components), sizes, "component"
    )
    members = materialize(labels, "labels").withColumn("bucket", explode("buckets"))
    unresolved = (
        members.groupBy("bucket")
        .agg(
            F.max(struct("size", "key", "component"))["component"].alias("pool"),
            ((count("*") > 2) & (F.min("component") != F.max("component"))).alias(
                "is_open"
            ),
        )
        .where("is_open")
    )
    pooled = lookup_join(members, unresolved, "bucket", "inner").select(
        "pool", "node", "component"
    )
    return pooled.distinct().join(nodes.select("node", "text"), "node")


def _count_pool_blocks(pools: DataFrame) -> DataFrame:
    """Count each pool's blocks outside (outer) and inside (inner) its largest component."""
    texts_per_partition = pools.count() // get_shuffle_partitions(pools)
    texts_per_block = min(max(texts_per_partition, BLOCK_TEXTS[0]), BLOCK_TEXTS[-1])

    def count_blocks(condition: Column) -> Column:
        total_bytes = F.sum(when(condition, octet_length("text")))
        return ceil(
            greatest(count_if(condition) / texts_per_block, total_bytes / BLOCK_BYTES)
        )

    is_inner = col("component") == col("pool")
    return pools.groupBy("pool").agg(
        count_blocks(~is_inner).alias("outer_blocks"),
        count_blocks(is_inner).alias("inner_blocks"),
    )


def _prune_large_pools(pools: DataFrame, similarity: Similarity) -> DataFrame:
    """Drop texts from large pools if they share too few shingles with the rest of the pool to match.

    Boilerplate puts many dissimilar texts in the same buckets. This prunes them in linear time.
    """
    large_pools = _count_pool_blocks(pools).where(
        col("outer_blocks") > LARGE_POOL_BLOCKS
    )
    if large_pools.isEmpty():
        return pools
    shingle_hashes = map_texts(
        lambda texts: similarity.hashes(texts).distinct().to_arrow(),
        "array<long>",
        "text",
    )
    sets = partition_by(lookup_join(pools, large_pools, "pool", "left_semi"), "node")
    sets = sets.select("pool", "node", shingle_hashes.alias("set")).withColumn(
        "size", size("set")
    )
    min_sizes = sets.groupBy("pool").agg(F.min("size").alias("smallest"))
    singleton_counts = (
        sets.select("pool", "node", "size", explode("set").alias("shingle"))
        .groupBy("pool", "shingle")
        .agg(
            count("*").alias("texts"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .where("texts = 1")
        .groupBy("pool", "node", "size")
        .count()
    )
    max_overlap = col("size") - col("count")
    can_match = similarity.is_enough(
        max_overlap, col("size"), greatest(max_overlap, "smallest")
    )
    unmatchable = lookup_join(singleton_counts, min_sizes, "pool").where(~can_match)
    return materialize(pools.join(unmatchable, ["pool", "node"], "left_anti"), "pools")


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows sorted by ``tile`` into small batches, splitting only at tile boundaries."""
    pending = []
    for batch in batches:
        for chunk in (
            batch[chunk_slice] for chunk_slice in chunk_slices(batch["text"])
        ):
            tiles = chunk["tile"].to_numpy()
            last_tile_start = np.searchsorted(tiles, tiles[-1])
            if last_tile_start or (
                pending and pending[0]["tile"][0].as_py() != tiles[0]
            ):
                yield pa.concat_batches([*pending, chunk[:last_tile_start]])
                pending = []
            pending.append(chunk[last_tile_start:])
    if pending:
        yield pa.concat_batches(pending)


def _link_tiles(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare the left and right texts of each tile and yield the links that merge components."""
    for batch in _rebatch_by_tile(batches):
        prefilter = SimilarityPrefilter(
            similarity, similarity.hashes(batch["text"]).distinct()
        )
        union_find = _UnionFind(similarity)
        labels = batch["component"].to_numpy().copy()
        texts = batch["text"].to_pylist()
        side_masks = [np.asarray(batch[side]) for side in ("is_left", "is_right")]
        for start, end in pairwise(run_offsets(batch["tile"].to_numpy())):
            left, right = (
                start + np.flatnonzero(mask[start:end]) for mask in side_masks
            )
            for i in left:
                candidates = right[labels[right] != labels[i]]
                candidates = candidates[prefilter.may_be_alike(i, candidates)]
                while len(candidates):
                    j, candidates = candidates[0], candidates[1:]
                    if union_find.link(labels[i], texts[i], labels[j], texts[j]):
                        labels[labels == labels[j]] = labels[i]
                        candidates = candidates[labels[candidates] != labels[i]]
        yield union_find.links()


def _find_pool_links(pools: DataFrame, similarity: Similarity) -> DataFrame:
    """Find links within each pool by comparing every outer block with every block.

    Inner blocks are numbered after outer blocks and are never compared with each other.
    """
    n_outer = col("outer_blocks")
    n_inner = col("inner_blocks")
    node_hash = xxhash64("node")
    is_inner = col("component") == col("pool")
    block = when(is_inner, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    partner = col("partner")
    n_partners = when(is_inner, n_outer).otherwise(n_outer + n_inner)
    tiles = (
        lookup_join(
            pools, _count_pool_blocks(pools).where(n_outer > 0), "pool", "inner"
        )
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            xxhash64("pool", least(block, partner), greatest(block, partner)).alias(
                "tile"
            ),
            (block <= partner).alias("is_left"),
            (block >= partner).alias("is_right"),
            "component",
            "text",
        )
    )
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_link_tiles, similarity), _LINKS_DDL)
    )


def _find_components(links: DataFrame) -> DataFrame:
    with as_one_step(links.sparkSession):
        return connected_components(links, "node", "component")


def link_texts(
    texts: DataFrame, shared_buckets: DataFrame, similarity: Similarity
) -> DataFrame:
    """Cluster the texts in ``shared_buckets`` by similarity and return their (digest, component).

    ``texts`` has the columns key, digest and text, and may contain duplicates.
    """
    unique_texts = texts.select("key", "digest", "text").distinct()
    numbered = unique_texts.join(shared_buckets, "key").withColumn(
        "node", monotonically_increasing_id()
    )
    nodes = materialize(numbered, "candidates")
    components = _find_components(_find_pivot_links(nodes, similarity))
    pools = _prune_large_pools(
        materialize(_build_candidate_pools(nodes, components), "pools"), similarity
    )
    merged_components = _find_components(_find_pool_links(pools, similarity))
    pivot_labels = _with_components(nodes, components).select(
        "digest", col("component").alias("node")
    )
    return _with_components(pivot_labels, merged_components).drop("node")


def find_duplicates(
    items: DataFrame, components: DataFrame, place: Column
) -> DataFrame:
    """Return the ``items`` whose ``place`` is not their cluster's minimum, added as ``first``.

    Items are clustered by component, or by ``digest`` if they have no component.
    """
    cluster_key = struct("component", when(isnull("component"), col("digest")))
    texts = items.groupBy("digest").agg(F.min(place).alias("own"))
    texts = materialize(
        texts.join(components, "digest", "left").withColumn("label", cluster_key),
        "classes",
    )
    first_seen = lookup_join(
        texts, texts.groupBy("label").agg(F.min("own").alias("first")), "label"
    )
    return lookup_join(items, first_seen.select("digest", "first"), "digest").where(
        col("first") != place
    )
