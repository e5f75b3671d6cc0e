"""Connected components of an undirected graph.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014), which need few iterations even for a very long chain. Neighbourhoods
are aggregated with ``min`` and joined back, never collected, so high-degree nodes are safe.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from loanlens.operators.joins import lookup_join
from loanlens.scratch import stage
from loanlens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A task flushes its union-find state once it holds more than this many nodes.
_NODES_IN_MEMORY = 500_000


def _root(parents: dict, node):
    while (parent := parents.setdefault(node, node)) != node:
        parents[node] = parents[parent]
        node = parent
    return node


def _build_star_edges(parents: dict, schema: pa.Schema) -> pa.RecordBatch:
    nodes = [node for node, parent in parents.items() if node != parent]
    return pa.record_batch(
        [nodes, [_root(parents, node) for node in nodes]], schema=schema
    )


def _merge_locally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collapse a partition's edges into stars with union-find, to reduce global iterations."""
    parents = {}
    for batch in batches:
        for node, parent in zip(*batch.to_pydict().values()):
            min_root, max_root = sorted((_root(parents, node), _root(parents, parent)))
            parents[max_root] = min_root
        if len(parents) > _NODES_IN_MEMORY:
            yield _build_star_edges(parents, batch.schema)
            parents = {}
    if parents:
        yield _build_star_edges(parents, batch.schema)


def _repartition_and_merge(edges: DataFrame) -> DataFrame:
    """Merge edges locally in partitions sized to the node limit, as larger ones merge more."""
    edges = stage(edges, "edges")
    num_partitions = 2 * edges.count() // _NODES_IN_MEMORY + 1
    return stage(
        edges.coalesce(num_partitions).mapInArrow(_merge_locally, edges.schema), "edges"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node to its parent's smallest parent, if there is one."""
    grandparents = edges.groupBy(col("node").alias("parent")).agg(
        F.min("parent").alias("above")
    )
    return lookup_join(edges, grandparents, "parent").select(
        "node", coalesce("above", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and all its other parents, to its smallest parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return (
        lookup_join(edges, min_parents, "node")
        .select(child.alias("node"), col("smallest").alias("parent"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if no node has two parents, and none has both a parent and a child."""
    as_child = edges.select("node", lit(1).alias("parents"))
    as_parent = edges.select(col("parent").alias("node"), lit(0).alias("parents"))
    return (
        as_child.unionByName(as_parent)
        .groupBy("node")
        .agg(((F.sum("parents") > 0) & (count("*") > 1)).alias("is_tangled"))
        .where("is_tangled")
        .isEmpty()
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each node with the smallest node in its component, as (node, component) rows.

    The smallest node itself is omitted from the result, as are isolated nodes.
    """
    edges = df.where(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"),
        least(src_col, dst_col).alias("parent"),
    )
    while True:
        edges = _repartition_and_merge(edges)
        if _is_star_forest(edges):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(_large_star(edges))
