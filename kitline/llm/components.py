"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, when

from kitline.llm.frames import partition_by_row_count
from kitline.operators.frames import (
    MaterializedFrame,
    materialize_with_stats,
    measure_pass,
)
from kitline.operators.joins import skew_safe_join


def connected_components(input_edges: DataFrame) -> MaterializedFrame:
    """Map each node to the smallest node in its connected component.

    Both ``input_edges`` and the result have columns ``doc_id`` and ``other_id``. The result has one row per node,
    excluding each component's smallest. The iteration count is logarithmic in the longest path. Each iteration uses
    partial aggregates and skew-safe joins, so a high-degree node's neighbours are never collected in one task.
    """
    node, parent = col("doc_id"), col("other_id")
    oriented_columns = [
        greatest(node, parent).alias("doc_id"),
        least(node, parent).alias("other_id"),
    ]
    edges = materialize_with_stats(
        input_edges.where(node != parent).select(oriented_columns).distinct()
    )
    edge_count = edges.count
    while edges.count:
        next_edges = _small_star(
            _large_star(partition_by_row_count(edges.rows, edge_count))
        )
        edges = measure_pass(
            partition_by_row_count(next_edges, edge_count), count_where=col("moved")
        )
    return materialize_with_stats(edges.rows.select("doc_id", "other_id"))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("doc_id").agg(F.min("other_id").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge from its parent to that parent's smallest parent, if it has one."""
    joined = skew_safe_join(
        edges, _min_parents(edges).withColumnRenamed("doc_id", "other_id"), ["other_id"]
    )
    parent = coalesce("lowest", "other_id")
    return joined.select(
        "doc_id", parent.alias("other_id"), isnotnull("lowest").alias("moved")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent and reattach its other parents to that parent."""
    is_extra_parent = col("other_id") != col("lowest")
    reparented = skew_safe_join(edges, _min_parents(edges), ["doc_id"], "inner").select(
        when(is_extra_parent, col("other_id")).otherwise(col("doc_id")).alias("doc_id"),
        col("lowest").alias("other_id"),
        (col("moved") | is_extra_parent).alias("moved"),
    )
    return reparented.groupBy("doc_id", "other_id").agg(F.max("moved").alias("moved"))
