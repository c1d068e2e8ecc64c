"""Net requirements across all BOM levels: shortages of made parts become dependent demand for their components."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit, when

from kitline.functions.numbers import coalesce_zero, sum_or_zero
from kitline.operators import graph
from kitline.operators.frames import materialize, union_all
from kitline.plans.bills.structure import (
    parts_to_nodes,
    nodes_to_parts,
    build_bom_edges,
)
from kitline.plans.supply.netting import compute_net_positions
from kitline.sources.tables import Source, Tables

# Per-unit quantities are fractional, so a shortfall below this tolerance is floating-point error, not real demand.
QTY_TOLERANCE = 1e-6

_QUANTITY_COLUMNS = ["direct_qty", "dependent_qty", "spare_qty"]


def multi_level_net_requirements(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the quantities to make or buy for the open jobs, netting surplus supply at every BOM level.

    A part's net quantity is its direct shortage plus any dependent demand from its parents' net quantities that
    exceeds its surplus supply. Levels are netted from the top down, so each assembly propagates its demand once.
    """
    tables = Tables(spark, source)
    edges = graph.remove_cycle_edges(build_bom_edges(tables))
    made_parts = materialize(graph.parent_levels(edges))
    positions = materialize(
        parts_to_nodes(compute_net_positions(tables)).select(
            *graph.NODE_KEYS,
            col("short_qty").cast("double").alias("direct_qty"),
            lit(0.0).alias("dependent_qty"),
            col("spare_qty").cast("double"),
            (col("short_qty") > 0).alias("is_needed"),
        )
    )

    # Tag demand with the level of the required sub-assembly, and traverse each edge at its parent's level.
    internal_edges = graph.join_on_endpoint(edges, "child", made_parts)
    internal_edges = materialize(
        graph.join_on_endpoint(
            internal_edges,
            "parent",
            made_parts.withColumnRenamed("level", "parent_level"),
        )
    )
    demand_dfs = [materialize(positions.join(made_parts, graph.NODE_KEYS))]
    for level in range(made_parts.agg(coalesce_zero(F.max("level"))).first()[0]):
        assemblies = _compute_net_requirements(
            union_all(demand_dfs).where(col("level") == level)
        )
        demand_dfs.append(
            materialize(
                _explode_component_requirements(
                    assemblies,
                    internal_edges.where(col("parent_level") == level),
                    "level",
                )
            )
        )

    parts = _compute_net_requirements(
        union_all(
            [
                positions,
                _explode_component_requirements(
                    _compute_net_requirements(union_all(demand_dfs)), edges
                ),
            ]
        )
    )
    action = when(isnull("level"), "buy").otherwise("make").alias("action")
    return nodes_to_parts(
        parts.join(made_parts, graph.NODE_KEYS, "left").select(
            *graph.NODE_KEYS, *_QUANTITY_COLUMNS, "net_qty", action
        )
    )


def _explode_component_requirements(
    assemblies: DataFrame, edges: DataFrame, *edge_cols: str
) -> DataFrame:
    """Explode the net quantities of ``assemblies`` into dependent demand for their direct components."""
    components = graph.move_to_children(
        assemblies.select(*graph.NODE_KEYS, "net_qty"), edges
    )
    dependent_qty = (col("net_qty") * col("weight")).alias("dependent_qty")
    return components.select(
        *graph.NODE_KEYS, dependent_qty, lit(True).alias("is_needed"), *edge_cols
    )


def _compute_net_requirements(demand: DataFrame) -> DataFrame:
    """Compute the net quantity of each part that has a shortage or is a descendant of a part that does."""
    return (
        demand.groupBy(graph.NODE_KEYS)
        .agg(
            *[sum_or_zero(name).alias(name) for name in _QUANTITY_COLUMNS],
            bool_or("is_needed").alias("is_needed"),
        )
        .where("is_needed")
        .withColumn("net_qty", col("direct_qty") + _net_qty_after_surplus())
    )


def _net_qty_after_surplus() -> Column:
    shortfall = col("dependent_qty") - col("spare_qty")
    return when(shortfall >= QTY_TOLERANCE, shortfall).otherwise(0.0)
