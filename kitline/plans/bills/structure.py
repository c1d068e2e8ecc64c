"""Bills of materials (BOMs) derived from the jobs' actual material usage, and their multi-level structure.

Real BOMs contain cycles: parts that depend on each other because of rework or data entry errors. ``bill_cycles``
reports them, and every multi-level job excludes the edges that belong to a cycle.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    when,
)

from kitline.functions.numbers import coalesce_zero, safe_divide
from kitline.operators import graph
from kitline.operators.frames import materialize, union_all
from kitline.operators.joins import skew_safe_join
from kitline.plans import jobs
from kitline.sources.schemas import PART_KEY
from kitline.sources.tables import Source, Tables


def current_bill_of_materials(spark: SparkSession, source: Source) -> DataFrame:
    """Derive each made part's single-level BOM from its latest job with valid material lines."""
    tables = Tables(spark, source)
    dated_jobs = jobs.filter_producing_jobs(tables.manufacturing_jobs).where(
        isnotnull("create_date")
    )

    def get_valid_lines(jobs_df: DataFrame) -> DataFrame:
        return jobs.join_job_lines(jobs_df, tables.job_mtl).where(
            "required_qty > 0 AND mtl_part_num != part_num"
        )

    # Spark keeps only the top row per part before the shuffle, so parts with many jobs do not cause skew.
    latest_job_window = Window.partitionBy(PART_KEY).orderBy(
        desc("create_date"), desc("job_num")
    )
    candidate_jobs = (
        get_valid_lines(dated_jobs)
        .select(*PART_KEY, "job_num", "create_date", "prod_qty")
        .distinct()
    )
    latest_jobs = candidate_jobs.withColumn(
        "age", row_number().over(latest_job_window)
    ).where("age = 1")
    return (
        get_valid_lines(latest_jobs)
        .groupBy(*PART_KEY, "mtl_part_num", "job_num", "prod_qty")
        .agg(
            F.sum("required_qty").alias("required_qty"),
            F.max("est_unit_cost").alias("unit_cost"),
        )
        .select(
            *PART_KEY,
            "mtl_part_num",
            safe_divide("required_qty", "prod_qty").alias("qty_per"),
            col("unit_cost").cast("double"),
            "job_num",
        )
    )


def build_bom_edges(tables: Tables) -> DataFrame:
    """Return the current BOMs as graph edges scoped by company, with ``weight`` (quantity per unit) and ``unit_cost``."""
    boms = current_bill_of_materials(tables.spark, tables)
    edges = boms.select(*PART_KEY, "mtl_part_num", "qty_per", "unit_cost")
    return edges.toDF(*graph.EDGE_KEYS, "weight", "unit_cost")


def nodes_to_parts(nodes: DataFrame) -> DataFrame:
    """Rename the BOM graph's node key columns to company and part number."""
    return nodes.withColumnsRenamed(dict(zip(graph.NODE_KEYS, PART_KEY)))


def parts_to_nodes(parts: DataFrame) -> DataFrame:
    """Rename company and part number to the BOM graph's node key columns."""
    return parts.withColumnsRenamed(dict(zip(PART_KEY, graph.NODE_KEYS)))


def bill_cycles(spark: SparkSession, source: Source) -> DataFrame:
    """Find groups of parts with cyclic dependencies, each identified by its smallest part number."""
    cycle_nodes = graph.find_cycles(build_bom_edges(Tables(spark, source)))
    return cycle_nodes.select(*graph.NODE_KEYS, "loop", "size").toDF(
        *PART_KEY, "loop_id", "loop_size"
    )


def bill_explosion(spark: SparkSession, source: Source) -> DataFrame:
    """Explode each made part's BOM through all sub-assemblies into the total quantity of each component per unit."""
    edges = graph.remove_cycle_edges(build_bom_edges(Tables(spark, source)))
    made_parts = graph.parents(edges)
    components = skew_safe_join(
        graph.path_totals(edges, made_parts),
        made_parts.withColumn("is_made", lit(True)),
        graph.NODE_KEYS,
    )
    return components.select(
        col("scope").alias("company"),
        col("start").alias("part_num"),
        col("node").alias("mtl_part_num"),
        col("total").alias("total_qty_per"),
        "min_depth",
        "max_depth",
        isnull("is_made").alias("is_leaf"),
    )


def bill_low_level_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each part's low-level code (its deepest BOM level) and count the end products that depend on it."""
    all_edges = materialize(build_bom_edges(Tables(spark, source)))
    edges = graph.remove_cycle_edges(all_edges)
    where_used = union_all(
        [graph.nodes(all_edges), graph.path_totals(edges, graph.roots(edges))]
    )
    codes = where_used.groupBy(graph.NODE_KEYS).agg(
        coalesce_zero(F.max("max_depth")).alias("low_level_code"),
        count("start").alias("end_product_count"),
    )
    return nodes_to_parts(codes)


def rolled_up_material_cost(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up purchased component costs through all sub-assemblies into a unit cost for each made part.

    Each part's direct material cost is propagated up one level at a time, which avoids a full BOM explosion.
    """
    edges = graph.remove_cycle_edges(build_bom_edges(Tables(spark, source)))
    flagged_edges = graph.join_on_endpoint(
        edges, "child", graph.parents(edges).withColumn("is_made", lit(True)), "left"
    )
    edge_cost = col("weight") * coalesce_zero("unit_cost")
    is_purchased = isnull("is_made")
    direct_costs = flagged_edges.groupBy("scope", col("parent").alias("node")).agg(
        F.sum(when(is_purchased, edge_cost).otherwise(0.0)).alias("rolled_cost"),
        F.sum(edge_cost).alias("single_level_cost"),
        bool_and(~is_purchased | isnotnull("unit_cost")).alias("is_fully_priced"),
    )
    sub_assembly_edges = graph.non_leaf_edges(edges)
    all_priced = bool_and("is_fully_priced").alias("is_fully_priced")

    def propagate_to_parents(child_costs: DataFrame) -> DataFrame:
        by_parent = graph.move_to_parents(child_costs, sub_assembly_edges).groupBy(
            graph.NODE_KEYS
        )
        return by_parent.agg(
            F.sum(col("weight") * col("rolled_cost")).alias("rolled_cost"), all_priced
        )

    cost_aggs = [
        F.sum(name).alias(name) for name in ("rolled_cost", "single_level_cost")
    ]
    return nodes_to_parts(
        graph.recursive_union(direct_costs, propagate_to_parents)
        .groupBy(graph.NODE_KEYS)
        .agg(*cost_aggs, all_priced)
    )
