"""Detection and normalization of part numbers that differ only in case or trailing spaces.

A database whose collation ignores these differences treats them as one part, while every job here treats them
as distinct parts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnotnull, min_by, struct

from kitline.functions.numbers import sum_or_zero
from kitline.functions.text import normalize_part_number
from kitline.operators.frames import (
    MaterializedFrame,
    cast_decimals_to_double,
    materialize_with_stats,
    union_all,
)
from kitline.operators.joins import skew_safe_join
from kitline.plans.supply.netting import compute_net_positions
from kitline.sources.schemas import PART_KEY
from kitline.sources.tables import Source, Tables

_TABLES_WITH_PARTS = ["job_head", "job_mtl", "part_qty", "po_detail"]


def part_number_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find part numbers with multiple spellings and suggest the most frequent one as the preferred spelling."""
    tables = Tables(spark, source)
    spellings = (
        union_all(tables.read(name).select("part_num") for name in _TABLES_WITH_PARTS)
        .where(isnotnull("part_num"))
        .groupBy("part_num")
        .agg(
            normalize_part_number("part_num").alias("folded_part_num"),
            count("*").alias("row_count"),
        )
    )
    most_frequent = min_by("part_num", struct(-col("row_count"), "part_num"))
    ambiguous = (
        spellings.groupBy("folded_part_num")
        .agg(most_frequent.alias("preferred_part_num"), count("*").alias("spellings"))
        .where("spellings > 1")
    )
    return skew_safe_join(
        spellings, ambiguous.drop("spellings"), ["folded_part_num"], "inner"
    )


def with_preferred_spellings(tables: Tables) -> Tables:
    """Return the tables with one spelling per part, so that part matching ignores case and trailing spaces."""
    return _normalize_part_tables(tables, _build_spelling_lookup(tables))


def shortages_from_spelling(spark: SparkSession, source: Source) -> DataFrame:
    """Return the parts whose quantity to order changes when their spellings are merged.

    Most are ordered despite being in stock under another spelling. ``part_num`` holds the preferred spelling.
    """
    tables = Tables(spark, source)
    lookup = _build_spelling_lookup(tables)
    unmerged = _normalize_part_numbers(compute_net_positions(tables), lookup)
    merged = compute_net_positions(
        _normalize_part_tables(tables, lookup)
    ).withColumnRenamed("short_qty", "merged_short_qty")
    return cast_decimals_to_double(
        union_all([unmerged, merged])
        .groupBy(PART_KEY)
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in ("short_qty", "merged_short_qty")
            ]
        )
        .withColumn("avoidable_qty", col("short_qty") - col("merged_short_qty"))
        .where("avoidable_qty != 0")
    )


def _build_spelling_lookup(tables: Tables) -> MaterializedFrame:
    return materialize_with_stats(
        part_number_variants(tables.spark, tables).select(
            "part_num", "preferred_part_num"
        )
    )


def _normalize_part_tables(tables: Tables, lookup: MaterializedFrame) -> Tables:
    normalized = {
        name: _normalize_part_numbers(tables.read(name), lookup)
        for name in _TABLES_WITH_PARTS
    }
    return Tables(tables.spark, tables, **normalized)


def _normalize_part_numbers(rows: DataFrame, lookup: MaterializedFrame) -> DataFrame:
    joined = skew_safe_join(rows, lookup.for_join(), ["part_num"])
    return joined.withColumn(
        "part_num", coalesce("preferred_part_num", "part_num")
    ).drop("preferred_part_num")
