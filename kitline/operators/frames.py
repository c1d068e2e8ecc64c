"""General-purpose DataFrame utilities."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if, explode, struct
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DecimalType,
    MapType,
    StringType,
    StructType,
)

from kitline.session import broadcast_limit, get_checkpoint_folder, get_rows_per_task

# Spark's default minimum file split size.
_MIN_SPLIT_BYTES = 4 << 20

# Fewer rows than this do not justify the overhead of a separate task.
_MIN_ROWS_PER_TASK = 10_000


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage, so the result is computed once and survives executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its row count and size, which Spark can only estimate after a checkpoint.

    Attributes:
        size: An upper estimate of the in-memory size in bytes.
    """

    rows: DataFrame
    count: int
    size: int

    @property
    def is_small(self) -> bool:
        """Whether the rows fit ``spark.sql.autoBroadcastJoinThreshold``."""
        return self.size <= broadcast_limit(self.rows.sparkSession)

    def for_join(self, derived: DataFrame | None = None) -> DataFrame:
        """Return the rows, or a ``derived`` DataFrame that is no larger, with a broadcast hint if the rows are small."""
        join_side = self.rows if derived is None else derived
        return broadcast(join_side) if self.is_small else join_side


def materialize_with_stats(
    rows: DataFrame, count_where: Column | None = None
) -> MaterializedFrame:
    """Materialize ``rows``, collecting the estimated size and row count in the same pass.

    If ``count_where`` is given, the count includes only matching rows.
    """
    observation = Observation()
    count_expr = F.count("*") if count_where is None else count_if(count_where)
    row_size_sql = " + ".join(
        _size_sql(f"`{field.name}`", field.dataType) for field in rows.schema
    )
    materialized = materialize(
        rows.observe(
            observation,
            count_expr.alias("count"),
            F.expr(f"sum({row_size_sql}) AS size"),
        )
    )
    metrics = observation.get
    return MaterializedFrame(materialized, metrics["count"], metrics["size"] or 0)


def measure_pass(
    rows: DataFrame, count_where: Column | None = None
) -> MaterializedFrame:
    """Like :func:`materialize_with_stats`, but reset the plan statistics, for loops that join their own output.

    Spark estimates a join's size as the product of its sides, and a checkpoint keeps that estimate. Its digit count
    would multiply with every iteration until planning stalls, so the DataFrame is rebuilt from the checkpointed RDD.
    """
    materialized = materialize_with_stats(rows, count_where)
    spark = rows.sparkSession
    jdf = materialized.rows._jdf
    return replace(
        materialized,
        rows=DataFrame(
            spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
        ),
    )


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like ``withColumns``, but evaluate expensive expressions only once when later steps filter on them.

    Predicate pushdown inlines a projected expression into the filter, so it is re-evaluated for every
    condition. The optimizer does not inline the output of a generator.
    """
    computed = explode(
        array(struct(*[expr.alias(name) for name, expr in columns.items()]))
    )
    fields = {name: col("_computed")[name] for name in columns}
    return rows.withColumn("_computed", computed).withColumns(fields).drop("_computed")


def estimated_size(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` in bytes. For a table it reflects the compressed file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_small_input(rows: DataFrame, unique_key: Sequence[str]) -> DataFrame:
    """Repartition an input across all cores if only a few tasks would read it, ahead of expensive per-row work."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_size(rows)
    return (
        rows.repartition(parallelism, *unique_key)
        if size_bytes < parallelism * _MIN_SPLIT_BYTES // 2
        else rows
    )


def estimate_partition_count(
    rows: DataFrame, observation: Observation | None = None
) -> int:
    """Choose a partition count for grouping from the row count, reusing the ``count`` in ``observation`` if available.

    Adaptive query execution sizes tasks by compressed bytes, which may expand tenfold in memory.
    """
    # Spark drops an observation below a join that turns out empty, and reading its metrics then fails.
    has_metrics = observation is not None and observation._jo.getRow().size() > 0
    spark = rows.sparkSession
    row_count = observation.get["count"] if has_metrics else rows.count()
    min_partitions = min(
        row_count // _MIN_ROWS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return max(row_count // get_rows_per_task(spark) + 1, min_partitions)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast every decimal column to double, as the final step of a report."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns({name: col(name).cast("double") for name in decimal_cols})


def _size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for an upper estimate of the in-memory size of ``expr`` in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_sql(f"{expr}.`{field.name}`", field.dataType) for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType | ArrayType | MapType):
        return f"16L + coalesce(octet_length(CAST({expr} AS STRING)), 0)"
    return "16L"
