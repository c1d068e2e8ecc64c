"""Job and material line filters and joins shared by all reports. Nulls never satisfy a filter predicate."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from kitline.functions.text import rtrimmed_length
from kitline.operators.joins import hint_shuffle_hash, skew_safe_join
from kitline.session import is_skew_join_forced
from kitline.sources.schemas import JOB_KEY, MANUFACTURING
from kitline.sources.tables import Tables

# Components with shorter part numbers are shop supplies such as glue; they are neither forecast nor modelled.
MIN_PRODUCT_ID_LENGTH = 6

PAIR_KEY = ["job_company", "job_num", "line_company", "mtl_seq"]


def remaining_qty() -> Column:
    """Return the quantity a job has left to produce."""
    return col("prod_qty") - col("qty_completed")


def outstanding_qty() -> Column:
    """Return a material line's required quantity that has not been issued or shipped."""
    return col("required_qty") - col("issued_qty") - col("shipped_qty")


def need_date() -> Column:
    """Return a material line's required date, falling back to its job's due date."""
    return coalesce("req_date", "req_due_date")


def manufacturing_jobs(job_head: DataFrame) -> DataFrame:
    """Return manufacturing jobs, excluding service and maintenance jobs."""
    return job_head.where(col("job_type") == MANUFACTURING)


def filter_producing_jobs(job_head: DataFrame) -> DataFrame:
    """Return manufacturing jobs with a positive production quantity, regardless of status."""
    return manufacturing_jobs(job_head).where(col("prod_qty") > 0)


def filter_unfinished_jobs(job_head: DataFrame) -> DataFrame:
    """Return released manufacturing jobs that are not on hold and have quantity remaining, even if closed."""
    return (
        manufacturing_jobs(job_head)
        .where("job_released = 1 AND job_held = 0")
        .where(remaining_qty() > 0)
    )


def filter_open_jobs(job_head: DataFrame) -> DataFrame:
    """Return unfinished jobs that are not closed and so will still consume material and deliver parts."""
    return filter_unfinished_jobs(job_head).where(col("job_closed") == 0)


def join_job_lines(jobs_df: DataFrame, job_mtl: DataFrame) -> DataFrame:
    """Join jobs to their material lines, renaming the line's ``part_num`` to ``mtl_part_num``.

    A plain join avoids a shuffle when the tables are bucketed by job, and is used if the session forces skew
    join optimization. Otherwise a skew-safe shuffle hash join is used, so skewed partitions can always be
    split and each task keeps only its jobs in memory while streaming their lines.
    """
    lines_df = job_mtl.withColumnRenamed("part_num", "mtl_part_num")
    if is_skew_join_forced(jobs_df.sparkSession):
        return lines_df.join(jobs_df, JOB_KEY)
    return skew_safe_join(lines_df, hint_shuffle_hash(jobs_df), JOB_KEY, "inner")


def get_outstanding_lines(jobs_df: DataFrame, job_mtl: DataFrame) -> DataFrame:
    """Return the jobs' unfulfilled material lines with their ``outstanding_qty`` and ``need_date``."""
    lines_df = join_job_lines(jobs_df, job_mtl.where(outstanding_qty() > 0))
    return lines_df.withColumns(
        {"outstanding_qty": outstanding_qty(), "need_date": need_date()}
    )


def build_product_pairs(
    job_head: DataFrame, job_mtl: DataFrame, within_company: bool = False
) -> DataFrame:
    """Join producing jobs to their components to build the input for the monthly forecast and demand model.

    The join key is the job number alone, so when companies share a number, each job matches the lines of all
    of them. Published figures depend on this; ``within_company`` restricts matches to the same company.

    Each row has the job's columns, ``job_status``, and the line's ``product_id``, quantity and cost.
    """
    status = when(isnull("job_completion_date"), "Open").otherwise("Closed")
    jobs_df = (
        filter_producing_jobs(job_head)
        .withColumnRenamed("company", "job_company")
        .withColumn("job_status", status)
    )
    lines_df = job_mtl.where(
        rtrimmed_length("part_num") >= MIN_PRODUCT_ID_LENGTH
    ).select(
        col("company").alias("line_company"),
        "job_num",
        "mtl_seq",
        col("part_num").alias("product_id"),
        "required_qty",
        "est_unit_cost",
    )
    pairs_df = skew_safe_join(lines_df, jobs_df, ["job_num"], "inner")
    return pairs_df.where("job_company = line_company") if within_company else pairs_df


def build_dated_product_pairs(tables: Tables) -> DataFrame:
    """Return the product pairs whose job has a creation date."""
    return build_product_pairs(tables.manufacturing_jobs, tables.job_mtl).where(
        isnotnull("create_date")
    )
