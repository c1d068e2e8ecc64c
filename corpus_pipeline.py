"""Pipeline that turns raw documents into training shards using the ``kitline.llm`` operators.

Each stage takes the Spark session, the previous stage's output and the source directory. All stages except the last
return input rows unmodified; see each operator's docstring for how it handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession

from kitline.llm.decontamination import drop_contaminated
from kitline.llm.jaccard import drop_near_duplicates
from kitline.llm.language_id import drop_unidentified, train_language_model
from kitline.llm.mixing import cyclic_weights, mix_sources
from kitline.llm.queries import read_table
from kitline.llm.sharding import assign_shards
from kitline.session import new_scratch_path
from kitline.sources.folder import Location


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop documents it cannot classify."""
    return drop_unidentified(docs, train_language_model(docs))


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: Location) -> DataFrame:
    """Sample each document up to three times to match source weights that cycle through 1, 2 and 3."""
    return mix_sources(docs, cyclic_weights)


def split_into_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: Location
) -> DataFrame:
    """Group documents into size-bounded shards and add the shard metadata columns."""
    return assign_shards(docs, gather=True)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", split_into_shards),
]


def run(
    spark: SparkSession, sf_dir: Location, work_dir: Location | None = None
) -> DataFrame:
    """Run all stages on the source documents, writing each output as Parquet under a new directory ``work_dir``."""
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
