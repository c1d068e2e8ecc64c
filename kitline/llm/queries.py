"""Report queries that apply each corpus operator to a source table and return one row per input row."""

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from kitline.llm import warc
from kitline.llm.decontamination import find_benchmark_passages
from kitline.llm.html_extraction import extract_main_text, train_block_labeller
from kitline.llm.jaccard import near_copy_groups
from kitline.llm.language_id import identify_languages, train_language_model
from kitline.llm.licenses import scan_licenses
from kitline.llm.mixing import cyclic_weights, plan_mix
from kitline.llm.quality import judge_quality
from kitline.llm.sharding import assign_shards
from kitline.llm.shingles import SimilarityConfig
from kitline.llm.token_counts import count_tokens
from kitline.session import new_scratch_path
from kitline.sources.folder import Location


def read_table(spark: SparkSession, source: Location, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from a source folder."""
    return spark.read.parquet(f"{source}/{name}.parquet")


def document_languages(spark: SparkSession, source: Location) -> DataFrame:
    """Predict the language of every document, excluding the ``held_out`` third from model training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    documents = read_table(spark, source, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = train_language_model(documents.where(~col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "family"
    )


def document_shards(spark: SparkSession, source: Location) -> DataFrame:
    """Return each document's shard assignment and the size of that shard."""
    sharded = assign_shards(read_table(spark, source, "documents"))
    return sharded.select(
        "doc_id", "n_bytes", "shard_id", "shard_depth", "shard_rows", "shard_bytes"
    )


def source_mix(spark: SparkSession, source: Location) -> DataFrame:
    """Return the number of words each document contributes to a mix with source weights cycling through 1, 2, 3."""
    mix_plan = plan_mix(read_table(spark, source, "documents"), cyclic_weights)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def document_licenses(spark: SparkSession, source: Location) -> DataFrame:
    """List the license statements in each document."""
    return scan_licenses(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).drop("text", "detections")


def benchmark_overlap(spark: SparkSession, source: Location) -> DataFrame:
    """Return the number of words in each document that match benchmark items, with a digest of the item ids."""
    matches = find_benchmark_passages(
        read_table(spark, source, "documents"), read_table(spark, source, "benchmark")
    )
    n_items = size("item_ids").cast("long").alias("n_items")
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    return matches.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def similar_document_groups(spark: SparkSession, source: Location) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard similarity threshold of 85%."""
    return near_copy_groups(
        read_table(spark, source, "documents"), SimilarityConfig(words=4, percent=85)
    )


def archived_pages(
    spark: SparkSession, source: Location, output_dir: Location | None = None
) -> DataFrame:
    """Write all pages to WARC archives in a new ``output_dir``, index them, and return their record metadata."""
    output_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, source, "pages"), f"{output_dir}/streams", datetime.now(UTC)
    )
    warc.normalise_archives(spark, f"{output_dir}/streams", f"{output_dir}/indexed")
    records = warc.read_records(
        warc.read_index(spark, f"{output_dir}/indexed"), payloads=False
    )
    page_id, refers_to = (
        warc.parse_page_id(col(name)) for name in ("record_id", "refers_to")
    )
    metadata_cols = ["payload_bytes", "payload_digest", "record_type"]
    return records.select(
        page_id.alias("page_id"), *metadata_cols, refers_to.alias("refers_to")
    )


def page_texts(spark: SparkSession, source: Location) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, source, "pages")
    extracted = extract_main_text(pages, train_block_labeller(pages))
    return extracted.select(
        "page_id", "url", "text", "n_chars", "n_blocks", "n_kept_blocks"
    )


def document_tokens(
    spark: SparkSession, source: Location, model_file: Location | None = None
) -> DataFrame:
    """Count each document's tokens, using the 32,000-piece model in ``TOKENIZER_DIR`` by default."""
    model_file = model_file or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, source, "documents"), model_file).select(
        "doc_id", "n_tokens"
    )


def document_quality(spark: SparkSession, source: Location) -> DataFrame:
    """Assess each document's quality by length, repetition and divergence from typical text in its language."""
    return judge_quality(read_table(spark, source, "documents"))
