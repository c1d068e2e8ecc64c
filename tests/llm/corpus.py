"""Helpers for building small test corpora. All texts here are synthetic."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kitline.definitions import load_sql_definition
from tests.support import fetch_sql_rows

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "?!",
    "one",
    "One  TWO\nthree",
    "nul\0byte no\xa0break next\x85line",
    "ÉCOLE école K İ 🔩 汉字",
    "x" * 70_000,
    "again and " * 40_000,
]

# The edge-case texts, followed by an all-null row and a duplicated row.
EDGE_CASE_ROWS = [
    *[
        (n, text, [None, "en", "fr"][n % 3], [None, "web"][n % 2])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    (None, None, None, None),
    *[(99, "this whole row is there twice", "en", "books")] * 2,
]

# Names that operators use for output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    *"score Size n_words labels copies target shard_id kept n_tokens component_id count row words hits".split(),
    *"digest leader content first_id _record _plan _slot _shard _bloom_slot _lookup_doc_id _lookup_source".split(),
    "dotted.name",
    "spaced name",
]


def make_documents(
    spark: SparkSession, texts: Iterable[str | None], lang: str | None = "en"
) -> DataFrame:
    """Create documents with sequential IDs starting at 0, all with the same language and source."""
    return make_df(
        spark,
        [(doc_id, text, lang, "web") for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )


def make_df(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with two partitions."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2), schema)


def generate_random_words(
    rng: random.Random, count: int, syllables: str = "ba ko mi tu re lon sa di pe vu"
) -> list[str]:
    """Generate words of one to four random syllables."""
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def read_rows(folder: Path, table: str) -> list[dict]:
    """Read all rows of a Parquet table in a source folder."""
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def write_corpus(folder: Path, **tables: dict[str, list]) -> Path:
    """Write each table, given as a dict of columns, to a Parquet file in a source folder."""
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet", row_group_size=50)
    return folder


def run_sql_definition(folder: Path, definition_name: str) -> list[tuple]:
    """Run a SQL definition against a source folder and return its rows."""
    return fetch_sql_rows(folder, load_sql_definition(definition_name))
