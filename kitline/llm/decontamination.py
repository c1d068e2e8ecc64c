"""Benchmark decontamination using an Aho-Corasick automaton.

Both inputs are normalised the same way: A-Z is lowercased, and words are split on non-alphanumeric ASCII
characters. Each ``window``-word n-gram of a benchmark text is a pattern; a shorter text is a single pattern. One scan
of a document finds all patterns, so documents are neither shuffled nor exploded into n-grams. Words are
compared by their 64-bit hashes.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from kitline.llm.automaton import GAP, Automaton, search
from kitline.llm.frames import let, limit_arrow_batches, with_struct_fields
from kitline.llm.words import (
    PUNCTUATION_TRANSLATION,
    iter_chunks,
    word_bounds,
    word_hashes,
)
from kitline.operators.frames import (
    materialize,
    materialize_with_stats,
    union_all,
    unique_column_name,
)
from kitline.operators.joins import skew_safe_join

WINDOW_WORDS = 10
# An automaton uses about 20 bytes of Python worker memory per byte of prose, and 80 in the worst case.
AUTOMATON_TEXT_BYTES = 8 << 20

_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_HITS_TYPE = f"spans array<struct<{', '.join(f'{name}: long' for name in _SPAN_FIELDS)}>>, item_ids array<string>"
_SPAN_ARROW_TYPE = pa.struct([(name, pa.int64()) for name in _SPAN_FIELDS])
_HITS_ARROW_TYPE = pa.struct(
    [("spans", pa.list_(_SPAN_ARROW_TYPE)), ("item_ids", pa.list_(pa.string()))]
)


def find_benchmark_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = WINDOW_WORDS,
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Annotate ``documents`` (``text``) with their matches in ``benchmark`` (``item_id`` and ``fields``).

    ``fields`` lists the benchmark's text columns, such as question and answer. Adds ``n_words``, ``n_hit``
    (words covered by any match), ``contaminated``, ``item_ids`` (distinct, as sorted strings) and ``spans``. Each span
    holds word offsets ``first_word`` and ``end_word``, and code-point offsets ``start`` and ``end`` into the original
    text. All offsets are zero-based and end-exclusive.

    Null texts have no words. Benchmark rows sharing an id form one item; rows with a null id match but are omitted
    from ``item_ids``. A benchmark larger than ``automaton_text_bytes`` is hashed into buckets of about that size,
    each requiring its own scan; spans can overlap only in that case.
    """
    limit_arrow_batches(documents.sparkSession)
    texts = benchmark.select(
        col("item_id").cast("string"), explode(array(*fields)).alias("text")
    )
    texts = texts.where("text IS NOT NULL")
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_buckets = math.ceil(total_bytes / automaton_text_bytes)

    def scan_bucket(i: int) -> Column:
        return _build_scan_column(
            texts.where(pmod(xxhash64("item_id", "text"), lit(num_buckets)) == i),
            window,
        )

    if num_buckets == 1:
        return with_struct_fields(documents, let(scan_bucket(0), _summarize_hits))

    # Materialize the other buckets' sparse hits, keyed by text digest, and join them in for the final scan.
    join_key = unique_column_name(documents, "_digest")
    earlier_col = unique_column_name(documents, "_earlier")
    keyed = documents.withColumn(join_key, unhex(sha2("text", 256)))
    scans = (
        with_struct_fields(keyed.select(join_key, "text"), scan_bucket(i)).drop("text")
        for i in range(1, num_buckets)
    )
    hits = union_all(
        materialize(df.where("size(hits.spans) > 0").distinct()) for df in scans
    )
    grouped_hits = materialize_with_stats(
        hits.groupBy(join_key).agg(collect_list("hits").alias(earlier_col))
    )
    summary = let(scan_bucket(0), lambda last: _summarize_hits(last, col(earlier_col)))
    return with_struct_fields(
        skew_safe_join(keyed, grouped_hits.for_join(), [join_key]), summary
    ).drop(join_key, earlier_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Return the uncontaminated rows unchanged. ``options`` are passed to :func:`find_benchmark_passages`."""
    wrapped = documents.select("text", struct("*").alias("row"))
    return (
        find_benchmark_passages(wrapped, benchmark, **options)
        .where("NOT contaminated")
        .select("row.*")
    )


def _summarize_hits(last: Column, earlier: Column | None = None) -> Column:
    """Combine the ``last`` scan's result with the hits of ``earlier`` scans into a summary struct."""
    hits = array(last["hits"])
    if earlier is not None:
        hits = coalesce(concat(hits, earlier), hits)
    spans = sort_array(flatten(hits["spans"]))

    def add_coverage(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end_word"])
        word_count = acc["words"] + end - greatest(acc["end"], span["first_word"])
        return struct(word_count.alias("words"), end.alias("end"))

    zero = lit(0).cast("long")
    return struct(
        last["n_words"].alias("n_words"),
        aggregate(spans, struct(zero.alias("words"), zero.alias("end")), add_coverage)[
            "words"
        ].alias("n_hit"),
        (size(spans) > 0).alias("contaminated"),
        sort_array(array_distinct(flatten(hits["item_ids"]))).alias("item_ids"),
        spans.alias("spans"),
    )


def _build_scan_column(texts: DataFrame, window: int) -> Column:
    """Broadcast the automaton for one size-bounded benchmark bucket and return a column that scans ``text`` with it."""
    finder = texts.sparkSession.sparkContext.broadcast(
        _PassageFinder(texts.distinct().collect(), window)
    )

    def scan(batch: pa.Array) -> pa.Array:
        results = [
            result
            for chunk in iter_chunks(batch)
            for result in finder.value.scan(chunk)
        ]
        return pa.array(
            results, pa.struct([("n_words", pa.int64()), ("hits", _HITS_ARROW_TYPE)])
        )

    return arrow_udf(scan, f"n_words long, hits struct<{_HITS_TYPE}>")(
        col("text").cast("string")
    )


class _PassageFinder:
    """An automaton over benchmark n-grams, with its vocabulary and a mapping from final states to item ids."""

    def __init__(self, items: Sequence[tuple[str | None, str]], window: int) -> None:
        hashes, counts = word_hashes(
            [text.encode() for _, text in items], PUNCTUATION_TRANSLATION
        )
        self._vocabulary = np.unique(hashes)
        ngram_counts = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
        item_indices = np.repeat(np.arange(len(items), dtype=np.int32), ngram_counts)
        starts = (
            np.arange(len(item_indices))
            + (_offsets(counts) - _offsets(ngram_counts))[item_indices]
        )
        self._automaton = Automaton(
            self._symbols(hashes), starts, np.minimum(counts, window)[item_indices]
        )

        state_order = np.argsort(self._automaton.final_states)
        self._states = self._automaton.final_states[state_order]
        self._owners = item_indices[state_order]
        self._item_ids = np.array([item_id for item_id, _ in items], object)

    def scan(self, texts: Sequence[bytes]) -> Iterator[tuple[int, tuple[list, list]]]:
        """Yield each text's word count, merged spans and matching benchmark item ids."""
        hashes, counts = word_hashes(texts, PUNCTUATION_TRANSLATION)
        all_matches = self._automaton.find(
            np.insert(self._symbols(hashes), np.cumsum(counts), GAP)
        )
        offsets = _offsets(counts + 1)
        matches_by_text = np.split(
            all_matches, np.searchsorted(all_matches[:, 1], offsets[1:])
        )
        for text, count, offset, matches in zip(
            texts, counts.tolist(), offsets, matches_by_text
        ):
            hits = (
                (
                    _add_char_offsets(_merge_spans(matches[:, :2] - offset), text),
                    self._items(matches[:, 2]),
                )
                if len(matches)
                else ([], [])
            )
            yield count, hits

    def _symbols(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self._vocabulary):
            return np.full(len(hashes), GAP)
        indices, in_vocabulary = search(self._vocabulary, hashes)
        return np.where(in_vocabulary, indices + 1, GAP)

    def _items(self, states: np.ndarray) -> list[str]:
        ranges = np.searchsorted(self._states, np.unique(states)[:, None] + [0, 1])
        item_indices = np.concatenate([self._owners[low:high] for low, high in ranges])
        return list(set(self._item_ids[np.unique(item_indices)]) - {None})


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts) - counts


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent word spans."""
    starts, ends = np.sort(spans, axis=0).T
    has_gap = starts[1:] > ends[:-1]
    return np.column_stack([starts[np.r_[True, has_gap]], ends[np.r_[has_gap, True]]])


def _add_char_offsets(
    spans: np.ndarray, text: bytes
) -> list[tuple[int, int, int, int]]:
    """Add code-point offsets to word spans. Normalisation preserves byte positions."""
    starts, ends = word_bounds(b" " + text.translate(PUNCTUATION_TRANSLATION) + b" ")
    byte_offsets = np.column_stack([starts[spans[:, 0]], ends[spans[:, 1] - 1]]) - 1
    continuation_positions = np.flatnonzero(np.frombuffer(text, np.uint8) >> 6 == 0b10)
    char_offsets = byte_offsets - np.searchsorted(continuation_positions, byte_offsets)
    return list(map(tuple, np.hstack([spans, char_offsets]).tolist()))
